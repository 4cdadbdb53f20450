"""Language identification with a small convolutional network over bytes.

A text's bytes are cut into windows of equal length. Filters of several widths
slide over a window, each keeps its largest answer, and a softmax layer turns
those into probabilities; a text's languages are those of all its windows
together. The network is trained with numpy on labelled texts. For use, a
filter's answer to each byte at each place is looked up in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 8  # numbers that stand for a byte
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: (place, byte, filter)
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(windows, languages) for windows of bytes, (windows, WINDOW)."""
        features = np.concatenate([self._answers(windows, t, s) for t, s in zip(self.tables, self.shifts)], axis=1)
        scores = features @ self.weights + self.bias
        return scores - np.log(np.exp(scores - scores.max(1, keepdims=True)).sum(1, keepdims=True)) - scores.max(1, keepdims=True)

    @staticmethod
    def _answers(windows: np.ndarray, table: np.ndarray, shift: np.ndarray) -> np.ndarray:
        length = windows.shape[1] - len(table) + 1
        total = table[0].take(windows[:, :length], axis=0)
        for place in range(1, len(table)):
            total += table[place].take(windows[:, place:place + length], axis=0)
        return np.maximum(total.max(1) + shift, 0)

    def predict(self, texts: list[bytes], block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Each text's likeliest language (its number) and that one's probability."""
        sizes = np.array([len(t) for t in texts])
        counts = np.maximum(1, -(-sizes // WINDOW))
        ends = np.cumsum(counts)
        flat = bytearray(int(ends[-1]) * WINDOW)
        for start, text in zip(((ends - counts) * WINDOW).tolist(), texts):
            flat[start:start + len(text)] = text
        windows = np.frombuffer(flat, np.uint8).reshape(-1, WINDOW)
        found = np.concatenate([self.log_probabilities(windows[a:a + block]) for a in range(0, len(windows), block)])
        filled = np.full(len(windows), float(WINDOW))  # a window counts for the bytes that it holds
        filled[ends - 1] = np.maximum(1, sizes - (counts - 1) * WINDOW)
        mean = np.add.reduceat(found * filled[:, None], ends - counts) / np.maximum(1, sizes)[:, None]
        chance = np.exp(mean - mean.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        return chance.argmax(1), chance.max(1)


def train(texts: list[bytes], labels: list[str], steps: int = 400, batch: int = 64, rate: float = 0.01,
          seed: int = 3) -> ByteNetwork:
    """Fit a network by Adam on random windows; each language comes up equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [[t for t, label in zip(texts, labels) if label == name] for name in languages]
    p = {"bytes": rng.normal(0, 0.5, (256, DEPTH)), "out": rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))),
         "bias": np.zeros(len(languages))}
    for w in WIDTHS:
        p[f"w{w}"], p[f"b{w}"] = rng.normal(0, (w * DEPTH) ** -0.5, (w * DEPTH, FILTERS)), np.zeros(FILTERS)
    p = {k: v.astype(np.float32) for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        target = rng.integers(0, len(languages), batch)
        windows = np.zeros((batch, WINDOW), np.uint8)
        for row, language in enumerate(target):
            text = by_language[language][rng.integers(len(by_language[language]))]
            size = WINDOW if rng.random() < 0.5 else int(rng.integers(8, WINDOW))
            start = int(rng.integers(0, max(1, len(text) - size + 1)))
            piece = np.frombuffer(text[start:start + size], np.uint8)
            windows[row, :len(piece)] = piece
        gradient = _gradients(p, windows, target)
        for k, g in gradient.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    tables = [np.ascontiguousarray((p["bytes"] @ p[f"w{w}"].reshape(w, DEPTH, FILTERS)).astype(np.float32)) for w in WIDTHS]
    return ByteNetwork(languages, tables, [p[f"b{w}"] for w in WIDTHS], p["out"], p["bias"])


def _gradients(p: dict[str, np.ndarray], windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Only the place where a filter answers most loudly passes its error on."""
    rows = np.arange(len(windows))[:, None]
    embedded, features, loudest = p["bytes"][windows], [], []
    for w in WIDTHS:
        length = WINDOW - w + 1
        patches = np.concatenate([embedded[:, j:j + length] for j in range(w)], axis=2)
        answers = patches @ p[f"w{w}"]
        at = answers.argmax(1)
        loudest.append((at, patches[rows, at]))
        features.append(answers.max(1) + p[f"b{w}"])
    raw = np.concatenate(features, axis=1)
    heard = np.maximum(raw, 0)
    scores = heard @ p["out"] + p["bias"]
    error = np.exp(scores - scores.max(1, keepdims=True))
    error /= error.sum(1, keepdims=True)
    error[rows[:, 0], target] -= 1
    error /= len(windows)
    back = (error @ p["out"].T) * (raw > 0)
    out = {"out": heard.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(p["bytes"])}
    for i, (w, (at, patches)) in enumerate(zip(WIDTHS, loudest)):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        out[f"b{w}"] = own.sum(0)
        out[f"w{w}"] = np.einsum("bf,bfd->df", own, patches)
        to_bytes = np.einsum("bf,df->bfd", own, p[f"w{w}"]).reshape(*own.shape, w, DEPTH)
        for j in range(w):
            np.add.at(out["bytes"], windows[rows, at + j], to_bytes[:, :, j])
    return out


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id; none without an id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, per_language: int = 500, cut: int = 1000, seed: int = 3) -> ByteNetwork | None:
    """Train on about `per_language` documents of each language, `cut` characters of each.

    Needs columns text and lang. The sample is bounded whatever the size of
    `docs`; None if no row has both a text and a language.
    """
    labelled = docs.where("lang is not null and text <> ''").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    start = F.floor(F.rand(seed) * F.greatest(F.length("text") - cut, F.lit(1))).cast("int") + 1
    rows = labelled.sampleBy("lang", shares, seed).select("lang", F.substring(F.col("text"), start, F.lit(cut)).alias("text")).collect()
    rows = sorted((r["lang"], r["text"].encode()) for r in rows)
    return train([t for _, t in rows], [lang for lang, _ in rows], seed=seed)


def identify(docs: DataFrame, network: ByteNetwork | None, batch_bytes: int = 4_000_000) -> DataFrame:
    """`docs` with lang_pred and score, from all windows of the whole text.

    A text that is null or has no letter is `und` with score 0, as is every
    text if there is no network. All columns are kept but older ones with those names.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    place = kept.index("text")
    tagged = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            readable = np.flatnonzero(batch.column(len(kept)).to_numpy(zero_copy_only=False)) if network else np.zeros(0, int)
            column = batch.column(place).cast(pa.large_binary())
            texts: list[bytes] = []
            size = done = 0
            for count, row in enumerate(readable.tolist(), 1):
                texts.append(column[row].as_py())
                size += len(texts[-1])
                if size >= batch_bytes or count == len(readable):
                    best, chance = network.predict(texts)
                    names[readable[done:count]] = np.array(network.languages, object)[best]
                    scores[readable[done:count]] = chance
                    texts, size, done = [], 0, count
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return tagged.mapInArrow(work, f"{fields}, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, by a network that never saw the held-out quarter."""
    network = fit(docs.where(~is_held_out() & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text", is_held_out().alias("held_out")), network).drop("text")


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """`docs` without those whose language can't be told: no letters, or a score below `least`.

    If no text has a language to learn from, every document with letters stays.
    """
    network = fit(docs.where(~is_held_out()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, network).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*docs.columns)
