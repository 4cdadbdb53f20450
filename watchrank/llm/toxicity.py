"""Grades of toxicity by cumulative-link ordinal regression.

One weight for each word or word beginning says how far it moves a text up the
scale, and a row of ascending thresholds cuts the scale into grades: P(grade <= k) is the logistic
function of threshold k less the text's place. All thresholds share the weights.
The result is the expected grade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import written

#: Everything but letters parts words; A-Z count as a-z. Bytes above 127 belong to letters.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

#: Beginnings of words, in bytes, that are features beside the words: stems take many endings.
STEMS = (5, 6, 7, 8)


def features(text: str, wanted: dict[bytes, float] | None = None) -> Counter[bytes]:
    """How often each word and each word beginning stands in a text; `wanted` leaves out the others."""
    found: Counter[bytes] = Counter()
    for word, count in Counter(text.encode().translate(_LETTERS).split()).items():
        for feature in (word, *[word[:n] for n in STEMS if n < len(word)]):
            if wanted is None or feature in wanted:
                found[feature] += count
    return found


@dataclass
class OrdinalModel:
    words: dict[bytes, float]  # weights
    thresholds: np.ndarray
    cut: float = 0.5  # a text is toxic if grade 0 is less likely than this

    def place(self, text: str) -> float:
        """Where a text stands on the scale: weighted words, a repeated one less each time."""
        return sum(self.words[w] * log1p(n) for w, n in features(text, self.words).items())

    def grades(self, places: np.ndarray) -> np.ndarray:
        """(texts, grades): the probability of each grade."""
        below = 1 / (1 + np.exp(np.clip(places[:, None] - self.thresholds, -50, 50)))
        return np.diff(np.hstack([np.zeros((len(places), 1)), below, np.ones((len(places), 1))]), axis=1)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, count: int, shares: np.ndarray, steps: int = 1500, rate: float = 0.05,
                decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of `count` grades, by gradient ascent on the likelihood.

    `shares` says how much each row counts; they add up to 1. Thresholds are a first one and positive gaps, so they can't cross.
    """
    size = features.shape[1]
    p = np.concatenate([np.zeros(size), [0.0], np.zeros(count - 2)])
    first, second = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[size + 1:])
        edges = np.concatenate([[-50.0], p[size] + np.concatenate([[0.0], np.cumsum(gaps)]), [50.0]])
        place = features @ p[:size]
        upper, lower = (1 / (1 + np.exp(np.clip(place - edges[grades + k], -50, 50))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        up, low = shares * upper * (1 - upper) / chance, shares * lower * (1 - lower) / chance
        to_edges = np.bincount(grades + 1, up, count + 1) - np.bincount(grades, low, count + 1)
        inner = to_edges[1:-1]
        slope = np.concatenate([-(features.T @ (up - low)), [inner.sum()], gaps * np.cumsum(inner[::-1])[::-1][1:]])
        slope[:size] -= decay * p[:size]
        first += 0.1 * (slope - first)
        second += 0.001 * (slope ** 2 - second)
        p += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return p[:size], p[size] + np.concatenate([[0.0], np.cumsum(np.exp(p[size + 1:]))])


def best_cut(clean_chance: np.ndarray, toxic: np.ndarray) -> float:
    """The chance of grade 0 that parts toxic from clean texts best, both classes counting the same.

    Of equally good cuts the nearest to 0.5; that one too if a class is missing.
    """
    if not 0 < toxic.sum() < len(toxic):
        return 0.5
    levels = np.unique(clean_chance)
    cuts = np.append((levels[1:] + levels[:-1]) / 2, 0.5)
    below = [np.searchsorted(np.sort(clean_chance[toxic == k]), cuts, "left") / (toxic == k).sum() for k in (0, 1)]
    right = np.round(below[1] - below[0], 9)
    best = cuts[right == right.max()]
    return float(best[np.abs(best - 0.5).argmin()])


def telling_words(labelled: DataFrame, most: int = 400) -> list[bytes]:
    """Words and word beginnings that set toxic texts apart: the largest scores of a
    two-proportion test on the numbers of documents, toxic and clean."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(features(text))
                yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(found), pa.int32()), pa.array(found, pa.binary())],
                                                 names=["toxic", "word"])

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = max(1, n.get(1, 0)), max(1, n.get(0, 0))
    counts = labelled.select("toxic", "text").mapInArrow(work, "toxic int, word binary").groupBy("word").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("docs")).where("hits >= 3")
    share = F.col("docs") / (toxic + clean)
    score = (F.col("hits") / toxic - (F.col("docs") - F.col("hits")) / clean) / F.sqrt(
        share * (1 - share) * (1 / toxic + 1 / clean) + 1e-9)
    return [bytes(r["word"]) for r in counts.select("word", score.alias("score")).where("score > 4").orderBy(
        F.desc("score"), "word").limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, levels: int = 3) -> OrdinalModel | None:
    """Train on at most `per_label` toxic and as many clean documents.

    `labels` has doc_id and toxic (0 or 1; others are left out). Grade 0 is
    clean. Toxic texts are graded 1 to `levels` by thirds (for three levels) of
    how densely telling words stand in them. Both classes count the same, however
    many texts each has, so a verdict doesn't depend on the mix. A fifth of the
    texts is held out to choose the cut. None without toxic or clean texts.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    even = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, min(1.0, per_label / counts[1])).otherwise(min(1.0, per_label / counts[0]))
    sample = written(docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen.where(even < share).select("doc_id", "toxic")), "doc_id").withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(5)) == 0), "toxicity-sample")
    words = telling_words(sample.where("not held_out"))
    if not words:
        return None
    unit = OrdinalModel({w: float(i) for i, w in enumerate(words)}, np.zeros(1))
    rows = _count_words(sample, unit).collect()
    features = np.zeros((len(rows), len(words)))
    for row, r in enumerate(rows):
        features[row, r["places"]] = np.log1p(r["counts"])
    toxic, density = np.array([r["toxic"] for r in rows]), np.array([sum(r["counts"]) / max(1, r["n_chars"]) for r in rows])
    held = np.array([r["held_out"] for r in rows])
    steps = np.quantile(density[(toxic == 1) & ~held], np.arange(1, levels) / levels)
    grades = np.where(toxic == 1, 1 + np.searchsorted(steps, density, "left"), 0)
    shares = 0.5 / np.maximum(1, np.bincount(toxic[~held], minlength=2))[toxic[~held]]
    weights, thresholds = fit_ordinal(features[~held], grades[~held], levels + 1, shares)
    model = OrdinalModel(dict(zip(words, weights.tolist())), thresholds)
    model.cut = best_cut(model.grades(features[held] @ weights)[:, 0], toxic[held])
    return model


def _count_words(sample: DataFrame, unit: OrdinalModel) -> DataFrame:
    """How often each telling word stands in each text; `unit` maps a word to its number."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            found = [{int(unit.words[w]): n for w, n in features(t, unit.words).items()} for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(t) for t in texts], pa.int64()), pa.array([list(c) for c in found], pa.list_(pa.int32())),
                pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], names=["toxic", "held_out", "n_chars", "places", "counts"])

    return sample.select("toxic", "held_out", "text").mapInArrow(work, "toxic int, held_out boolean, n_chars long, places array<int>, counts array<int>")


def grade(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """doc_id, severity (the expected grade), grade (0 for clean, else the likeliest other) and toxic (whether that is above 0).

    The whole text counts. A null or empty text, or any text without a model, has severity 0.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity, best = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
            if model and batch.num_rows:
                places = np.array([model.place(t.as_py() or "") for t in batch.column(1)], float)
                chances = model.grades(places)
                empty = np.array([not t.as_py() for t in batch.column(1)])
                severity = np.where(empty, 0.0, chances @ np.arange(chances.shape[1]))
                best = np.where(empty | (chances[:, 0] >= model.cut), 0, 1 + chances[:, 1:].argmax(1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(severity), pa.array(best), pa.array(best > 0)],
                                             names=["doc_id", "severity", "grade", "toxic"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {key}, severity double, grade int, toxic boolean")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's expected severity, by a model trained on the labelled ones."""
    return grade(docs, fit(docs, labels))
