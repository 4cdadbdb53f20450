"""Finds passages that documents share, word for word or nearly so.

Some of each text's five-word windows serve as seeds: those with the smallest
hash among their neighbours, so that equal stretches of text choose equal seeds.
A seed is joined to the first document that has it, never to all of them. Seeds
that follow one another in both documents are chained: a Fenwick tree finds the
best predecessor of each, and gaps cost. A chain shows where to align the two
texts word by word; what agrees well over enough words is a shared passage.

The first document with a seed needn't have the passage around it. So where all
seeds of a stretch stand in earlier documents, but no passage found so far covers it,
there are two more kinds of keys, each joined to the first document that has it: each run
of as many words as a passage needs, and each two seeds that stand near one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.llm.common import written

WORDS = 5  # in a seed
WINDOW = 16  # neighbours among which a seed is the smallest
NEXT = 3  # seeds after one that make pairs with it
MARGIN = 512  # bytes around a chain in which its passage may end
REACH = 24  # words over which an alignment looks for the next agreement

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)
_MIX = np.random.default_rng(11).integers(1, 2**63, 64 + WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of each word of texts that stand in `data` one after another, up to `ends`."""
    blank = _SPACE[data]
    opens = ~blank
    opens[1:] &= blank[:-1]
    firsts = np.concatenate(([0], ends[:-1]))
    firsts = firsts[firsts < len(data)]
    opens[firsts] = ~blank[firsts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = (_LOWER[data[starts[0]:]] + np.uint64(1)) * (_MIX[inside & 63] + (inside >> 6).astype(np.uint64) * _MIX[1])
    values[blank[starts[0]:]] = 0
    words = np.add.reduceat(values, starts - starts[0])
    return starts, words ^ (words >> np.uint64(29))


def seeds_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds of texts that stand in `data` one after another, up to `ends`.

    Returns for each seed its hash, its text, its byte in the text, and its word's number.
    """
    starts, words = words_of(data, ends)
    if len(starts) < WORDS + WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    count = len(words) - WORDS + 1
    hashes = sum(words[j:j + count] * _MIX[64 + j] for j in range(WORDS))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX[0]
    hashes ^= hashes >> np.uint64(31)
    text = np.searchsorted(ends, starts, "right")
    least = hashes[:count - WINDOW + 1].copy()
    for j in range(1, WINDOW):
        np.minimum(least, hashes[j:j + len(least)], out=least)
    least[text[:len(least)] != text[WORDS + WINDOW - 2:]] = 0  # windows of two texts
    widest = np.zeros(count, np.uint64)
    for j in range(WINDOW):
        np.maximum(widest[j:j + len(least)], least, out=widest[j:j + len(least)])
    chosen = np.flatnonzero((widest == hashes) & (hashes > 0))
    first_word = np.searchsorted(starts, np.concatenate(([0], ends[:-1])))
    begin = np.concatenate(([0], ends[:-1]))
    return hashes[chosen].view(np.int64), text[chosen], starts[chosen] - begin[text[chosen]], chosen - first_word[text[chosen]]


def seeds(docs: DataFrame, slice_bytes: int = 1_000_000) -> DataFrame:
    """seed, doc_id, at (byte of the text) and nth (word of the text)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            sizes = np.array([len(t.as_py() or b"") for t in texts])
            total = np.cumsum(sizes)
            a = 0
            while a < len(sizes):
                b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + slice_bytes, "right")))
                data = np.frombuffer(b"".join(t.as_py() or b"" for t in texts[a:b]), np.uint8)
                found, text, at, nth = seeds_of(data, np.cumsum(sizes[a:b]))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column(0).take(pa.array(text + a, pa.int64())),
                                                  pa.array(at.astype(np.int32)), pa.array(nth.astype(np.int32))],
                                                 names=["seed", "doc_id", "at", "nth"])
                a = b

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(work, f"seed long, doc_id {key}, at int, nth int")


def runs_of(text: bytes, stretches: list[tuple[int, int]], size: int) -> tuple[np.ndarray, ...]:
    """Each run of `size` words inside the stretches (first word, word after the last).

    Returns its hash, its first byte, the byte after its last, and its first word's number.
    """
    data = np.frombuffer(text, np.uint8)
    starts, words = words_of(data, np.array([len(data)]))
    count = len(words) - size + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    inside = np.zeros(len(words) + 1, np.int64)
    for first, end in stretches:
        inside[max(first, 0):end] = 1
    inside = np.concatenate(([0], np.cumsum(inside)))
    nth = np.flatnonzero(inside[size:size + count] - inside[:count] == size)
    # sums of words times powers of an odd number, which has an inverse modulo 2 ** 64
    factor = int(_MIX[2])
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), factor, np.uint64)))))
    back = np.cumprod(np.full(count, pow(factor, -1, 1 << 64), np.uint64))
    hashes = (total[nth + size] - total[nth]) * back[nth]
    solid = ~_SPACE[data]
    stops = np.flatnonzero(solid & np.append(~solid[1:], True)) + 1
    return hashes.view(np.int64), starts[nth], stops[nth + size - 1], nth


def in_stretches(found: DataFrame) -> DataFrame:
    """`found` with first and end: between which words its stretch lies.

    Seeds are at most `WINDOW` words apart, so where a wider gap is between those of `found`, no
    run of words that holds no other seeds can span it.
    """
    in_order = Window.partitionBy("doc_id").orderBy("nth")
    apart = (F.col("nth") - F.lag("nth").over(in_order) > WINDOW).cast("int")
    stretch = Window.partitionBy("doc_id", "stretch")
    return found.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("stretch", F.sum("apart").over(in_order)).withColumn(
        "first", F.greatest(F.min("nth").over(stretch) - WINDOW + 1, F.lit(0))).withColumn(
        "end", F.max("nth").over(stretch) + WORDS + WINDOW - 1).drop("apart", "stretch")


def open_seeds(held: DataFrame, passages: DataFrame, size: int) -> DataFrame:
    """Seeds around which a run of `size` words may stand in an earlier document, though no passage holds it.

    `held` has the seeds that an earlier document has as well, and `passages` the
    words (first_word, end_word) of those found so far.
    """
    known = passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("known"))
    begin, end = F.greatest("first", F.col("nth") + WORDS - size), F.least("end", F.col("nth") + size)
    covered = F.exists("known", lambda p: (p["first_word"] <= begin) & (p["end_word"] >= end))
    return in_stretches(held.select("seed", "doc_id", "nth")).where(F.col("end") - F.col("first") >= size).join(
        known, F.col("doc_id") == F.col("id"), "left").where(~F.coalesce(covered, F.lit(False))).select("seed").distinct()


def seed_pairs(repeated: DataFrame) -> DataFrame:
    """Each seed with each of the next `NEXT`, so that a changed word between them does no harm, joined to the first document that has both.

    Left out are pairs whose seeds both have that first holder already.
    """
    in_order = Window.partitionBy("doc_id").orderBy("nth")
    following = F.array(*[F.struct(*[F.lead(c, n).over(in_order).alias(c) for c in ("seed", "nth", "other")]) for n in range(1, NEXT + 1)])
    pairs = written(repeated.withColumn("following", following).select("doc_id", "at", "nth", "other", "seed", F.explode("following").alias("next")).where(
        F.col("next.nth") - F.col("nth") <= NEXT * WINDOW).select(
        "doc_id", "at", "nth", "other", F.col("next.other").alias("next_other"), F.xxhash64("seed", "next.seed").alias("pair")), "seed-pairs")
    firsts = written(pairs.groupBy("pair").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("pair", F.col("first.doc_id").alias("holder"), F.col("first.at").alias("other_at")), "first-pairs")
    return pairs.join(firsts, "pair").where("doc_id > holder and not (other = holder and next_other = holder)").select(
        "doc_id", F.col("holder").alias("other"), "at", "nth", "other_at")


def whole_runs(docs: DataFrame, repeated: DataFrame, size: int) -> DataFrame:
    """Runs of `size` words that stand in an earlier document as well, each with the first that has it.

    `repeated` has doc_id and nth of the seeds that such runs may hold.
    """
    stretches = in_stretches(repeated).select("doc_id", "first", "end").distinct().where(F.col("end") - F.col("first") >= size).groupBy(
        F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("first", "end")).alias("stretches"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(*batch.columns):
                found, at, until, nth = runs_of(text.as_py(), [(s["first"], s["end"]) for s in wanted.as_py()], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int64()), pa.array(np.full(len(found), doc.as_py(), np.int64)), pa.array(at.astype(np.int32)),
                     pa.array(until.astype(np.int32)), pa.array(nth.astype(np.int32))], names=["run", "doc_id", "at", "until", "nth"])

    runs = written(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text")).join(stretches, "id").select(
        "id", "text", "stretches").mapInArrow(work, "run long, doc_id long, at int, until int, nth int"), "runs")
    firsts = written(runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("run", F.col("first.doc_id").alias("other"), F.col("first.at").alias("other_at")), "first-runs")
    return runs.join(firsts, "run").where("doc_id > other").select("doc_id", "other", "at", "until", "nth", "other_at")


def chain(at: np.ndarray, other: np.ndarray, reward: float = 40.0, cost: float = 0.05, widest: int = 400) -> list[np.ndarray]:
    """Chains of matches that ascend in both texts; `at` is ascending.

    A chain's score is `reward` for each match less `cost` for each byte of gap
    in either text. Gaps count from match to match, so the score so far plus the
    cost of both places is what predecessors compete by, and a Fenwick tree over
    the other text's places keeps the best. Gaps over `widest` bytes end a chain.
    """
    steps, others = np.diff(at), np.diff(other)
    if (others > 0).all() and (steps > 0).all():  # in order already: each match's best predecessor is the one before
        return np.split(np.arange(len(at)), np.flatnonzero((steps > widest) | (others > widest)) + 1)
    order = np.unique(other, return_inverse=True)[1] + 1
    size = int(order.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = np.zeros(len(at)), np.full(len(at), -1)
    waiting: list[int] = []  # matches at the same place can't follow one another
    for i in range(len(at)):
        if waiting and at[waiting[0]] < at[i]:
            for j in waiting:
                entry, k = (score[j] + cost * (at[j] + other[j]), j), int(order[j])
                while k <= size:
                    tree[k] = max(tree[k], entry)
                    k += k & -k
            waiting = []
        best, k = (-np.inf, -1), int(order[i]) - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - cost * (at[i] + other[i])
        j = best[1]
        if gain > 0 and at[i] - at[j] <= widest and other[i] - other[j] <= widest:
            score[i], before[i] = gain, j
        score[i] += reward
        waiting.append(i)
    chains, used = [], np.zeros(len(at), bool)
    for i in np.argsort(-score, kind="stable"):
        members = []
        while i >= 0 and not used[i]:
            used[i] = True
            members.append(i)
            i = before[i]
        if members:
            chains.append(np.array(members[::-1]))
    return chains


def chains(matches: DataFrame, least_words: int) -> DataFrame:
    """One row for each chain that may hold a passage of `least_words` words."""
    slack = 2 * (WINDOW + WORDS)

    def of_pair(rows: dict[str, np.ndarray], a: int, b: int) -> Iterator[tuple]:
        at, other, nth = rows["at"][a:b], rows["other_at"][a:b], rows["nth"][a:b]
        new = np.append(True, (np.diff(at) != 0) | (np.diff(other) != 0))
        at, other, nth = at[new], other[new], nth[new]
        if nth[-1] - nth[0] + slack < least_words:
            return
        for found in chain(at, other):
            first, last = found[0], found[-1]
            if nth[last] - nth[first] + slack >= least_words:
                yield rows["doc_id"][a], rows["other"][a], int(at[first]), int(at[last]), int(other[first]), int(other[last]), int(nth[first])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches([batch]) if batch is not None else None
            if rest is not None:
                table = pa.concat_tables([rest, table]) if table is not None else rest
            if table is None or not table.num_rows:
                continue
            rows = {name: table.column(name).to_numpy() for name in table.column_names}
            new = np.flatnonzero((np.diff(rows["doc_id"]) != 0) | (np.diff(rows["other"]) != 0)) + 1
            bounds = [0, *new.tolist(), *([table.num_rows] if batch is None else [])]
            found = [row for a, b in zip(bounds, bounds[1:]) for row in of_pair(rows, a, b)]
            rest = table.slice(bounds[-1])
            columns = list(zip(*found)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 5)],
                                             names=["doc_id", "other", "at", "until", "other_at", "other_until", "nth"])

    return matches.repartition("doc_id").sortWithinPartitions("doc_id", "other", "at", "other_at").mapInArrow(
        work, "doc_id long, other long, at int, until int, other_at int, other_until int, nth int")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def agreeing_runs(a: list[bytes], b: list[bytes], i: int, j: int) -> list[tuple[int, int, int]]:
    """Runs (place in a, place in b, words) on which the texts agree, from an agreement at i, j onwards.

    After a difference the nearest place counts where both go on with three equal words.
    """
    runs = []
    while True:
        start = i, j
        while a[i:i + 64] == b[j:j + 64] and i + 64 <= len(a) and j + 64 <= len(b):
            i, j = i + 64, j + 64
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i > start[0]:
            runs.append((*start, i - start[0]))
        for far in range(1, 2 * REACH):
            step = next(((x, far - x) for x in range(max(0, far - REACH), min(far, REACH) + 1)
                         if len(part := a[i + x:i + x + 3]) == 3 and part == b[j + far - x:j + far - x + 3]), None)
            if step:
                i, j = i + step[0], j + step[1]
                break
        else:
            return runs


def align(a: bytes, b: bytes, at: int, other_at: int, least_words: int, similarity: float,
          cut: tuple[bool, bool] = (False, False)) -> list[tuple[int, int, int, int, float]]:
    """Passages that two texts share around a common seed: (start and end in a, start in b, words, similarity).

    `cut` says whether `a` starts and ends inside a longer text: then its first and last word may
    be fragments, even of a character, and belong to no passage. Similarity is the share of five-word windows that agree. Runs are joined as
    long as the whole stays similar enough.
    """
    left, right = a[:at].split(), b[:other_at].split()
    words, others = left + a[at:].split(), right + b[other_at:].split()
    lower, other_lower = [w.lower() for w in words], [w.lower() for w in others]
    for place, is_cut in zip((0, -1), cut):
        if is_cut:
            lower[place] = b""  # equals no word
    back = agreeing_runs(lower[:len(left)][::-1], other_lower[:len(right)][::-1], 0, 0)
    runs = [(len(left) - i - n, len(right) - j - n, n) for i, j, n in back[::-1]] + agreeing_runs(lower, other_lower, len(left), len(right))
    passages: list[list] = []  # first run, last run, agreeing windows
    for run in runs:
        if passages:
            first, last, same = passages[-1]
            joined = last[0] + last[2] == run[0] and last[1] + last[2] == run[1]
            more = same + max(0, run[2] - WORDS + 1) + (min(last[2], WORDS - 1) if joined else 0)
            windows = run[0] + run[2] - first[0] + run[1] + run[2] - first[1] - 2 * (WORDS - 1)
            if joined or more >= similarity * (windows - more):
                passages[-1][1:] = [run, more]
                continue
        passages.append([run, run, max(0, run[2] - WORDS + 1)])
    places, place = [], 0
    found = []
    for first, last, same in passages:
        count = last[0] + last[2] - first[0]
        if count >= least_words:
            if not places:
                for word in words:
                    place = a.index(word, place)
                    places.append(place)
                    place += len(word)
            end = last[0] + last[2] - 1
            windows = count + last[1] + last[2] - first[1] - 2 * (WORDS - 1)
            found.append((places[first[0]], places[end] + len(words[end]), first[1], count, min(1.0, same / max(1, windows - same))))
    return found


def aligned_passages(docs: DataFrame, chained: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Passages that the texts share around each chain, with their place in bytes (start, end) and in words (first_word, end_word).

    One that reaches the end of its text has no end in words.
    """
    chained = written(chained.withColumn("chain", F.monotonically_increasing_id()), "chains")
    wanted = written(chained.select("chain", F.lit(0).alias("side"), F.col("doc_id").alias("id"), "at", "until", "nth").union(
        chained.select("chain", F.lit(1), "other", "other_at", "other_until", "nth")), "slices")
    begin = F.greatest(F.col("at") - MARGIN, F.lit(0))
    cut = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")).join(wanted, "id").select(
        "chain", "side", "id", begin.alias("begin"), (F.col("at") - begin).alias("inside"), "nth",
        (F.octet_length("text") > F.col("until") + MARGIN).alias("goes_on"),
        F.substring(F.col("text"), begin + 1, F.col("until") - begin + MARGIN).alias("bytes"))
    side = F.struct("id", "begin", "inside", "nth", "goes_on", "bytes")
    pairs = cut.groupBy("chain").agg(F.max(F.when(F.col("side") == 0, side)).alias("a"), F.max(F.when(F.col("side") == 1, side)).alias("b"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, begin, at, nth, goes_on, a, other, other_at, b in zip(*(c.to_pylist() for c in batch.columns)):
                for start, end, _, count, alike in align(a, b, at, other_at, least_words, similarity, (begin > 0, goes_on)):
                    first = nth - len(a[start:at].split()) + len(a[at:start].split())
                    last = first + count if goes_on or a[end:].strip() else 2**31 - 1
                    rows.append((doc, begin + start, begin + end, count, alike, other, first, last))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 8, kinds)],
                                             names=["doc_id", "start", "end", "n_words", "similarity", "source_doc_id", "first_word", "end_word"])

    return written(pairs.select("a.id", "a.begin", "a.inside", "a.nth", "a.goes_on", "a.bytes", F.col("b.id").alias("other"),
                                F.col("b.inside").alias("other_at"), F.col("b.bytes").alias("other_bytes")).mapInArrow(
        work, "doc_id long, start long, end long, n_words long, similarity double, source_doc_id long, first_word int, end_word int"), "aligned")


def shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of a document that stand in one with a smaller doc_id as well.

    Returns doc_id, start and end (bytes of the UTF-8 text), n_words, similarity
    and source_doc_id. A document has a row for each passage and source; the
    first holder of a passage has none. Each run of `least_words` words that an
    earlier document has word for word is inside such a row; runs that follow one
    another in the document and have the same source make one passage, even if
    they stand apart in the source. Whole texts count, and null or short ones have
    no passages. The ids are whole numbers. Rows without doc_id take no part; rows that share a
    doc_id aren't compared with one another.
    """
    found = written(seeds(docs), "seeds")
    # a table of its own, so that Spark can split the join where a seed is very frequent
    firsts = written(found.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("seed", F.col("first.doc_id").alias("other"), F.col("first.at").alias("other_at")), "first-holders")
    held = written(found.join(firsts, "seed"), "held-seeds")
    later = held.where("doc_id > other")
    aligned = aligned_passages(docs, chains(later.select("doc_id", "other", "at", "nth", "other_at"), least_words), least_words, similarity)

    repeated = written(held.join(open_seeds(later, aligned, least_words), "seed"), "open-seeds")
    whole = written(whole_runs(docs, repeated.select("doc_id", "nth"), least_words), "whole-runs")
    matches = seed_pairs(repeated).union(whole.where(F.col("nth") % 8 == 0).select("doc_id", "other", "at", "nth", "other_at"))
    # one match is enough here: the seeds around it may belong to other documents
    more = aligned_passages(docs, chains(matches, 0), least_words, similarity)
    columns = ["doc_id", "start", "end", "n_words", "similarity", "source_doc_id"]
    in_order = Window.partitionBy("doc_id", "other").orderBy("nth")
    exact = whole.withColumn("row", F.col("nth") - F.dense_rank().over(in_order)).groupBy("doc_id", "other", "row").agg(
        F.min("at").cast("long").alias("start"), F.max("until").cast("long").alias("end"), (F.max("nth") - F.min("nth") + least_words).cast("long").alias("n_words")).select(
        "doc_id", "start", "end", "n_words", F.lit(1.0).alias("similarity"), F.col("other").alias("source_doc_id"))
    before = Window.partitionBy("doc_id", "source_doc_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return aligned.union(more).select(columns).union(exact).withColumn(
        "covered", F.coalesce(F.max("end").over(before), F.lit(0))).where("end > covered").drop("covered")


def without_shared_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """`docs` with each shared passage left only in the document that had it first.

    A document of which no word remains goes; others keep their place and
    columns, and n_chars, if there, follows the text. Different texts under one
    doc_id stay whole, as a passage's place doesn't tell which of them it is in.
    """
    unclear = docs.groupBy(F.col("doc_id").alias("_id")).agg(
        F.min(F.xxhash64("text")).alias("least"), F.max(F.xxhash64("text")).alias("most")).where("least < most").select("_id")
    spans = written(shared_passages(docs, least_words, similarity).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans")).join(unclear, "_id", "left_anti"), "spans")
    text = F.col("text").cast("binary")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("kept"))
    kept = F.aggregate("_spans", start, lambda done, span: F.struct(
        F.greatest(done["at"], span["end"]).alias("at"),
        F.when(span["start"] > done["at"], F.array_append(done["kept"], F.substring(
            text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")).cast("string"))).otherwise(done["kept"]).alias("kept")),
        lambda done: F.array_join(F.array_append(done["kept"], F.substring(
            text, (done["at"] + 1).cast("int"), F.octet_length("text")).cast("string")), ""))
    cut = docs.join(spans, docs["doc_id"] == spans["_id"], "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)).where(
        F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
