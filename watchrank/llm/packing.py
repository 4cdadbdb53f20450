"""Packs documents into as few training sequences as possible.

The documents' lengths are all that packing depends on, and there are never
more different lengths than a sequence has tokens. So Spark counts the lengths,
bin completion plans on that short histogram how sequences are filled, and
Spark deals the documents out by the plan, each by its number among those of
its length. The plan is as good for a billion documents as for a hundred, and
no group of documents ends with a sequence of its own that stays half empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import dealt, numbered, written
from watchrank.llm.tokens import encoder

Filling = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 drops_space: bool = True) -> DataFrame:
    """The token ids of every document, cut only where a document exceeds `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before this
    piece), length, and ids (binary: little-endian unsigned 32-bit). `end_id`
    closes each document; a null or empty text is that id alone.
    """
    step = 4 * capacity
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer_file, drops_space).encode
        for batch in batches:
            keys = batch.column(0)
            rows, numbers, pieces, size = [], [], [], 0
            for row, ids in enumerate(encode_texts(t.as_py() for t in batch.column(1))):
                ids += end
                for number, at in enumerate(range(0, len(ids), step)):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(ids[at:at + step])
                size += len(ids)
                if size > 32_000_000:
                    yield _piece_batch(keys, rows, numbers, pieces, capacity)
                    rows, numbers, pieces, size = [], [], [], 0
            yield _piece_batch(keys, rows, numbers, pieces, capacity)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _piece_batch(keys: pa.Array, rows: list[int], numbers: list[int], pieces: list[bytes],
                 capacity: int) -> pa.RecordBatch:
    number = np.array(numbers, "int32")
    return pa.RecordBatch.from_arrays([
        keys.take(pa.array(rows, pa.int64())), pa.array(number), pa.array(number.astype("int64") * capacity),
        pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
    ], names=["doc_id", "piece", "start", "length", "ids"])


def fillings(free: np.ndarray, room: int, most: int) -> list[Filling]:
    """Ways to fill `room` with the lengths that are left, the least waste first.

    `free[n]` counts the pieces of length n. Dominated ways are left out: one
    piece that fits exactly beats any set of smaller ones, and a way that could
    take a longer piece in place of one it has is beaten by that.
    """
    if room <= 0:
        return [()]
    if free[room]:
        return [(room,)]
    lengths = np.flatnonzero(free[:room + 1])
    if not len(lengths):
        return [()]
    longest = int(lengths[-1])
    bulk: Filling = ()
    if room > 3 * longest:
        # Short pieces only: take many of the longest and finish the rest with care.
        bulk = (longest,) * int(min(free[longest], room // longest - 2))
        room -= sum(bulk)
        free = free.copy()
        free[longest] -= len(bulk)
        lengths = np.flatnonzero(free[:room + 1])
        if free[room] or not len(lengths):
            return [bulk + (room,) * bool(free[room])]
    found = [bulk + pair for pair in _exact_pairs(free, room, most)]
    for first in lengths[::-1][:most].tolist():
        if len(found) >= most:
            break
        free[first] -= 1
        found += [bulk + (first, *pair) for pair in _exact_pairs(free, room - first, 1)]
        free[first] += 1
    if not found:
        for first in lengths[::-1][:most].tolist():
            free[first] -= 1
            found.append(bulk + (first, *fillings(free, room - first, 1)[0]))
            free[first] += 1
        found.sort(key=sum, reverse=True)
    return found[:most]


def _exact_pairs(free: np.ndarray, room: int, most: int) -> list[Filling]:
    """Pairs of pieces that fill `room` to the last token, the most uneven first."""
    if room < 2:
        return []
    longer = np.arange(room - 1, (room - 1) // 2, -1)
    fits = (free[longer] > 0) & (free[room - longer] > (longer == room - longer))
    return [(int(a), int(room - a)) for a in longer[fits][:most]]


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: each piece goes where it leaves the least room. Equal sequences are filled together."""
    rooms: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(histogram, reverse=True):
        count = histogram[length]
        while count:
            room = min((r for r in rooms if r >= length), default=capacity)
            filling, times = rooms[room].pop() if room in rooms else ((), count)
            each = min(room // length, count)
            used = min(times, count // each)
            if room in rooms:
                if times > used:
                    rooms[room].append((filling, times - used))
                if not rooms[room]:
                    del rooms[room]
            rooms.setdefault(room - each * length, []).append((filling + (length,) * each, used))
            count -= each * used
    return [group for groups in rooms.values() for group in groups]


def fewest_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A bound that no packing beats: for each size, pieces that leave less room than
    it stand without any piece of that size or more, and volume bounds the rest."""
    count, sizes = np.zeros(capacity + 1, np.int64), np.arange(capacity + 1)
    for length, pieces in histogram.items():
        count[length] = pieces
    number, volume = np.cumsum(count), np.cumsum(count * sizes)
    half = capacity // 2
    least = np.arange(half + 1)
    large = number[capacity] - number[half]
    beside = (number[capacity - least] - number[half]) * capacity - (volume[capacity - least] - volume[half])
    small = volume[half] - volume[np.maximum(least - 1, 0)]
    return int((large + np.maximum(0, -(-(small - np.maximum(0, beside)) // capacity))).max())


def plan_sequences(histogram: dict[int, int], capacity: int, ways: int = 4,
                   steps: int = 10_000) -> list[tuple[Filling, int]]:
    """How to fill sequences: (lengths in one sequence, number of such sequences).

    Bin completion: the longest piece left opens a sequence, and the search
    branches over the undominated fillings of the room beside it, the least
    waste first. A filling is used for as many sequences as its lengths last.
    The best-fit solution is the first incumbent. A branch ends when its
    sequences and the bare volume of what is left, that is its waste so far, reach the
    incumbent. The search stops at the bound that can't be beaten, or after `steps`.
    """
    incumbent = best_fit(histogram, capacity)
    best, bound = sum(times for _, times in incumbent), fewest_sequences(histogram, capacity)
    free = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        free[length] = count
    left, used = int((free * np.arange(capacity + 1)).sum()), 0
    trail: list[list] = []  # fillings to try, the next one's place, how often the last was taken

    def take(sign: int, filling: Filling, times: int) -> None:
        nonlocal left, used
        for length, count in Counter(filling).items():
            free[length] -= sign * count * times
        left -= sign * times * sum(filling)
        used += sign * times

    for _ in range(steps):
        if left == 0 and used < best:
            best, incumbent = used, [(options[at - 1], times) for options, at, times in trail]
        if best <= bound:
            break
        if left and used - (-left // capacity) < best:
            longest = int(np.flatnonzero(free)[-1])
            free[longest] -= 1
            options = [(longest, *rest) for rest in fillings(free, capacity - longest, ways)]
            free[longest] += 1
            trail.append([options, 0, 0])
        else:
            while trail:
                options, at, times = trail[-1]
                take(-1, options[at - 1], times)
                if at < len(options):
                    break
                trail.pop()
            if not trail:
                break
        options, at, _ = trail[-1]
        times = int(min(free[length] // count for length, count in Counter(options[at]).items()))
        take(1, options[at], times)
        trail[-1][1:] = [at + 1, times]
    return incumbent


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """`pieces` with sequence_id and offset, in as few sequences as the plan finds.

    Needs columns doc_id, piece and length (1 to `capacity`); the others are
    carried along, so leave out wide ones. Repeated rows are packed each on
    their own; an empty table gives an empty one.
    """
    pieces = written(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # For each length, in the order of its numbers: from which number on, in which sequences, at which place.
    segments, met, sequence = [], Counter(), 0
    for filling, times in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(Counter(filling).items(), reverse=True):
            segments.append((length, met[length], sequence, count, offset))
            met[length] += count * times
            offset += length * count
        sequence += times
    table = np.array(sorted(segments), np.int64).reshape(-1, 5)
    rows = numbered(pieces, ["length"], dealt("doc_id", "piece"), [F.col("doc_id"), F.col("piece")], "_number")
    at_length, at_number = (pieces.columns + ["_number"]).index("length"), len(pieces.columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at_length, at_number))
            segment = np.empty(len(length), np.int64)
            for value in np.unique(length):
                rows, (a, b) = length == value, firsts[value:value + 2]
                segment[rows] = a + np.searchsorted(table[a:b, 1], number[rows], "right") - 1
            _, first, start, count, offset = table[segment].T
            inside = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at_number], pa.array(start + inside // count), pa.array(offset + inside % count * length)],
                names=[*batch.schema.names[:at_number], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return rows.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in a sequence."""
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
