"""Token files with random access: directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that need one, and so on. A bitmap
per level marks the ids that continue, and a directory counts its marks up to
every 512th place, so the place of an id's next chunk is one lookup and one
short count away. Any id is read without decoding others, and frequent ids,
which tokenizers number low, take one byte.

A file: the magic number, then a header of unsigned 64-bit numbers (documents,
ids, levels, then the entries of each level), the documents' ids with a mask of
nulls and their ends, and per level chunks, bitmap and directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchrank.config import scratch_dir
from watchrank.llm.tokens import encoder

MAGIC = b"DACODES1"
BLOCK = 512  # places between two entries of a directory


def encode_ids(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: chunks, continuation bitmap and rank directory."""
    levels = []
    while True:
        more = ids > 255
        bits = np.packbits(np.append(more, np.zeros(-len(more) % BLOCK, bool)), bitorder="little")
        marks = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint64)
        levels.append(((ids & 255).astype(np.uint8), bits, np.concatenate((np.zeros(1, np.uint64), np.cumsum(marks)))))
        ids = ids[more] >> 8
        if not len(ids):
            return levels


def file_bytes(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    levels = encode_ids(ids)
    header = [len(doc_ids), len(ids), len(levels), *(len(chunks) for chunks, _, _ in levels)]
    parts = [MAGIC, np.array(header, "<u8"), np.array([d or 0 for d in doc_ids], "<i8"),
             np.array([d is None for d in doc_ids], np.uint8), np.cumsum(lengths).astype("<u8")]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in [*parts, *(a for level in levels for a in level)])


class TokenFile:
    """One file: `doc_ids`, the documents' `ends`, `token(i)` and `tokens(a, b)`."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        place = 8

        def part(kind: str, count: int) -> np.ndarray:
            nonlocal place
            found = np.frombuffer(data, kind, count, place)
            place += found.nbytes
            return found

        docs, self.size, count = part("<u8", 3).tolist()
        entries = part("<u8", count).tolist()
        numbers, nulls = part("<i8", docs), part("u1", docs)
        self.doc_ids = [None if gone else n for n, gone in zip(numbers.tolist(), nulls.tolist())]
        self.ends = part("<u8", docs).astype(np.int64)
        self.levels = [(part("u1", n), part("u1", -(-n // BLOCK) * BLOCK // 8), part("<u8", -(-n // BLOCK) + 1))
                       for n in entries]

    def _rank(self, level: int, place: int) -> int:
        """How many of the first `place` entries of a level continue."""
        _, bits, directory = self.levels[level]
        block, rest = divmod(place, BLOCK)
        some = np.unpackbits(bits[block * BLOCK // 8:place // 8 + 1], bitorder="little")[:rest]
        return int(directory[block]) + int(some.sum())

    def token(self, place: int) -> int:
        value, shift = 0, 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[place]) << shift
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            place, shift = self._rank(level, place), shift + 8
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from place `start` up to `end`; only their own chunks are read."""
        out = np.zeros(end - start, "<u4")
        where = np.arange(end - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if start == end:
                break
            out[where] |= chunks[start:end].astype("<u4") << np.uint32(8 * level)
            more = np.unpackbits(bits[start >> 3:(end >> 3) + 1], bitorder="little")[start & 7:][:end - start]
            where = where[more.astype(bool)]
            start = self._rank(level, start)
            end = start + len(where)
        return out


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                 drops_space: bool = False, file_ids: int = 8_000_000) -> DataFrame:
    """Write every text's ids to files under `folder`, in ascending order of doc_id.

    `end_id` closes each document; a null or empty text is that id alone. Null
    doc_ids come first; repeated ones stand side by side. Returns the written
    list of files (file, part, number, docs, ids), by which alone the files are
    read: what a lost or repeated task leaves behind is not on it. A file ends
    after the document with which it reaches `file_ids` ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        pieces: list[bytes] = []
        end, size = np.array([end_id], "<u4").tobytes(), 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:04d}-{uuid.uuid4().hex[:12]}"
            lengths = np.array([len(p) // 4 for p in pieces], np.int64)
            with system.open_output_stream(f"{base}/{name}") as out:
                out.write(file_bytes(doc_ids, lengths, np.frombuffer(b"".join(pieces), "<u4")))
            return pa.RecordBatch.from_pylist(
                [{"file": name, "part": part, "number": number, "docs": len(doc_ids), "ids": int(lengths.sum())}],
                schema=pa.schema({"file": pa.string(), "part": pa.int32(), "number": pa.int32(), "docs": pa.int64(), "ids": pa.int64()}))

        encode_texts = encoder(tokenizer_file, drops_space).encode
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), encode_texts(t.as_py() for t in batch.column(1))):
                doc_ids.append(doc_id.as_py())
                pieces.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= file_ids:
                    yield flush()
                    doc_ids, pieces, size, number = [], [], 0, number + 1
        if doc_ids:
            yield flush()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(write, "file string, part int, number int, docs long, ids long")
    listed.write.parquet(f"{folder}/files.parquet")
    return spark.read.parquet(f"{folder}/files.parquet")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files under `folder`: doc_id, start (ids of all
    documents before it), n_tokens and ids (binary, as in `token_pieces`)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['file']}") as source:
                    found = TokenFile(source.read())
                starts = np.concatenate(([0], found.ends[:-1]))
                for a in range(0, len(starts), 1000):
                    pairs = list(zip(starts[a:a + 1000].tolist(), found.ends[a:a + 1000].tolist()))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.doc_ids[a:a + 1000], pa.int64()), pa.array([row["start"] + s for s, _ in pairs], pa.int64()),
                        pa.array([e - s for s, e in pairs], pa.int64()), pa.array([found.tokens(s, e).tobytes() for s, e in pairs], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files.parquet").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    tasks = max(1, files.count())
    return files.select("file", "start").repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each
    document's place and a checksum of its ids."""
    folder = scratch_dir(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer_file)
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
