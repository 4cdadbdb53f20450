"""Near-duplicates by SimHash fingerprints and Golay-code fuzzy hashing.

Similar texts have fingerprints that differ in few bits. A fingerprint's 64 bits
are three segments. With at most two wrong bits, one of three pairs of segments
(first and second, second and third, third and first) has its first segment
intact and at most one wrong bit in the other. The other segment is decoded with
the perfect binary Golay code: every 23-bit word lies within three bits of just
one codeword. If it lies three bits away, the five codewords at four bits are
keys as well; then any two words one bit apart share a key. Equal keys are
joined and the bit distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.llm.common import written
from watchrank.llm.components import components

#: (place of the lowest bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011

#: Up to this many fingerprints under one key are compared pair by pair.
CROWD = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A text's 64 bits: each is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z. Shingles are runs of `shingle` words, repeats included; a
    shorter text is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 1 << 16):
        some = np.array(hashes[a:a + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (a signed long) and text_hash of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), batch.column(2)],
                                             names=["doc_id", "fingerprint", "text_hash"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long, text_hash long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of single bits, and for each remainder the bits that lead to its codewords (-1: none)."""
    single = np.array([_remainder(1 << bit) for bit in range(23)])
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for count in range(5):
        for bits in combinations(range(23), count):
            rest = int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0
            if count < 4 or used[rest] and int(table[rest, 0]).bit_count() == 3:
                table[rest, used[rest]] = sum(1 << b for b in bits)
                used[rest] += 1
    return single, table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The one or six codewords near each 23-bit word, a row each; -1 fills up."""
    single, table = _corrections()
    rest = np.zeros(len(words), np.int64)
    for bit in range(23):
        rest ^= np.where(words >> bit & 1, single[bit], 0)
    return np.where(table[rest] >= 0, table[rest] ^ words[:, None], -1)


def fuzzy_keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the row that each belongs to."""
    parts = [(found.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1) for low, bits in SEGMENTS]
    keys, rows = [], []
    for pair in range(3):
        codewords = near_codewords(parts[(pair + 1) % 3])
        row, column = np.nonzero(codewords >= 0)
        keys.append((pair << 45) | (parts[pair][row] << 23) | codewords[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def fingerprint_links(distinct: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart.

    Under a crowded key, comparing every pair would take the square of its
    fingerprints. There each fingerprint names the 65 values within one bit of
    it: two lie within two bits of each other just if they name a common one,
    which at most 65 can, and those are linked in a row.
    """
    if most_bits != 2:
        raise ValueError("the segments' keys are made for two bits")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = fuzzy_keys(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0).take(pa.array(rows))], names=["key", "fingerprint"])

    keys = written(distinct.select("fingerprint").mapInArrow(work, "key long, fingerprint long"), "fuzzy-keys")
    sizes = written(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key-sizes")
    shared = written(keys.join(sizes, "key"), "shared-keys")
    few = shared.where(F.col("members") <= CROWD)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)).select("a", "b")
    flips = F.array(F.lit(0), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in range(64)])
    named = shared.where(F.col("members") > CROWD).select("fingerprint").distinct().select(
        "fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near"))
    row = named.select(F.col("fingerprint").alias("a"),
                       F.lag("fingerprint").over(Window.partitionBy("near").orderBy("fingerprint")).alias("b"))
    return pairs.union(row.where("b is not null"))


def _classes(found: DataFrame, most_bits: int) -> DataFrame:
    """Each fingerprint's component (a fingerprint in it, never null) and component_id (its smallest doc_id)."""
    distinct = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    linked = components(fingerprint_links(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    heads = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return written(classes.join(heads, "component").select("fingerprint", "component", "component_id"), "components")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """Every row's doc_id, fingerprint (16 hex digits) and component_id.

    A component holds the documents that links of at most `most_bits` different
    bits connect, equal fingerprints included; component_id is its smallest
    doc_id. Texts without words have fingerprint 0 and are linked like any other.
    """
    found = written(fingerprints(docs, shingle), "fingerprints")
    return found.join(_classes(found, most_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """`docs` with one document of each component: that with the smallest doc_id.

    Of its rows that share that doc_id one stays. A document without doc_id stays
    only where its component has none with one. Texts of different components
    all stay, even without doc_id or under the same one.
    """
    found = written(fingerprints(docs, shingle), "fingerprints")
    heads = written(found.join(_classes(found, most_bits), "fingerprint").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("head")).select(
        F.col("head.doc_id").alias("_id"), F.col("head.text_hash").alias("_head")), "heads")
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    return hashed.join(heads, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_head")), "left_semi").dropDuplicates(
        ["doc_id", "_hash"]).select(*docs.columns)
