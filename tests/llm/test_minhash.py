"""Near-duplicates on small made-up texts, odd rows included, against a comparison of every pair."""

import random
import re

import pytest

from pyspark.sql import functions as F

from watchrank.llm.minhash import SKETCH, _to_read_again, least_overlap, near_duplicates

SCHEMA = "doc_id long, text string, n long, component_id string, members int"


def shingles(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_all_pairs(rows):
    """doc_id, size of the set and smallest doc_id that links lead to."""
    sets = {i: shingles(text) for i, text, *_ in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                moved = True
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a crowd of changed copies of two texts, chains of small changes, and odd ones."""
    rng = random.Random(8)

    def words(count):
        return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count)]

    texts = [None, "", " \n ", "one", "ONE", "one two", "one two three", "a a a a a", "a a", "É é", "é é", "x" * 300, " ".join(words(5000))]
    for size, changes in ((140, 18), (40, 4), (400, 45)):
        base = words(size)
        for _ in range(90):
            copy = list(base)
            for place in rng.sample(range(size), rng.randint(0, changes)):
                copy[place] = rng.choice(base) if rng.random() < 0.3 else words(1)[0]
            texts.append(" ".join(copy[rng.randint(0, size // 10):]))
    chain = words(100)
    for step in range(12):
        chain = chain[4:] + words(4)
        texts += [" ".join(chain), "  ".join(chain).upper()]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(3 * i, texts[place], 5, "clash", 9) for i, place in enumerate(order)]


def test_components_against_all_pairs(spark, rows):
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == by_all_pairs(rows)
    assert len(found) == len(rows) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_rows_without_an_id_and_repeated_ones(spark):
    rows = [(None, "a b c d", 1, "", 1), (7, "A b c d", 1, "", 1), (7, "A b c d", 1, "", 1), (None, "e f g", 1, "", 1), (None, None, 1, "", 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 3, 7, False), (7, 3, 7, True), (7, 3, 7, True), (None, 2, None, True), (None, 0, None, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_hide_no_similar_pair():
    rng = random.Random(4)
    for _ in range(300):
        common, own = rng.sample(range(1 << 40), 800), rng.sample(range(1 << 40), 200)
        a, b = set(sorted(common + own[:100])[:SKETCH]), set(sorted(common + own[100:])[:SKETCH])
        assert len(a & b) >= least_overlap(0.8)


def test_few_texts_are_moved_to_be_read_again(spark):
    texts = spark.range(5000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("text_hash"))
    found = {r["doc_id"] for r in _to_read_again(texts, texts.where("doc_id % 100 = 0").select(F.col("text_hash").alias("hash"))).collect()}
    assert set(range(0, 5000, 100)) <= found and len(found) < 60
