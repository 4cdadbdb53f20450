"""Shared passages of made-up documents, against every run of words."""

import random

import pytest

from watchrank.llm import passages

rng = random.Random(21)


def made_up(count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(count)]


def joined(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def changed(words: list[str]) -> list[str]:
    """Two other words: of 120 that leaves 106 of 126 five-word windows in common, a similarity of 0.84."""
    places = rng.sample(range(len(words)), 2)
    return [w + "x" if i in places else w for i, w in enumerate(words)]


def places(found, doc: int) -> list[tuple[int, int]]:
    return [(r["start"], r["end"]) for r in found if r["doc_id"] == doc]


def test_every_shared_run_is_found(spark):
    pool = [made_up(rng.randint(30, 140)) for _ in range(12)]
    texts = []
    for _ in range(90):
        parts = []
        for passage in rng.sample(pool, rng.randint(0, 4)):
            a = rng.randint(0, len(passage) // 2)
            parts += [made_up(rng.randint(0, 25)), passage[a:a + rng.randint(20, 120)]]
        texts.append(joined(*parts, made_up(rng.randint(0, 40))))
    texts += texts[:20]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    seen, runs = set(), 0
    for doc, text in enumerate(texts):
        words, own = text.split(), set()
        starts = [0]
        for word in words:
            starts.append(starts[-1] + len(word) + 1)
        spans = places(found, doc)
        for i in range(len(words) - 49):
            run = tuple(words[i:i + 50])
            own.add(run)
            if run in seen:
                runs += 1
                assert any(a <= starts[i] and b >= starts[i + 50] - 1 for a, b in spans), (doc, i)
        seen |= own
    assert runs > 1000


@pytest.mark.parametrize("with_parts", [False, True])
def test_changed_passages(spark, with_parts):
    """The last document of each group has a changed copy of a passage; others may have its parts before."""
    texts, hidden = [], []
    for _ in range(60):
        passage = made_up(120)
        if with_parts:
            texts += [joined(made_up(30), passage[:60], made_up(30)), joined(made_up(30), passage[60:], made_up(30))]
        texts.append(joined(made_up(50), passage, made_up(50)))
        before, copy = made_up(40), changed(passage)
        hidden.append((len(texts), len(joined(before)) + 1, len(joined(copy))))
        texts.append(joined(before, copy, made_up(40)))
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    caught = 0
    for doc, start, size in hidden:
        inside = set()
        for a, b in places(found, doc):
            inside |= set(range(max(a, start), min(b, start + size)))
        caught += len(inside) >= 0.8 * size
    assert caught >= 0.9 * len(hidden)
