"""The corpus operators on small made-up documents, odd rows included, against plain Python."""

import array
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from watchrank.llm import langid, mixing, packing, passages, quality, search, sharding, simhash, token_store, toxicity
from watchrank.llm.tokens import ChunkEncoder, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, shard string, component_id int, length int"
rng = random.Random(5)


def prose(count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Made-up words, with a full stop or a line break now and then."""
    words = ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]
    return "".join(w + rng.choice([" "] * 12 + [". ", "\n"]) for w in words)


PASSAGE = prose(80)
TEXTS = [None, "", " \n\t ", "one", "Two words", "a b a b a b a b a", "same line\nsame line\n\nother", prose(60), prose(300), prose(9000),
         PASSAGE, prose(40) + PASSAGE + prose(30), prose(100) + PASSAGE, "Größe é ß ½ 東京 <|endoftext|> don't  x", "x" * 5000]


@pytest.fixture(scope="module")
def rows():
    """Every odd text, copies under other ids, and one row twice."""
    texts = TEXTS + [TEXTS[8]] * 5 + [TEXTS[8].replace("a", "A", 3)]
    made = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "é"][i % 4]) for i, t in enumerate(texts)]
    return made + [made[8]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "clash", "clash", 7, 9) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_chunks_give_the_ids_of_whole_texts():
    odd = ["a  b \n\n c", "\n x\n\ny ", "don't stop!! 12 345\t x", "a.\nThen b.\n\nC", "x́ y", "İx Σας", "\xa0y \xa0 z", " lead", "trail "]
    for name, drops in (("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)):
        encoder = ChunkEncoder(tokenizer_path(name), drops, memory=500)  # small, so that it starts afresh
        texts = [t for t in TEXTS + odd if t is not None]
        for text, found in zip(texts, encoder.encode(texts, 2000)):
            assert array.array("I", found).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(docs, empty, rows):
    path = tokenizer_path("word_bpe_49k.json")
    found = packing.pack_documents(docs, path).toPandas()
    sizes = Counter()
    for r in found.sort_values(["sequence_id", "offset"]).itertuples():
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert max(sizes.values()) <= 4096 and len(sizes) == -(-found.length.sum() // 4096)
    tokenizer = ChunkEncoder(path, True).tokenizer
    for i in (0, 9, 12):
        ids = tokenizer.encode(rows[i][1] or "", add_special_tokens=False).ids + [1]
        pieces = found[found.doc_id == i].sort_values("piece")
        assert pieces.length.tolist() == [len(ids[a:a + 4096]) for a in range(0, len(ids), 4096)]
        assert pieces.ids_crc32.tolist() == [zlib.crc32(array.array("I", ids[a:a + 4096]).tobytes()) for a in range(0, len(ids), 4096)]
    assert (found.doc_id == 8).sum() == 2  # a repeated row is packed twice
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_packs_every_piece(seed):
    pick = np.random.default_rng(seed)
    histogram = dict(Counter(pick.integers(1, 101, 400).tolist()))
    plan = packing.plan_sequences(histogram, 100)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 100
        used.update({n: c * times for n, c in Counter(filling).items()})
    assert used == Counter(histogram)
    rooms: list[int] = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        room = next((r for r in rooms if r >= length), 100)  # first fit, the longest first
        if room in rooms:
            rooms.remove(room)
        rooms.append(room - length)
    assert packing.fewest_sequences(histogram, 100) <= sum(times for _, times in plan) <= len(rooms)
    assert packing.plan_sequences({60: 3}, 100) == [((60,), 3)]  # the volume bound of two can't be reached


def test_token_files(spark, docs, empty, rows, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    token_store.write_tokens(docs, scratch + "/tokens", path, file_ids=3000)
    found = token_store.read_tokens(spark, scratch + "/tokens").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted(r[0] for r in rows)
    place, tokenizer = 0, ChunkEncoder(path, False).tokenizer
    for r in found:
        ids = tokenizer.encode(rows[r["doc_id"]][1] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], array.array("I", r["ids"]).tolist()) == (place, ids)
        place += len(ids)
    assert token_store.stored_documents(empty, path).count() == 0


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 200, 256, 70_000, 2**31], 3000).astype("<u4")
    file = token_store.TokenFile(token_store.file_bytes([4, None], np.array([1000, 2000]), ids))
    assert file.doc_ids == [4, None] and file.ends.tolist() == [1000, 3000]
    assert [file.token(i) for i in range(0, 3000, 37)] == ids[::37].tolist()
    for a, b in ((0, 3000), (511, 513), (700, 700), (1023, 2999)):
        assert file.tokens(a, b).tolist() == ids[a:b].tolist()


def test_sharding(spark, docs, empty, rows):
    found = sharding.shard_documents(docs, 5).toPandas()
    assert len(found) == len(rows) and all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert found.set_index("doc_id").loc[0, ["size", "text_crc32"]].tolist() == [16, 0]
    many = sharding.assign_shards(spark.range(20_000), "id", [1.0, 2.0, 1.0], grown_by=1.0).toPandas()
    moved = many[many["shard"] != many.grown_shard]
    assert set(moved.grown_shard) == {3} and len(moved) == pytest.approx(4000, rel=0.1)
    assert (many["shard"] == 1).mean() == pytest.approx(0.5, abs=0.02)
    assert sharding.shard_documents(empty).count() == 0


def test_mixing(spark, docs, empty, rows):
    found = mixing.mix_report(docs).toPandas()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(r.size == sizes[r.doc_id] and r.taken <= 3 * r.size for r in found.rename(columns={"size": "size"}).itertuples(index=False))
    assert mixing.mix_report(empty).count() == 0
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 30 == 1, None).otherwise("b").alias("source"))
    mixed = mixing.mix_report(many).join(many.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).toPandas()
    assert mixed.target.sum() == pytest.approx(mixed["size"].sum()) and (mixed.target <= 3 * mixed["size"]).all()
    assert (abs(mixed.taken - mixed.target) <= 60).all()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_quality_counts(docs, empty, rows):
    found = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r["base_failed"] and r["kept"])
    assert quality.judge(empty).count() == 0


def test_near_duplicates(docs, empty, rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(found[i]["fingerprint"], 16) for i in found}
    label = {i: i for i in prints}
    while (new := {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}) != label:
        label = new
    assert {i: r["component_id"] for i, r in found.items()} == label
    assert prints[0] == prints[1] == prints[2] == 0 and label[15] == 8
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_by_brute_force(docs, rows):
    """A bit is set if it is set in more than half the hashes of all three-word shingles."""
    found = {r["doc_id"]: r["fingerprint"] for r in simhash.near_duplicates(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        assert found[i] == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_targets_by_resharing_step_by_step(spark):
    """What sources above three times their size can't take goes to the others by weight, until none is above."""
    sizes = {"a": 10, "b": 4000, "c": 300, "d": 70, None: 900}
    weight = dict(zip(sizes, (5, 2, 1, 5, 2)))
    want, free = {}, set(sizes)
    while True:
        rest = sum(sizes.values()) - sum(want.values())
        shares = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if shares[s] > 3 * sizes[s]}
        if not above:
            break
        want |= {s: 3 * sizes[s] for s in above}
        free -= above
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 3.0).collect()}
    assert found == pytest.approx(want | shares)


def test_texts_without_an_id_of_their_own_stay(spark):
    a, b, c, d, e = (prose(100) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, b), (None, b), (None, c), (7, c), (8, d), (8, e), (9, e)], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs)
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (7, c), (8, d), (8, e)])
    twice = spark.createDataFrame([(7, a), (8, b + a), (8, d)], "doc_id long, text string")
    assert {r["text"] for r in passages.without_shared_passages(twice).collect()} == {a, b + a, d}


def test_crowded_keys_lose_no_link(spark):
    pick = np.random.default_rng(2)
    near = {int(x) for x in [0] + [1 << int(b) for b in range(40)] + [(1 << int(a)) ^ (1 << int(b)) for a, b in pick.integers(0, 40, (300, 2))]}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"))
    found = simhash.components(links)
    assert found.count() == len(near) and found.select("component").distinct().count() == 1
    assert links.where("bit_count(a ^ b) > 2").isEmpty()


def test_shared_passages(docs, empty, rows):
    found = passages.shared_passages(docs).collect()
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    pairs = {(r["doc_id"], r["source_doc_id"]) for r in found}
    assert {(11, 10), (12, 10)} <= pairs and {(i, 8) for i in range(15, 21)} <= pairs
    assert {d for d, _ in pairs} == {11, 12, *range(15, 21)}
    span = next(r for r in found if r["doc_id"] == 11)
    assert texts[11][span["start"]:span["end"]].split() == PASSAGE.encode().split()
    rest = {r["doc_id"]: r["text"] for r in passages.without_shared_passages(docs).collect()}
    assert PASSAGE.split()[3:70] not in [rest[11].split()[k:k + 67] for k in range(200)] and rest[10] == PASSAGE and 15 not in rest
    assert passages.shared_passages(empty).count() == 0


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    own = random.Random(4)
    text = lambda n: " ".join("".join(own.choices("abcdefgh", k=6)) for _ in range(n))
    words = text(78).split()
    part = lambda a, b: f"{text(60)} {' '.join(words[a:b])} {text(60)}"
    exactly = text(50).split()
    made = [(1, part(0, 49)), (2, part(29, 78)), (20, part(0, 78)), (30, part(0, 78)), (3, "la " * 500), (31, "la " * 400),
            (4, " ".join(exactly[:45])), (5, " ".join(exactly[5:])), (21, f"{text(30)} {' '.join(exactly)} {text(30)}"), (32, " ".join(exactly))]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {(r["doc_id"], r["source_doc_id"]): dict(made)[r["doc_id"]][r["start"]:r["end"]].split() for r in passages.shared_passages(docs).collect()}
    assert found == {(30, 20): words, (31, 3): ["la"] * 400, (32, 21): exactly}
    kept = {r["doc_id"]: r["text"].split() for r in passages.without_shared_passages(docs).collect()}
    assert len(kept[20]) == 198 and len(kept[30]) == 120 and not {31, 32} & set(kept)


def test_passages_begin_and_end_with_whole_words(spark):
    pick = random.Random(8)
    text = lambda n: " ".join("".join(pick.choices("éèü", k=3)) for _ in range(n))  # cut anywhere, fragments look alike
    shared = text(400)
    made = [(i, text(200 + i) + " " + shared + " " + text(150)) for i in range(40)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 40))
    words = {w for _, t in made for w in t.split()}
    for r in found:
        assert set(made[r["doc_id"]][1].encode()[r["start"]:r["end"]].decode().split()) <= words


def test_chains_of_matches_out_of_order():
    at, other = np.array([0, 10, 20, 30, 40]), np.array([100, 110, 5, 120, 130])
    assert passages.chain(at, other)[0].tolist() == [0, 1, 3, 4]


def test_search(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(0, 0.2, (300, 8)).round(2)
    vectors[100:180] = vectors[100]  # many equal vectors, so that ties decide
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (320, [0.5] * 8)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = search.nearest_vectors(table, k=7).toPandas()
    sound = {i: np.floor(np.array(v) * 64) for i, v in data if i < 300 or i == 320}
    for q in (i for i in sound if i % 20 == 0):
        want = sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:7]
        own = found[found.query_id == q].sort_values("rank")
        assert list(zip(-own.score, own.vec_id)) == want
    assert search.nearest_vectors(table.limit(0)).count() == 0


def test_languages(spark, docs, empty):
    made = [(i, prose(rng.randint(5, 200), "abcde" if i % 2 else "fghij"), "x" if i % 2 else "y") for i in range(400)]
    found = langid.language_report(spark.createDataFrame(made, "doc_id long, text string, lang string")).toPandas()
    held = found[found.held_out]
    assert (held.lang_pred == np.where(held.doc_id % 2, "x", "y")).mean() > 0.95 and found.score.between(0, 1).all()
    odd = {r["doc_id"]: r for r in langid.language_report(docs).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (0, 1, 2))
    assert langid.language_report(empty).count() == 0


def test_no_language_to_learn_from_keeps_all_texts(docs, rows):
    kept = langid.in_known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, t, *_ in rows if re.search(r"[^\W\d_]", t or ""))


def test_toxicity(spark, docs, empty):
    made = [(i, prose(60) + (" grobian" * (1 + i % 5) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_report(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic")).toPandas()
    assert (found.toxic == (found.doc_id % 4 == 0)).mean() > 0.98
    mean = found[found.toxic].groupby(found.doc_id % 5).severity.mean()
    assert mean[4] > mean[0]
    assert toxicity.toxicity_report(docs, table.limit(0).select("doc_id", "toxic")).where("severity > 0").isEmpty()
    assert toxicity.toxicity_report(empty, table.select("doc_id", "toxic")).count() == 0


@pytest.mark.parametrize("clean", [200, 1800])
def test_toxicity_does_not_depend_on_the_mix(spark, clean):
    text = lambda word: f"{PASSAGE} {word}"
    made = [(i, text("grobian" if i % 2 else "und"), 1) for i in range(200)]
    made += [(i, text("grobian" if i % 10 == 0 else "und"), 0) for i in range(200, 200 + clean)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_report(table.select("doc_id", "text"), table.select("doc_id", "toxic")).toPandas()
    has_word = found.doc_id.map({i: t.endswith("grobian") for i, t, _ in made})
    assert (found.toxic == has_word).mean() > 0.99


def test_pipeline_stages_keep_the_columns(spark, docs):
    table = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, "")
        assert table.columns == docs.columns, name
