"""Sinks, the metric history, the weekly replay and incremental state."""

import csv
import datetime as dt
import io
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duck
from conftest import data_dir
from tiny import write_tables
from watchrank.models.factors import fixture_model, load_model, read_model_table, save_model
from watchrank.operators import catalog, features
from watchrank.operators.recommend import recommendation_documents
from watchrank.plans import jobs
from watchrank.plans.replay import weekly_replay
from watchrank.sources.scans import scan_week
from watchrank.sources.tables import TableSource
from watchrank.streaming.upsert import read_progress, upsert_ratings


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("tiny")))


def test_csv_round_trip(spark, tiny, scratch):
    lines = [r["line"] for r in jobs.export_catalog_csv(spark, tiny, scratch + "/csv").collect()]
    parsed = sorted(next(csv.reader(io.StringIO(line))) for line in lines)
    catalog = TableSource(spark, tiny).programs().where("e_bool = 0").orderBy("program_id").collect()
    assert len(parsed) == len(catalog)
    by_id = {row[0]: row for row in parsed}
    assert by_id["1"][1] == 'b "quoted"' and by_id["1"][3] == ""
    assert by_id["0"][3] == "drama, comedy"
    raw = {line.split(",", 1)[0]: line for line in lines}
    assert raw["1"] == '1,"b ""quoted""",TV,"",2019,All'
    assert raw["2"] == "2,c,film,,,"


def test_recommendation_documents_by_brute_force(spark):
    base = data_dir("sf0.001")
    docs = {r["subsr_id"]: json.loads(r["document"]) for r in jobs.export_recommendations_json(spark, base).collect()}
    con = duck(base)
    ratings = con.execute(features.RATINGS_SQL.format(week=40)).df()
    items = sorted(int(i) for i in ratings["program_id"].unique())
    marked = ratings[(ratings["watched"] == 1) & ratings["rating"].notna()]
    seen = {(int(u), int(i)) for u, i in zip(marked["subsr_id"], marked["program_id"])}

    def score(u, i):
        return (i % 7) / 16 + sum((((u * (j + 3) + j) % 11 - 5) / 8) * (((i * (j + 5) + 2 * j) % 13 - 6) / 8) for j in range(4))

    assert set(docs) == {int(u) for u in ratings["subsr_id"].unique()}
    for u, doc in list(docs.items())[:20]:
        cands = [i for i in items if (u, i) not in seen]
        best = sorted(cands, key=lambda i: (-score(u, i), i))[:10]
        assert doc["columns"] == ["program_id", "pred_rating"]
        assert [int(d[0]) for d in doc["data"]] == best
        assert [d[1] for d in doc["data"]] == [score(u, i) for i in best]
        assert doc["index"] == [cands.index(i) for i in best]


def test_replay_reads_each_log_once(spark, scratch):
    reads = []

    class Counted(TableSource):
        def table(self, name):
            reads.append(name)
            return super().table(name)

    base = data_dir("odd")
    found = weekly_replay(spark, base, scratch + "/counted", 40, 42, tables=Counted(spark, base))
    assert found.count() == 18 and reads.count("watch_log") == reads.count("click_log") == 1


def test_ratings_of_any_cutoff_come_from_the_weekly_table(spark):
    source = TableSource(spark, data_dir("odd"))
    shares = features.weekly_shares(source.watch_log(), source.click_log(), 38, 45)
    for week in (38, 41, 45):
        got, want = features.ratings_upto(shares, week), features.ratings(source.watch_log(), source.click_log(), week)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_model_round_trip(spark, scratch):
    users = spark.createDataFrame([(1,), (2 ** 40,)], "subsr_id long")
    items = spark.createDataFrame([(3,), (5,)], "program_id long")
    model = fixture_model(users, items)
    save_model(model, scratch + "/m")
    assert sorted(map(tuple, read_model_table(spark, scratch + "/m").collect())) == sorted(map(tuple, model.table().collect()))
    other = fixture_model(users.limit(1), items)
    save_model(other, scratch + "/m")
    assert load_model(spark, scratch + "/m").users.count() == 1


def _split_log(folder, name, parts):
    table = pq.read_table(f"{folder}/{name}.parquet")
    os.makedirs(f"{folder}/stream/{name}.parquet", exist_ok=True)
    size = table.num_rows // parts + 1
    for k in range(parts):
        pq.write_table(table.slice(k * size, size), f"{folder}/stream/{name}.parquet/part-{k}.parquet")


def test_streams_resume_without_double_counting(spark, tiny, scratch):
    _split_log(tiny, "watch_log", 3)
    _split_log(tiny, "click_log", 2)
    base = tiny + "/stream"
    state = scratch + "/watch"
    first = jobs.streaming_pair_watch_stats(spark, base, state)
    want = features.pair_watch_stats(TableSource(spark, tiny).watch_log(), None)
    key = lambda df: sorted(map(tuple, df.select("subsr_id", "program_id", "watch_tms_max", "watch_cnt").collect()))
    assert key(first) == key(want)
    assert key(jobs.streaming_pair_watch_stats(spark, base, state)) == key(want)
    aud_state = scratch + "/aud"
    first = sorted(map(tuple, jobs.streaming_item_audience(spark, base, aud_state).collect()))
    again = sorted(map(tuple, jobs.streaming_item_audience(spark, base, aud_state).collect()))
    src = TableSource(spark, tiny)
    batch = sorted(map(tuple, catalog.item_audience(src.watch_log(), src.click_log(), None).collect()))
    assert first == again == batch == [(0, 2), (1, 2), (2, 1), (3, 2), (4, 1)]


def test_streamed_pairs_have_one_row_each(spark, tiny, scratch):
    """Files arrive between runs: the stored table has the newest values of each pair, and no others."""
    rows = pq.read_table(f"{tiny}/watch_log.parquet")
    folder, state = scratch + "/arriving/watch_log.parquet", scratch + "/state"
    os.makedirs(folder)
    for n in range(3):
        pq.write_table(rows.slice(n * (rows.num_rows // 3), rows.num_rows if n == 2 else rows.num_rows // 3), f"{folder}/{n}.parquet")
        found = jobs.streaming_pair_watch_stats(spark, scratch + "/arriving", state).collect()
        want = features.pair_watch_stats(TableSource(spark, scratch + "/arriving").watch_log(), None)
        assert sorted(map(tuple, found)) == sorted(map(tuple, want.select("subsr_id", "program_id", "watch_tms_max", "watch_cnt").collect()))
    assert read_progress(spark, state + "/table").count() >= 3


def test_week_scan_finds_unusual_years(spark):
    days = spark.sql("SELECT timestamp_ntz'1969-10-08' AS log_dt UNION ALL SELECT timestamp_ntz'2024-10-08' UNION ALL "
                     "SELECT timestamp_ntz'2024-10-20' UNION ALL SELECT timestamp_ntz'2099-10-08' UNION ALL SELECT NULL")
    assert sorted(r["log_dt"].year for r in scan_week(days, 40).collect()) == [1969, 2024, 2099]


def test_ratings_upsert_is_idempotent(spark, tiny, scratch):
    table = scratch + "/ratings"
    first = jobs.ratings_upsert(spark, tiny, table, window_days=7)
    want = features.ratings(TableSource(spark, tiny).watch_log(), TableSource(spark, tiny).click_log(), None)
    rows = lambda df: sorted(map(tuple, df.select("subsr_id", "program_id", "rating", "watched").collect()))
    assert rows(first) == rows(want)
    assert rows(jobs.ratings_upsert(spark, tiny, table, window_days=7)) == rows(want)
    batches = spark.read.json(table + "/_progress").count()
    assert batches > 3


def test_ratings_upsert_finds_rows_that_arrive_between_runs(spark, tiny, scratch):
    source = TableSource(spark, tiny)
    watch, clicks, table = source.watch_log(), source.click_log(), scratch + "/ratings"
    cut = watch.agg(F.min("load_dt")).first()[0] + dt.timedelta(days=3)
    early = F.col("load_dt") <= F.lit(cut).cast("timestamp_ntz")
    rows = lambda df: sorted(map(tuple, df.select("subsr_id", "program_id", "rating", "watched").collect()), key=str)
    upsert_ratings(watch.where(early), clicks.where(early), table, 28)
    assert rows(upsert_ratings(watch, clicks, table, 28)) == rows(features.ratings(watch, clicks, None))


def test_documents_for_subscribers_without_candidates(spark):
    recs = spark.createDataFrame([(1, 1, 2 ** 60 + 1, 0.5, 0)], "subsr_id long, rank int, program_id long, pred_rating double, cand_pos int")
    found = {r["subsr_id"]: json.loads(r["document"]) for r in
             recommendation_documents(recs, spark.createDataFrame([(1,), (2,)], "subsr_id long")).collect()}
    assert found[1]["data"] == [[2 ** 60 + 1, 0.5]] and found[1]["index"] == [0]
    assert found[2] == {"columns": ["program_id", "pred_rating"], "index": [], "data": []}


def test_approximations(spark):
    base = data_dir("odd")
    est = jobs.approx_item_audience(spark, base).join(jobs.item_audience(spark, base), "program_id")
    close = est.select(F.avg((F.abs(F.col("audience_est") - F.col("audience")) <= 0.05 * F.col("audience")).cast("double"))).first()[0]
    assert close >= 0.95
    caps = jobs.approx_quantile_caps(spark, base).first()
    pairs = features.pair_activity(TableSource(spark, base).watch_log(), TableSource(spark, base).click_log(), 40)
    # Click counts are so small that no cap comes nearer than this.
    for col, cap, off in (("click_cnt", caps["click_cap"], 0.05), ("watch_cnt", caps["watch_cap"], 0.01)):
        share = pairs.where(F.col(col).isNotNull()).select(F.avg((F.col(col) <= cap).cast("double"))).first()[0]
        assert abs(share - 0.95) <= off
