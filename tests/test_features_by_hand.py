"""Feature semantics on the hand-made tables, with values worked out by hand."""

import datetime as dt

import pytest

from tiny import write_tables
from watchrank.functions.weeks import sunday_week, week_end, week_upto
from watchrank.plans import jobs
from watchrank.sources.tables import SchemaMismatch, TableSource


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("tiny")))


def by_pair(df):
    return {(r["subsr_id"], r["program_id"]): r.asDict() for r in df.collect()}


def test_sunday_week_matches_strftime(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 13000, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", sunday_week("d").alias("w"))
    for row in df.collect():
        assert row["w"] == int(row["d"].strftime("%U")), row["d"]


def test_week_ranges_equal_week_expression(spark):
    start = dt.datetime(2023, 12, 20)
    stamps = [start + dt.timedelta(hours=7 * i) for i in range(400)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    for week in (0, 1, 2, 51, 52, 53):
        exact = {r[0] for r in df.where(week_upto("t", week)).collect()}
        ranged = {r[0] for r in df.where(week_upto("t", week, years=[2023, 2024])).collect()}
        assert exact == ranged, week
    assert week_end(2023, 40) == dt.datetime(2023, 10, 8)


def test_ratings_and_features(spark, tiny):
    feats = by_pair(jobs.pair_features(spark, tiny))
    assert set(feats) == {(0, 0), (0, 1), (0, 3), (1, 1), (2, 2), (2, 3), (3, 4)}
    assert feats[(0, 0)]["watch_tms_max"] == pytest.approx(0.8)
    assert feats[(0, 1)]["watch_tms_max"] == 0.0
    assert feats[(1, 1)]["watch_tms_max"] == pytest.approx(1.5)
    assert feats[(2, 2)]["watch_tms_max"] == pytest.approx(0.25)
    assert feats[(3, 4)]["watch_tms_max"] is None and feats[(3, 4)]["watch_cnt"] == 0.0
    # Named clicks: (2, 3) has one click without a name.
    assert feats[(2, 3)]["click_cnt"] == 0.0
    assert feats[(0, 1)]["click_cnt"] is None
    # Ages from the latest click (2023-10-03 01:00): 26 hours is one day.
    clicks = by_pair(jobs.pair_click_stats(spark, tiny))
    assert clicks[(0, 3)]["click_recency"] == 1
    assert clicks[(1, 1)]["click_recency"] == 0
    caps = jobs.quantile_caps(spark, tiny).first()
    # click counts 1, 1, 3, 0 -> 95th percentile 2.7; watch counts 2, 1, 1, 1, 0 -> 1.8
    assert caps["click_cap"] == pytest.approx(2.7)
    assert caps["watch_cap"] == pytest.approx(1.8)
    assert feats[(1, 1)]["click_cnt"] == pytest.approx(2.7)
    assert feats[(0, 0)]["watch_cnt"] == pytest.approx(1.8)
    assert feats[(0, 3)]["click_recency"] == 0 and feats[(1, 1)]["click_recency"] == 1

    ratings = by_pair(jobs.ratings(spark, tiny))
    assert ratings[(0, 1)]["watched"] is None
    assert ratings[(2, 2)]["watched"] == 1
    assert (2, 0) not in ratings


def test_catalog_views(spark, tiny):
    totals = {r["program_id"]: r["click_total"] for r in jobs.item_click_totals(spark, tiny).collect()}
    assert totals == {0: 1, 1: 3, 2: 0, 3: 2, 4: 0}
    audience = {r["program_id"]: r["audience"] for r in jobs.item_audience(spark, tiny).collect()}
    assert audience == {0: 1, 1: 2, 2: 1, 3: 2, 4: 1}
    built = {r["program_id"]: r.asDict() for r in jobs.catalog_build_v2(spark, tiny).collect()}
    assert set(built) == {0, 1, 2, 3}
    assert built[1]["program_genre"] == "music, drama"
    assert built[2]["program_genre"] is None and built[2]["click_cnt"] == 0.0
    eligible = {r["subsr_id"] for r in jobs.eligible_users(spark, tiny).collect()}
    assert eligible == {0, 1, 2}
    active = {r["subsr_id"] for r in jobs.eligible_active_users(spark, tiny).collect()}
    assert active == {0, 1, 2}


def test_holdout_rules(spark, tiny):
    for rule, n_eligible in (("positive", 3), ("rated", 4)):
        split = jobs.holdout_split(spark, tiny, rule=rule).collect()
        assert len(split) == n_eligible
        assert sum(r["is_test"] for r in split) == 1
    seen_train = {(r["subsr_id"], r["program_id"]) for r in jobs.seen_items(spark, tiny, view="all").collect()}
    assert seen_train == {(0, 0), (1, 1), (2, 2)}


def test_schema_is_checked(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "subsr_id long, program_id string").write.parquet(str(tmp_path / "watch_log.parquet"))
    with pytest.raises(SchemaMismatch):
        TableSource(spark, str(tmp_path)).watch_log()


def test_quarantine_keeps_left_out_rows(spark, tiny, tmp_path):
    target = str(tmp_path / "q")
    valid = jobs.valid_watch_log(spark, tiny, quarantine_dir=target)
    assert valid.count() == 8
    reasons = sorted(r["reason"] for r in spark.read.parquet(target).collect())
    assert reasons == ["e_bool = 1", "e_bool is null"]


def test_score_matrix_has_a_column_for_every_program(spark, tiny):
    n_programs = jobs.ratings(spark, tiny).select("program_id").distinct().count()
    old = spark.conf.get("spark.sql.pivotMaxValues")
    spark.conf.set("spark.sql.pivotMaxValues", str(n_programs - 1))
    try:
        assert len(jobs.score_matrix(spark, tiny).columns) == n_programs + 1
    finally:
        spark.conf.set("spark.sql.pivotMaxValues", old)


def test_score_matrix_against_pivot(spark, tiny):
    wide = jobs.score_matrix(spark, tiny).toPandas().set_index("subsr_id").sort_index()
    ratings = jobs.ratings(spark, tiny).toPandas()
    seen = ratings[(ratings["watched"] == 1) & ratings["rating"].notna()]
    seen_pairs = {(int(u), int(i)) for u, i in zip(seen["subsr_id"], seen["program_id"])}
    assert sorted(wide.columns) == sorted(str(i) for i in ratings["program_id"].unique())
    for u in wide.index:
        for i in wide.columns:
            cell = wide.loc[u, i]
            if (int(u), int(i)) in seen_pairs:
                assert cell == 1
            else:
                assert cell != cell or cell is None
