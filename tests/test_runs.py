"""The end-to-end runs on the small tables: what they publish, and that a failed run leaves nothing."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from watchrank.operators import metrics
from watchrank.plans import jobs, runs
from watchrank.schemas import CLICK_LOG, METRIC_NAMES, WATCH_LOG
from watchrank.sources.tables import TableSource, TextSource, typed


def test_weekly_runs_publish_their_outputs(spark, scratch):
    base = data_dir("sf0.001")
    summary = runs.weekly_logistic_run(spark, base, scratch + "/snapshot", scratch + "/catalog").first()
    assert all(0 <= summary[name] <= 1 for name in METRIC_NAMES[:4])
    assert json.loads(spark.read.text(scratch + "/snapshot").first()[0])["values"] == [summary[name] for name in METRIC_NAMES]
    rows = lambda table: sorted(map(tuple, table.collect()), key=str)
    assert rows(spark.read.parquet(scratch + "/catalog")) == rows(jobs.catalog_build_v2(spark, base))
    mine = runs.weekly_explicit_run(spark, base, document_path=scratch + "/list").collect()
    document = json.loads(spark.read.json(scratch + "/list").first()["document"])
    assert document["data"] == [[r["program_id"], r["pred_rating"]] for r in mine]


def test_comparison_ranks_popularity_like_a_plain_count(spark):
    base = data_dir("sf0.001")
    rows = {r["model"]: r for r in runs.model_comparison(spark, base).collect()}
    pairs = jobs.holdout_split_by_time(spark, base, 53).toPandas()
    train, test = pairs[~pairs["is_test"]], pairs[pairs["is_test"]]
    count = train.groupby("program_id").size()
    programs = sorted((r["program_id"] for r in jobs.ratings(spark, base, 53).select("program_id").distinct().collect()),
                      key=lambda i: (-count.get(i, 0), i))
    own = train.groupby("subsr_id")["program_id"].apply(set)
    recalls = []
    for subscriber, held in test.groupby("subsr_id")["program_id"]:
        best = [i for i in programs if i not in own.get(subscriber, set())][:10]
        recalls.append(len(set(best) & set(held)) / len(held))
    assert set(rows) == {"warp", "logistic", "biased", "popularity"}
    assert rows["popularity"]["test_users"] == len(recalls)
    assert rows["popularity"]["Recall"] == pytest.approx(sum(recalls) / len(recalls), abs=1e-5)
    assert rows["warp"]["Recall"] >= 0.75 * rows["popularity"]["Recall"]


def test_text_export_loads_with_its_declared_types(spark, scratch):
    # Made-up rows: an id above 2^53, a name with a line break, an empty and a missing one.
    names = ["two\nlines ", "", None]
    rows = [{f.name: None for f in CLICK_LOG} | {"subsr_id": str(2**60 + k), "program_id": "100012.0", "program_name": name,
             "log_dt": "2024-03-10 02:30:00.000001", "e_bool": "0"} for k, name in enumerate(names)]
    with open(scratch + "/click_log.json", "w") as out:
        out.writelines(json.dumps(row) + "\n" for row in rows)
    found = TextSource(spark, scratch).click_log().orderBy("subsr_id").collect()
    assert [(r["subsr_id"], r["program_id"], r["program_name"]) for r in found] == [(2**60 + k, 100012, n) for k, n in enumerate(names)]
    assert str(found[0]["log_dt"]) == "2024-03-10 02:30:00.000001"


@pytest.mark.parametrize("column, value", [("subsr_id", "12.5"), ("subsr_id", "9" * 20), ("log_dt", "2024-02-30 00:00:00"), ("month", "")])
def test_a_value_that_cannot_be_converted_stops_the_load(spark, column, value):
    with pytest.raises(Exception, match=rf"watch_log\.{column} is not a"):
        typed(spark.createDataFrame([(value,)], f"{column} string"), WATCH_LOG, "watch_log").collect()


def test_import_writes_tables_and_features(spark, scratch):
    base = data_dir("odd")
    source = TableSource(spark, base)
    found = runs.import_dump(spark, source, scratch + "/in")
    assert found.where("log = 'watch'").drop("log").exceptAll(source.watch_log()).isEmpty()
    assert found.count() == source.watch_log().count() + source.click_log().count()
    ratings = spark.read.parquet(scratch + "/in/features/ratings")
    assert ratings.exceptAll(jobs.ratings(spark, base)).isEmpty()
    assert metrics.rmse(ratings.where("rating IS NOT NULL").withColumn("pred_rating", F.col("rating"))).first()["rmse"] == 0
