"""End-to-end runs: the daily WARP run, the weekly logistic and explicit
runs, and the daily feature build.

Each run reads the source tables with their declared schemas, builds
ratings, holds out a quarter, fits on the training view, evaluates top-10
lists, refits on all pairs for the population lists and publishes its
outputs. Recommendation lists are checkpointed once and reused by every
metric, so the scoring pass runs once per list set.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir
from watchrank.models.biased import fit_biased_mf
from watchrank.models.factors import FactorModel, read_lists, save_model
from watchrank.models.sgd import fit_logistic_mf, fit_warp_mf
from watchrank.operators import catalog, features, metrics, recommend, split, users
from watchrank.plans.context import RunContext
from watchrank.sources import sinks, validate
from watchrank.sources.tables import TableSource

log = logging.getLogger(__name__)


def _lists(model: FactorModel, who: DataFrame, ctx: RunContext, seen: DataFrame, n: int = 10) -> DataFrame:
    ensure_checkpoint_dir(ctx.spark)
    return recommend.recommend_top_n(model, who, ctx.items(), seen, n).checkpoint()


def evaluate_run(ctx: RunContext, fit, population: DataFrame, n: int = 10) -> tuple[DataFrame, FactorModel, DataFrame]:
    """Fit on training pairs, evaluate, refit on all pairs; returns the
    summary row, the refit model and the population lists."""
    ctx.materialize()
    train_model = fit(split.interactions(ctx.masked(), ctx.rule))
    test_lists = _lists(train_model, ctx.test_users(), ctx, split.seen_items(ctx.masked(), ctx.rule), n)
    per_user = metrics.user_metrics(test_lists, ctx.test_pairs(), n)
    full_model = fit(split.interactions(ctx.ratings(), ctx.rule))
    pop_lists = _lists(full_model, population, ctx, split.seen_items(ctx.ratings(), ctx.rule), n)
    summary = metrics.metric_summary(per_user, metrics.list_diversity(test_lists, n), metrics.list_diversity(pop_lists, n))
    return summary, full_model, pop_lists


def daily_warp_run(
    spark: SparkSession, base: str, week: int | None = None, run_id: str = "daily",
    model_path: str | None = None, history_path: str | None = None, first_week: int = 40,
    fit: Callable[[DataFrame], FactorModel] = fit_warp_mf, tables: TableSource | None = None,
) -> DataFrame:
    """Daily run at cutoff ``week``: WARP model, six metrics, published
    model with the population's lists, and metric history. Without ``week`` the cutoff is the week after
    the last one that the history at ``history_path`` has for this run, or
    ``first_week``. The history is written last and names the model version, which
    readers follow: a run that fails at any step changes neither the cutoff nor the model."""
    if week is None:
        week = first_week if history_path is None else next_week(spark, history_path, run_id, first_week)
    ctx = RunContext(spark, base, week, "positive", tables=tables).materialize()
    subscribers = ctx.source.subscribers()
    ctx.source.programs()
    population = users.eligible_active_users(subscribers, ctx.ratings())
    summary, model, lists = evaluate_run(ctx, fit, population)
    summary = summary.checkpoint()
    history = history_path or ctx.out_dir("metric-history")
    version = save_model(model, model_path or ctx.out_dir("warp-model"),
                         lists.select("subsr_id", F.col("rank").cast("int").alias("rank"), "program_id", "pred_rating"), week, history)
    sinks.append_metric_history(summary, run_id, week, history, model=version)
    return summary


def next_week(spark: SparkSession, history_path: str, run_id: str = "daily", first_week: int = 40) -> int:
    """The cutoff week with which a run goes on."""
    return sinks.next_cutoff_week(sinks.read_history(spark, history_path), [run_id], first_week).first()["next_week"]


def population_lists(spark: SparkSession, base: str, week: int = 40, model_path: str | None = None) -> DataFrame:
    """Ten unseen programs for each eligible active subscriber, as the daily run publishes them with its model."""
    path = model_path or RunContext(spark, base).out_dir("warp-model")
    daily_warp_run(spark, base, week, model_path=path)
    return read_lists(spark, path, week)


def model_comparison(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Which model to ship: all of them trained on earlier viewing and tested on later viewing.

    Plain popularity (a program's number of training pairs) is the measure to beat.
    """
    ctx = RunContext(spark, base, 53).materialize()
    pairs = split.holdout_split_by_time(ctx.watch_log(), 53).checkpoint()
    train, test = pairs.where(~F.col("is_test")), pairs.where("is_test")
    weighted = train.select("subsr_id", "program_id", F.lit(1).alias("interaction"), F.col("rating").alias("weight"))
    popularity = train.groupBy("program_id").agg(F.count("*").alias("score"))
    models = {"warp": fit_warp_mf(weighted), "logistic": fit_logistic_mf(weighted), "biased": fit_biased_mf(train), "popularity": None}
    rows = []
    for name, model in models.items():
        lists = recommend.recommend_top_n(model, test.select("subsr_id").distinct(), ctx.items(), train.select("subsr_id", "program_id"),
                                          n, item_scores=popularity).checkpoint()
        diversity = metrics.list_diversity(lists, n)
        per_user = metrics.user_metrics(lists, test, n)
        summary = metrics.metric_summary(per_user, diversity, diversity).drop("all_Diversity")
        test_users = per_user.agg(F.count("*")).scalar()
        rows.append(summary.select(F.lit(name).alias("model"), test_users.alias("test_users"), *summary.columns))
    return reduce(DataFrame.unionByName, rows)


def import_dump(spark: SparkSession, source: TableSource, out_dir: str | None = None, week: int = 40) -> DataFrame:
    """Load a source's tables with their declared types and build the daily features from it.

    The four tables are written to ``out_dir``, the features beside them. Returns
    the rows of both logs as written.
    """
    root = out_dir or RunContext(spark, "").out_dir("imported")
    for name in ("watch_log", "click_log", "programs", "subscribers"):
        source.table(name).write.mode("error").parquet(f"{root}/{name}.parquet")
    daily_feature_build(spark, "", week, root + "/features", source)
    written = TableSource(spark, root)
    rows = written.watch_log().withColumn("log", F.lit("watch")).unionByName(
        written.click_log().withColumn("log", F.lit("click")), allowMissingColumns=True)
    return rows.select("log", *[c for c in rows.columns if c != "log"])


def weekly_logistic_run(
    spark: SparkSession, base: str, snapshot_path: str | None = None, catalog_path: str | None = None,
) -> DataFrame:
    """Weekly run over all history: logistic model on rated pairs, six
    metrics, enriched catalog and an overwritten metrics snapshot. Ratings and
    click totals come from one table of pairs, so each log is read once."""
    s = TableSource(spark, base)
    ensure_checkpoint_dir(spark)
    pairs = features.pair_features_v2(s.watch_log(), s.click_log()).checkpoint()
    ctx = RunContext(spark, base, None, "rated", pairs=pairs)
    subscribers = s.subscribers()
    totals = catalog.item_click_totals_of(pairs)
    catalog.catalog_build_v2(s.programs(), s.genre_overrides(), totals).write.mode("error").parquet(
        catalog_path or ctx.out_dir("catalog")
    )
    population = subscribers.select("subsr_id").join(ctx.ratings().select("subsr_id").distinct(), "subsr_id", "left_semi")
    summary, _, _ = evaluate_run(ctx, fit_logistic_mf, population)
    summary = summary.checkpoint()
    sinks.export_metrics_snapshot(summary, snapshot_path or ctx.out_dir("metrics-snapshot"))
    return summary


def weekly_explicit_run(
    spark: SparkSession, base: str, subscriber: int | None = None, n: int = 10, document_path: str | None = None,
) -> DataFrame:
    """Weekly explicit run: biased factorization on watch ratios, mean
    precision and recall at 10 (logged), and one subscriber's list, which
    is also written as a JSON document."""
    ctx = RunContext(spark, base, None, "rated").materialize()
    ensure_checkpoint_dir(spark)
    model = fit_biased_mf(ctx.masked())
    seen = split.seen_items(ctx.masked(), "rated")
    test_lists = _lists(model, ctx.test_users(), ctx, seen, n)
    pr = metrics.user_metrics(test_lists, ctx.test_pairs(), n).agg(F.avg("precision"), F.avg("recall")).first()
    log.info("explicit model: precision@%d %s, recall@%d %s", n, pr[0], n, pr[1])
    if subscriber is None:
        valid = validate.keyed(ctx.watch_log().where(validate.is_valid()))
        who = valid.agg(F.min("subsr_id").alias("subsr_id"))
    else:
        who = spark.createDataFrame([(int(subscriber),)], "subsr_id long")
    mine = recommend.recommend_top_n(model, who, ctx.items(), seen, n).checkpoint()
    sinks.write_documents(recommend.recommendation_documents(mine, who), document_path or ctx.out_dir("explicit-list"))
    return mine.select("program_id", "pred_rating", "rank")


def daily_feature_build(
    spark: SparkSession, base: str, week: int = 40, out_dir: str | None = None, tables: TableSource | None = None,
) -> DataFrame:
    """Preparation stage of the daily run: writes the ratings for the
    cutoff, the valid catalog with audience counts and the eligible
    subscribers, and returns the ratings as written."""
    ctx = RunContext(spark, base, week, tables=tables)
    root = out_dir or ctx.out_dir("features")
    ctx.ratings().write.mode("error").parquet(root + "/ratings")
    rated = spark.read.parquet(root + "/ratings")
    audience = catalog.item_audience_of(rated.select("subsr_id", "program_id"))
    catalog.enrich_catalog_audience(ctx.source.programs(), audience).write.mode("error").parquet(root + "/catalog")
    users.eligible_users(ctx.source.subscribers(), rated).write.mode("error").parquet(root + "/eligible_subscribers")
    return rated


def fit_warp_job(spark: SparkSession, base: str, week: int = 40, model_path: str | None = None) -> DataFrame:
    """Fit the WARP model on the training pairs of cutoff ``week`` and publish it."""
    ctx = RunContext(spark, base, week, "positive").materialize()
    model = fit_warp_mf(split.interactions(ctx.masked(), "positive"))
    save_model(model, model_path or ctx.out_dir("warp-model"))
    return model.table()


def fit_logistic_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit the logistic model on the training pairs of all history and publish it."""
    ctx = RunContext(spark, base, None, "rated").materialize()
    model = fit_logistic_mf(split.interactions(ctx.masked(), "rated"))
    save_model(model, model_path or ctx.out_dir("logistic-model"))
    return model.table()


def fit_biased_job(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Fit the explicit model on training watch ratios of all history and publish it."""
    ctx = RunContext(spark, base, None, "rated").materialize()
    model = fit_biased_mf(ctx.masked())
    save_model(model, model_path or ctx.out_dir("biased-model"))
    return model.table(include_global=True)
