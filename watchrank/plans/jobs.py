"""One job per published result. Every function takes ``(spark, base)``,
where ``base`` is the folder holding the source tables, and returns the
result DataFrame. Parameters default to the production settings: cutoff
week 40, rule 'positive', seed 0, a quarter held out, ten programs per list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.models.factors import fixture_model, fixture_score_expr
from watchrank.operators import catalog as cat
from watchrank.operators import features as feat
from watchrank.operators import matrix, metrics, newcomers, recommend, split, users, viewing
from watchrank.plans.context import RunContext
from watchrank.sources import scans, validate
from watchrank.sources.tables import TableSource


# --- sources and scans -----------------------------------------------------

def valid_watch_log(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid viewings; the rows left out are written with their reason to a quarantine table."""
    raw = TableSource(spark, base).watch_log()
    ctx = RunContext(spark, base)
    validate.quarantine(raw).write.mode("error").parquet(quarantine_dir or ctx.out_dir("quarantine-watch_log"))
    return validate.valid_watch_log(raw)


def valid_click_log(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid clicks; the rows left out are written with their reason to a quarantine table."""
    raw = TableSource(spark, base).click_log()
    ctx = RunContext(spark, base)
    validate.quarantine(raw).write.mode("error").parquet(quarantine_dir or ctx.out_dir("quarantine-click_log"))
    return validate.valid_click_log(raw)


def valid_catalog(spark: SparkSession, base: str) -> DataFrame:
    return validate.valid_catalog(TableSource(spark, base).programs())


def scan_watch_weeks_upto(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return scans.scan_weeks_upto(TableSource(spark, base).watch_log(), week)


def scan_click_weeks_upto(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return scans.scan_weeks_upto(TableSource(spark, base).click_log(), week)


def scan_week(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return scans.scan_week(TableSource(spark, base).watch_log(), week)


# --- features --------------------------------------------------------------

def watch_ratio_rows(spark: SparkSession, base: str) -> DataFrame:
    return feat.watch_ratio_rows(TableSource(spark, base).watch_log())


def sunday_week(spark: SparkSession, base: str) -> DataFrame:
    return feat.sunday_week_days(TableSource(spark, base).watch_log())


def click_age_days(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return feat.click_age_days(TableSource(spark, base).click_log(), week)


def pair_universe(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    s = TableSource(spark, base)
    return feat.pair_universe(s.watch_log(), s.click_log(), week)


def pair_watch_stats(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return feat.pair_watch_stats(TableSource(spark, base).watch_log(), week)


def pair_click_stats(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return feat.pair_click_stats(TableSource(spark, base).click_log(), week)


def quantile_caps(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    s = TableSource(spark, base)
    return feat.quantile_caps(s.watch_log(), s.click_log(), week)


def pair_features(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    s = TableSource(spark, base)
    return feat.pair_features(s.watch_log(), s.click_log(), week)


def pair_features_v2(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return feat.pair_features_v2(s.watch_log(), s.click_log())


def ratings(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return RunContext(spark, base, week).ratings()


# --- catalog and subscribers -----------------------------------------------

def item_click_totals(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return cat.item_click_totals(s.watch_log(), s.click_log())


def item_audience(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    s = TableSource(spark, base)
    return cat.item_audience(s.watch_log(), s.click_log(), week)


def enrich_catalog_audience(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    s = TableSource(spark, base)
    return cat.enrich_catalog_audience(s.programs(), cat.item_audience(s.watch_log(), s.click_log(), week))


def patch_genres(spark: SparkSession, base: str) -> DataFrame:
    s = TableSource(spark, base)
    return cat.patch_genres(validate.valid_catalog(s.programs()), s.genre_overrides())


def catalog_build_v2(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Weekly catalog: click totals and genre corrections; the table is written."""
    s = TableSource(spark, base)
    built = cat.catalog_build_v2(s.programs(), s.genre_overrides(), cat.item_click_totals(s.watch_log(), s.click_log()))
    path = out_dir or RunContext(spark, base).out_dir("catalog")
    built.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def eligible_users(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    ctx = RunContext(spark, base, week)
    return users.eligible_users(ctx.source.subscribers(), ctx.ratings())


def eligible_active_users(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    ctx = RunContext(spark, base, week).materialize()
    return users.eligible_active_users(ctx.source.subscribers(), ctx.ratings())


def matrix_shape(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return matrix.matrix_shape(RunContext(spark, base, week).ratings())


def id_index(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return matrix.id_index(RunContext(spark, base, week).ratings())


def score_matrix(spark: SparkSession, base: str, week: int = 40, rule: str = "positive") -> DataFrame:
    return matrix.score_matrix(RunContext(spark, base, week).ratings(), rule)


def similar_programs(spark: SparkSession, base: str) -> DataFrame:
    return viewing.similar_programs(TableSource(spark, base).watch_log())


def click_conversion(spark: SparkSession, base: str, minutes: int = 60) -> DataFrame:
    s = TableSource(spark, base)
    return viewing.click_conversion(s.watch_log(), s.click_log(), minutes)


# --- split -----------------------------------------------------------------

def holdout_split(spark: SparkSession, base: str, week: int = 40, rule: str = "positive", seed: int = 0,
                  fraction: float = 0.25) -> DataFrame:
    ctx = RunContext(spark, base, week, rule, seed, fraction)
    return split.holdout_split(ctx.ratings(), ctx.holdout())


def holdout_split_by_time(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return split.holdout_split_by_time(TableSource(spark, base).watch_log(), week)


def mask_holdout(spark: SparkSession, base: str, week: int = 40, rule: str = "positive") -> DataFrame:
    return RunContext(spark, base, week, rule).masked()


def interactions(spark: SparkSession, base: str, week: int = 40, rule: str = "positive") -> DataFrame:
    return split.interactions(RunContext(spark, base, week, rule).masked(), rule)


def seen_items(spark: SparkSession, base: str, week: int = 40, rule: str = "positive", view: str = "train") -> DataFrame:
    ctx = RunContext(spark, base, week, rule)
    return split.seen_items(ctx.masked() if view == "train" else ctx.ratings(), rule)


def unseen_candidates(spark: SparkSession, base: str, week: int = 40, rule: str = "positive") -> DataFrame:
    ctx = RunContext(spark, base, week, rule).materialize()
    return recommend.unseen_candidates(ctx.test_users(), ctx.items(), split.seen_items(ctx.masked(), rule))


# --- scoring and lists with the stand-in model -----------------------------

def score_pairs_fixture(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    r = RunContext(spark, base, week).ratings()
    return r.select("subsr_id", "program_id", fixture_score_expr().alias("pred_rating"))


def _fixture_for(ctx: RunContext):
    r = ctx.ratings()
    return fixture_model(r.select("subsr_id"), r.select("program_id"))


def recommend_top_n_with(ctx: RunContext, n: int = 10) -> DataFrame:
    """Evaluation lists: test subscribers, candidates unseen in training.
    Checkpointed once, since every metric of the run reads them."""
    ctx.materialize()
    return ctx._memo(("topn", n), lambda: recommend.recommend_top_n(
        _fixture_for(ctx), ctx.test_users(), ctx.items(), split.seen_items(ctx.masked(), ctx.rule), n
    ).checkpoint())


def recommend_top_n(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    return recommend_top_n_with(RunContext(spark, base, week), n).drop("cand_pos")


def recommend_for_user(spark: SparkSession, base: str, week: int = 40, n: int = 10,
                       subscriber: int | None = None) -> DataFrame:
    ctx = RunContext(spark, base, week).materialize()
    r = ctx.ratings()
    who = r.agg(F.min("subsr_id").alias("subsr_id")) if subscriber is None else spark.createDataFrame(
        [(int(subscriber),)], "subsr_id long")
    recs = recommend.recommend_top_n(_fixture_for(ctx), who, ctx.items(), split.seen_items(r, "positive"), n)
    return recs.select("program_id", "pred_rating", "rank")


def recommend_population_with(ctx: RunContext, n: int = 10) -> DataFrame:
    ctx.materialize()
    r = ctx.ratings()
    who = users.eligible_active_users(ctx.source.subscribers(), r)
    return recommend.recommend_top_n(_fixture_for(ctx), who, ctx.items(), split.seen_items(r, "positive"), n)


def recommend_population(spark: SparkSession, base: str, week: int = 40, n: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Population lists of the refit step; the lists are written as the run's table."""
    ctx = RunContext(spark, base, week)
    path = out_dir or ctx.out_dir("population-lists")
    recommend_population_with(ctx, n).drop("cand_pos").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def popularity_top_n(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    ctx = RunContext(spark, base, week).materialize()
    r = ctx.ratings()
    who = users.eligible_active_users(ctx.source.subscribers(), r)
    seen = r.where(F.col("watched") == 1).select("subsr_id", "program_id")
    audience = cat.item_audience_of(r.select("subsr_id", "program_id")).select(
        "program_id", F.col("audience").cast("double").alias("score"))
    recs = recommend.recommend_top_n(None, who, ctx.items(), seen, n, item_scores=audience)
    return recs.select("subsr_id", "program_id", "rank", F.col("pred_rating").alias("score"))


def wide_recommendations(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    return recommend.wide_recommendations(recommend_top_n_with(RunContext(spark, base, week), n), n)


def ranked_hits(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    ctx = RunContext(spark, base, week)
    return metrics.ranked_hits(recommend_top_n_with(ctx, n), ctx.test_pairs())


def _user_metrics(ctx: RunContext, n: int = 10, k: int = 10) -> DataFrame:
    return metrics.user_metrics(recommend_top_n_with(ctx, n), ctx.test_pairs(), k)


def user_metrics(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return _user_metrics(RunContext(spark, base, week))


def precision_recall_at_k(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return _user_metrics(RunContext(spark, base, week)).select("subsr_id", "precision", "recall")


def map_at_k(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return _user_metrics(RunContext(spark, base, week)).select("subsr_id", "map_at_k")


def mar_at_k(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return _user_metrics(RunContext(spark, base, week)).select("subsr_id", "mar_at_k")


def list_diversity(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    return metrics.list_diversity(recommend_top_n_with(RunContext(spark, base, week), n), n)


def population_diversity(spark: SparkSession, base: str, week: int = 40, n: int = 10) -> DataFrame:
    return metrics.list_diversity(recommend_population_with(RunContext(spark, base, week), n), n)


def fixture_summary(ctx: RunContext, n: int = 10) -> DataFrame:
    """The six headline metrics of a run that uses the stand-in model for both fits."""
    test_recs = recommend_top_n_with(ctx, n)
    return metrics.metric_summary(
        metrics.user_metrics(test_recs, ctx.test_pairs(), n),
        metrics.list_diversity(test_recs, n),
        metrics.list_diversity(recommend_population_with(ctx, n), n),
    )


def metric_summary(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    return fixture_summary(RunContext(spark, base, week))


def rmse_fixture(spark: SparkSession, base: str) -> DataFrame:
    ctx = RunContext(spark, base, None, "rated")
    s = ctx.source
    pairs = feat.pair_features_v2(s.watch_log(), s.click_log())
    r = pairs.select("subsr_id", "program_id", F.col("use_tms_ratio").alias("rating"))
    ctx._cache["ratings"] = r
    pred = F.least(F.greatest(fixture_score_expr(), F.lit(0.0)), F.lit(1.0))
    test = ctx.test_pairs().withColumn("pred_rating", pred)
    return metrics.rmse(test)


# --- sinks -------------------------------------------------------------------

def export_catalog_csv(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Valid catalog written as headerless CSV; returns the lines read back."""
    from watchrank.sources import sinks

    target = path or RunContext(spark, base).out_dir("catalog-csv")
    programs = validate.valid_catalog(TableSource(spark, base).programs())
    sinks.export_csv(programs, target)
    return sinks.read_csv_rows(spark, target, programs.schema)


def export_recommendations_json(spark: SparkSession, base: str, week: int = 40, n: int = 10,
                                path: str | None = None) -> DataFrame:
    """Every active subscriber's stand-in list as one JSON document each,
    written as JSON lines to a folder of its own and read back."""
    from watchrank.sources import sinks

    ctx = RunContext(spark, base, week).materialize()
    r = ctx.ratings()
    recs = recommend.recommend_top_n(_fixture_for(ctx), r.select("subsr_id"), ctx.items(),
                                     split.seen_items(r, "positive"), n)
    target = path or ctx.out_dir("recommendation-documents")
    sinks.write_documents(recommend.recommendation_documents(recs, r), target)
    return spark.read.schema("subsr_id long, document string").json(target)


def export_metrics_snapshot(spark: SparkSession, base: str, week: int = 40, path: str | None = None) -> DataFrame:
    from watchrank.sources import sinks

    ctx = RunContext(spark, base, week)
    return sinks.export_metrics_snapshot(fixture_summary(ctx), path or ctx.out_dir("metrics-snapshot"))


def append_metric_history(spark: SparkSession, base: str, week: int = 40, run_id: str = "daily",
                          history_path: str | None = None, series_path: str | None = None) -> DataFrame:
    """Record the week's summary twice into a history; the second write
    replaces the first, so the history holds six rows for (run, week)."""
    from watchrank.sources import sinks

    ctx = RunContext(spark, base, week)
    history = history_path or ctx.out_dir("metric-history")
    series = series_path or ctx.out_dir("metric-series")
    summary = fixture_summary(ctx).cache()
    sinks.append_metric_history(summary, run_id, week, history, series)
    return sinks.append_metric_history(summary, run_id, week, history, series)


def weekly_replay_backtest(spark: SparkSession, base: str, first_week: int = 40, last_week: int = 44,
                           run_id: str = "daily", history_path: str | None = None) -> DataFrame:
    from watchrank.plans.replay import weekly_replay

    path = history_path or RunContext(spark, base).out_dir("replay-history")
    return weekly_replay(spark, base, path, first_week, last_week, run_id)


def metric_series_documents(spark: SparkSession, base: str, first_week: int = 40, last_week: int = 44,
                            run_id: str = "daily", start_label: str = "2024.09.01") -> DataFrame:
    """Replay the week range, then one series document per metric (written and returned)."""
    from watchrank.plans.replay import weekly_replay
    from watchrank.sources import sinks

    ctx = RunContext(spark, base)
    series = ctx.out_dir("metric-series")
    history = weekly_replay(spark, base, ctx.out_dir("replay-history"), first_week, last_week, run_id,
                            series_path=series, start_label=start_label)
    return sinks.series_documents(history, start_label).select("name", "document")


def next_cutoff_week(spark: SparkSession, base: str, first_week: int = 40, last_week: int = 44,
                     run_id: str = "daily", other_run: str = "weekly") -> DataFrame:
    """Replay the week range for ``run_id``, then where each run resumes."""
    from watchrank.plans.replay import weekly_replay
    from watchrank.sources import sinks

    path = RunContext(spark, base).out_dir("replay-history")
    weekly_replay(spark, base, path, first_week, last_week, run_id)
    return sinks.next_cutoff_week(sinks.read_history(spark, path), [run_id, other_run], first_week)


def model_publish_roundtrip(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish the stand-in model over all active ids and read it back."""
    from watchrank.models.factors import read_model_table, save_model
    from watchrank.plans.context import active_ids

    ctx = RunContext(spark, base, None)
    users_df, items_df = active_ids(ctx)
    target = path or ctx.out_dir("model")
    save_model(fixture_model(users_df, items_df), target)
    return read_model_table(spark, target)


# --- incremental maintenance and approximate statistics ----------------------

def streaming_pair_watch_stats(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Stream the watch log into a per-pair table; returns its current content."""
    from watchrank.streaming import pair_stats
    from watchrank.streaming.sources import stream_table

    root = state_dir or RunContext(spark, base).out_dir("stream-watch-stats")
    stats = pair_stats.watch_stats_stream(stream_table(spark, base, "watch_log"))
    pair_stats.run_keyed_state(stats, root + "/table", root + "/checkpoint")
    return pair_stats.current_state(stats, root + "/table")


def streaming_pair_click_stats(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Stream the click log into a per-pair table; returns its current content."""
    from watchrank.streaming import pair_stats
    from watchrank.streaming.sources import stream_table

    root = state_dir or RunContext(spark, base).out_dir("stream-click-stats")
    stats = pair_stats.click_stats_stream(stream_table(spark, base, "click_log"))
    pair_stats.run_keyed_state(stats, root + "/table", root + "/checkpoint")
    return pair_stats.current_state(stats, root + "/table")


def streaming_item_audience(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Stream both logs into first-seen (program, subscriber) pairs; returns audiences."""
    from watchrank.streaming import audience
    from watchrank.streaming.sources import stream_table

    root = state_dir or RunContext(spark, base).out_dir("stream-audience")
    pairs = audience.audience_pairs_stream(stream_table(spark, base, "watch_log"), stream_table(spark, base, "click_log"))
    audience.run_audience_pairs(pairs, root + "/pairs", root + "/checkpoint")
    return audience.current_audience(spark, root + "/pairs")


def ratings_upsert(spark: SparkSession, base: str, table_path: str | None = None, window_days: int = 28) -> DataFrame:
    """Merge both logs into a ratings table batch by batch in arrival order."""
    from watchrank.streaming.upsert import upsert_ratings

    s = TableSource(spark, base)
    path = table_path or RunContext(spark, base).out_dir("ratings-table")
    return upsert_ratings(s.watch_log(), s.click_log(), path, window_days)


def first_lists(spark: SparkSession, base: str) -> DataFrame:
    """What to offer subscribers who have watched nothing yet."""
    s = TableSource(spark, base)
    return newcomers.first_lists(s.watch_log(), s.subscribers())


def approx_item_audience(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    from watchrank.operators.approx import approx_item_audience as estimate

    s = TableSource(spark, base)
    return estimate(s.watch_log(), s.click_log(), week)


def approx_quantile_caps(spark: SparkSession, base: str, week: int = 40) -> DataFrame:
    from watchrank.operators.approx import approx_quantile_caps as estimate

    s = TableSource(spark, base)
    return estimate(s.watch_log(), s.click_log(), week)
