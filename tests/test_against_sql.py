"""Each query's DataFrame plan against the SQL statement of the same result,
run by DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, duck
from conftest import data_dir
from watchrank.operators import catalog, features, matrix, metrics, newcomers, recommend, split, users, viewing
from watchrank.plans import jobs
from watchrank.sources import scans, validate

CASES = {
    "valid_watch_log": (jobs.valid_watch_log, validate.VALID_WATCH_LOG_SQL),
    "valid_click_log": (jobs.valid_click_log, validate.VALID_CLICK_LOG_SQL),
    "valid_catalog": (jobs.valid_catalog, validate.VALID_CATALOG_SQL),
    "watch_ratio_rows": (jobs.watch_ratio_rows, features.WATCH_RATIO_ROWS_SQL),
    "sunday_week": (jobs.sunday_week, features.SUNDAY_WEEK_SQL),
    "scan_watch_weeks_upto": (jobs.scan_watch_weeks_upto, scans.SCAN_WATCH_WEEKS_UPTO_SQL),
    "scan_click_weeks_upto": (jobs.scan_click_weeks_upto, scans.SCAN_CLICK_WEEKS_UPTO_SQL),
    "scan_week": (jobs.scan_week, scans.SCAN_WEEK_SQL),
    "click_age_days": (jobs.click_age_days, features.CLICK_AGE_DAYS_SQL),
    "pair_universe": (jobs.pair_universe, features.PAIR_UNIVERSE_SQL),
    "pair_watch_stats": (jobs.pair_watch_stats, features.PAIR_WATCH_STATS_SQL),
    "pair_click_stats": (jobs.pair_click_stats, features.PAIR_CLICK_STATS_SQL),
    "quantile_caps": (jobs.quantile_caps, features.QUANTILE_CAPS_SQL),
    "pair_features": (jobs.pair_features, features.PAIR_FEATURES_SQL),
    "pair_features_v2": (jobs.pair_features_v2, features.PAIR_FEATURES_V2_SQL),
    "ratings": (jobs.ratings, features.RATINGS_SQL),
    "item_click_totals": (jobs.item_click_totals, catalog.ITEM_CLICK_TOTALS_SQL),
    "item_audience": (jobs.item_audience, catalog.ITEM_AUDIENCE_SQL),
    "enrich_catalog_audience": (jobs.enrich_catalog_audience, catalog.ENRICH_CATALOG_AUDIENCE_SQL),
    "patch_genres": (jobs.patch_genres, catalog.PATCH_GENRES_SQL),
    "catalog_build_v2": (jobs.catalog_build_v2, catalog.CATALOG_BUILD_V2_SQL),
    "eligible_users": (jobs.eligible_users, users.ELIGIBLE_USERS_SQL),
    "eligible_active_users": (jobs.eligible_active_users, users.ELIGIBLE_ACTIVE_USERS_SQL),
    "matrix_shape": (jobs.matrix_shape, matrix.MATRIX_SHAPE_SQL),
    "id_index": (jobs.id_index, matrix.ID_INDEX_SQL),
    "holdout_split": (jobs.holdout_split, split.HOLDOUT_SPLIT_SQL),
    "mask_holdout": (jobs.mask_holdout, split.MASK_HOLDOUT_SQL),
    "interactions": (jobs.interactions, split.INTERACTIONS_SQL),
    "seen_items": (jobs.seen_items, split.SEEN_ITEMS_SQL),
    "unseen_candidates": (jobs.unseen_candidates, recommend.UNSEEN_CANDIDATES_SQL),
    "score_pairs_fixture": (jobs.score_pairs_fixture, recommend.SCORE_PAIRS_FIXTURE_SQL),
    "recommend_for_user": (jobs.recommend_for_user, recommend.RECOMMEND_FOR_USER_SQL),
    "recommend_top_n": (jobs.recommend_top_n, recommend.RECOMMEND_TOP_N_SQL),
    "popularity_top_n": (jobs.popularity_top_n, recommend.POPULARITY_TOP_N_SQL),
    "recommend_population": (jobs.recommend_population, recommend.RECOMMEND_POPULATION_SQL),
    "wide_recommendations": (jobs.wide_recommendations, recommend.WIDE_RECOMMENDATIONS_SQL),
    "ranked_hits": (jobs.ranked_hits, metrics.RANKED_HITS_SQL),
    "user_metrics": (jobs.user_metrics, metrics.USER_METRICS_SQL),
    "precision_recall_at_k": (jobs.precision_recall_at_k, metrics.PRECISION_RECALL_AT_K_SQL),
    "map_at_k": (jobs.map_at_k, metrics.MAP_AT_K_SQL),
    "mar_at_k": (jobs.mar_at_k, metrics.MAR_AT_K_SQL),
    "list_diversity": (jobs.list_diversity, metrics.LIST_DIVERSITY_SQL),
    "population_diversity": (jobs.population_diversity, metrics.POPULATION_DIVERSITY_SQL),
    "metric_summary": (jobs.metric_summary, metrics.METRIC_SUMMARY_SQL),
    "first_lists": (jobs.first_lists, newcomers.FIRST_LISTS_SQL),
    "similar_programs": (jobs.similar_programs, viewing.SIMILAR_PROGRAMS_SQL),
    "click_conversion": (jobs.click_conversion, viewing.CLICK_CONVERSION_SQL),
    "holdout_split_by_time": (jobs.holdout_split_by_time, split.HOLDOUT_SPLIT_BY_TIME_SQL),
    "rmse_fixture": (jobs.rmse_fixture, metrics.RMSE_FIXTURE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    actual = job(spark, base).toPandas()
    expected = duck(base).execute(sql.format(week=40)).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("week", [0, 3, 36, 52])
def test_ratings_at_other_cutoffs(spark, week):
    base = data_dir("odd")
    actual = jobs.ratings(spark, base, week).toPandas()
    expected = duck(base).execute(features.RATINGS_SQL.format(week=week)).df()
    assert_same_rows(actual, expected)
