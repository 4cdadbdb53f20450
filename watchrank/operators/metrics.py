"""Ranking metrics of top-N lists against held-out pairs.

Per subscriber with ``t`` held-out programs, a list of length ``m`` with
``h`` hits and ``h_r`` hits up to rank ``r``:

* precision = h / m, recall = h / t (0 when the denominator is 0);
* MAP@k = sum over hit ranks r <= k of h_r / r, divided by min(k, t);
* MAR@k = sum over hit ranks r <= k of h_r / t, divided by min(k, t).

MAP and MAR are 0 when none of the subscriber's held-out programs has a
non-zero program_id (an emptiness test of the original metric that
``zero_id_quirk=False`` turns off). Everything is a per-subscriber
aggregate joined on ``subsr_id``; list diversity uses an identity that is
linear in subscribers instead of comparing every pair of lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchrank.schemas import METRIC_NAMES


def ranked_hits(recs: DataFrame, test: DataFrame) -> DataFrame:
    """Each recommended row with ``hit`` (a held-out pair) and the running hit count."""
    marks = test.select("subsr_id", "program_id", F.lit(1).alias("hit"))
    running = Window.partitionBy("subsr_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return (
        recs.select("subsr_id", "rank", "program_id")
        .join(marks, ["subsr_id", "program_id"], "left")
        .select("subsr_id", "rank", "program_id", F.coalesce("hit", F.lit(0)).alias("hit"))
        .withColumn("hits_so_far", F.sum("hit").over(running).cast("int"))
    )


def user_metrics(recs: DataFrame, test: DataFrame, k: int = 10, zero_id_quirk: bool = True) -> DataFrame:
    """precision, recall, map_at_k, mar_at_k for every subscriber with a held-out pair."""
    targets = test.groupBy("subsr_id").agg(
        F.count(F.lit(1)).alias("t"),
        F.max(F.when(F.col("program_id") != 0, 1).otherwise(0)).alias("nonzero"),
    )
    hits = ranked_hits(recs, test)
    per_user = hits.groupBy("subsr_id").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("hit").alias("h"),
        F.sum(F.when((F.col("hit") == 1) & (F.col("rank") <= k), F.col("hits_so_far") / F.col("rank"))).alias("ap"),
        F.sum(F.when((F.col("hit") == 1) & (F.col("rank") <= k), F.col("hits_so_far"))).alias("ar"),
    )
    j = targets.join(per_user, "subsr_id", "left")
    denom = F.least(F.lit(k), F.col("t")).cast("double")
    ok = (F.col("nonzero") == 1) if zero_id_quirk else F.lit(True)
    return j.select(
        "subsr_id",
        F.when(F.col("m") > 0, F.col("h") / F.col("m")).otherwise(F.lit(0.0)).alias("precision"),
        F.coalesce(F.col("h") / F.col("t"), F.lit(0.0)).alias("recall"),
        F.when(ok, F.coalesce(F.col("ap") / denom, F.lit(0.0))).otherwise(F.lit(0.0)).alias("map_at_k"),
        F.when(ok, F.coalesce(F.col("ar") / F.col("t") / denom, F.lit(0.0))).otherwise(F.lit(0.0)).alias("mar_at_k"),
    )


def list_diversity(recs: DataFrame, n: int = 10) -> DataFrame:
    """One minus the mean cosine over ordered pairs of distinct subscribers'
    lists, each list read as an ``n``-vector of program ids by rank (0 for
    missing ranks; a zero vector has cosine 0 with everything).

    With unit vectors y_a, the sum over ordered pairs a != b of y_a . y_b is
    |sum_a y_a|^2 - (number of non-zero lists), so the all-pairs comparison
    becomes one pass: a per-subscriber aggregate (the list vector and its
    norm, combined map-side) and one global aggregate of the unit vectors.
    Null with fewer than two subscribers.
    """
    x = F.col("program_id").cast("double")
    per_user = recs.groupBy("subsr_id").agg(
        F.sqrt(F.sum(F.when(F.col("rank").between(1, n), x * x))).alias("norm"),
        *[F.sum(F.when(F.col("rank") == r, x)).alias(f"x{r}") for r in range(1, n + 1)],
    )
    nonzero = F.col("norm") > 0
    totals = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(nonzero, 1)).alias("nonzero"),
        *[F.sum(F.when(nonzero, F.col(f"x{r}") / F.col("norm"))).alias(f"s{r}") for r in range(1, n + 1)],
    )
    squares = sum((F.coalesce(F.col(f"s{r}"), F.lit(0.0)) ** 2 for r in range(1, n + 1)), F.lit(0.0))
    users = F.col("users")
    mean_cos = (squares - F.col("nonzero")) / (users * (users - F.lit(1)))
    return totals.select(
        F.when(users >= 2, F.lit(1.0) - F.coalesce(mean_cos, F.lit(0.0))).cast("double").alias("diversity")
    )


def metric_summary(metrics: DataFrame, test_diversity: DataFrame, all_diversity: DataFrame, places: int = 5) -> DataFrame:
    """One row of the six headline numbers, each rounded half-to-even."""
    means = metrics.agg(
        F.avg("precision").alias("Precision"),
        F.avg("recall").alias("Recall"),
        F.avg("map_at_k").alias("MAP"),
        F.avg("mar_at_k").alias("MAR"),
    )
    t = test_diversity.select("diversity").scalar()
    a = all_diversity.select("diversity").scalar()
    return means.select(
        *[F.bround(F.col(c), places).alias(c) for c in METRIC_NAMES[:4]],
        F.bround(t, places).alias("test_Diversity"),
        F.bround(a, places).alias("all_Diversity"),
    )


def rmse(scored: DataFrame, prediction: str = "pred_rating", target: str = "rating") -> DataFrame:
    """Root mean squared error and the number of scored rows; null rmse without rows."""
    err = F.col(prediction) - F.col(target)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n_test"))


# --- SQL statements of the same results, for checking the DataFrame plans ---

def _metric_ctes() -> str:
    from watchrank.operators.recommend import RANKING_CTES

    return RANKING_CTES + (
        ", hits AS (SELECT t.subsr_id, t.\"rank\", t.program_id, CASE WHEN x.subsr_id IS NULL THEN 0 ELSE 1 END AS hit "
        "FROM topn t LEFT JOIN (SELECT subsr_id, program_id FROM s WHERE is_test) x USING (subsr_id, program_id))"
        ", rh AS (SELECT *, CAST(sum(hit) OVER (PARTITION BY subsr_id ORDER BY \"rank\" "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS hits_so_far FROM hits)"
        ", tg AS (SELECT subsr_id, count(*) AS t, max(CASE WHEN program_id <> 0 THEN 1 ELSE 0 END) AS nz "
        "FROM s WHERE is_test GROUP BY subsr_id)"
        ", pu AS (SELECT subsr_id, count(*) AS m, sum(hit) AS h, "
        "sum(CASE WHEN hit = 1 AND \"rank\" <= 10 THEN hits_so_far / \"rank\" END) AS ap, "
        "sum(CASE WHEN hit = 1 AND \"rank\" <= 10 THEN hits_so_far END) AS ar FROM rh GROUP BY subsr_id)"
        ", um AS (SELECT tg.subsr_id, CASE WHEN pu.m > 0 THEN pu.h / pu.m ELSE 0.0 END AS precision, "
        "coalesce(pu.h / tg.t, 0.0) AS recall, "
        "CASE WHEN tg.nz = 1 THEN coalesce(pu.ap / least(10, tg.t), 0.0) ELSE 0.0 END AS map_at_k, "
        "CASE WHEN tg.nz = 1 THEN coalesce(pu.ar / tg.t / least(10, tg.t), 0.0) ELSE 0.0 END AS mar_at_k "
        "FROM tg LEFT JOIN pu USING (subsr_id))"
        + _diversity_ctes("topn", "td") + _diversity_ctes("ptop", "pd") + " "
    )


def _diversity_ctes(lists: str, p: str) -> str:
    # All ordered pairs of distinct subscribers, compared rank by rank.
    return (
        f", {p}_v AS (SELECT subsr_id, \"rank\", program_id::DOUBLE AS x FROM {lists})"
        f", {p}_n AS (SELECT subsr_id, sqrt(sum(x * x)) AS nx FROM {p}_v GROUP BY subsr_id)"
        f", {p}_d AS (SELECT a.subsr_id AS ua, b.subsr_id AS ub, sum(a.x * b.x) AS d FROM {p}_v a JOIN {p}_v b "
        f"ON a.\"rank\" = b.\"rank\" AND a.subsr_id <> b.subsr_id GROUP BY 1, 2)"
        f", {p}_c AS (SELECT coalesce(sum(CASE WHEN na.nx > 0 AND nb.nx > 0 THEN d / (na.nx * nb.nx) ELSE 0 END), 0) "
        f"AS total FROM {p}_d JOIN {p}_n na ON na.subsr_id = ua JOIN {p}_n nb ON nb.subsr_id = ub)"
        f", {p} AS (SELECT CASE WHEN (SELECT count(*) FROM {p}_n) >= 2 THEN 1 - (SELECT total FROM {p}_c) / "
        f"((SELECT count(*) FROM {p}_n) * ((SELECT count(*) FROM {p}_n) - 1)) END AS diversity)"
    )


METRIC_CTES = _metric_ctes()

RANKED_HITS_SQL = METRIC_CTES + 'SELECT subsr_id, "rank", program_id, hit, hits_so_far FROM rh'
USER_METRICS_SQL = METRIC_CTES + "SELECT subsr_id, precision, recall, map_at_k, mar_at_k FROM um"
PRECISION_RECALL_AT_K_SQL = METRIC_CTES + "SELECT subsr_id, precision, recall FROM um"
MAP_AT_K_SQL = METRIC_CTES + "SELECT subsr_id, map_at_k FROM um"
MAR_AT_K_SQL = METRIC_CTES + "SELECT subsr_id, mar_at_k FROM um"
LIST_DIVERSITY_SQL = METRIC_CTES + "SELECT diversity FROM td"
POPULATION_DIVERSITY_SQL = METRIC_CTES + "SELECT diversity FROM pd"
METRIC_SUMMARY_SQL = METRIC_CTES + (
    "SELECT round_even(avg(precision), 5) AS Precision, round_even(avg(recall), 5) AS Recall, "
    "round_even(avg(map_at_k), 5) AS MAP, round_even(avg(mar_at_k), 5) AS MAR, "
    "round_even((SELECT diversity FROM td), 5) AS test_Diversity, "
    "round_even((SELECT diversity FROM pd), 5) AS all_Diversity FROM um"
)


def _rmse_sql() -> str:
    from watchrank.operators.features import PAIR_FEATURES_V2_SQL
    from watchrank.operators.recommend import FIXTURE_SCORE_SQL
    from watchrank.operators.split import holdout_sql

    ratings = "SELECT subsr_id, program_id, use_tms_ratio AS rating FROM (" + PAIR_FEATURES_V2_SQL + ")"
    return holdout_sql(ratings, rule="rated") + (
        f"SELECT sqrt(avg(power(least(greatest({FIXTURE_SCORE_SQL}, 0.0), 1.0) - rating, 2))) AS rmse, "
        "count(*) AS n_test FROM s WHERE is_test"
    )


RMSE_FIXTURE_SQL = _rmse_sql()
