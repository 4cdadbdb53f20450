"""Reproducible global holdout and the training views derived from it.

The test set is the ``ceil(fraction * n)`` eligible pairs with the smallest
MD5 digest of ``'seed:subsr_id:program_id'`` (ties by subsr_id, then
program_id). Membership is therefore a pure function of the pair and one
threshold tuple, independent of row order and partitioning.

Finding the threshold needs the k-th smallest digest, not a global sort:
pairs are counted per digest prefix (at most 16**4 buckets per pass, a small
table), the bucket that holds the k-th pair is located from those counts and
split again while it is large, and only the last bucket, at most about
50,000 rows, is ordered. Once the threshold is known,
``is_test`` is a plain column expression, so masking the ratings or picking
the test pairs needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir
from watchrank.functions.measures import watch_ratio
from watchrank.operators.matrix import seen_flag

PAIR = ["subsr_id", "program_id"]


def pair_digest(seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("subsr_id").cast("string"), F.col("program_id").cast("string")))


def eligible(rule: str) -> Column:
    """Pairs that can be held out: rating > 0 ('positive') or any non-null rating ('rated')."""
    if rule == "positive":
        return F.col("rating") > 0
    if rule == "rated":
        return F.col("rating").isNotNull()
    raise ValueError(f"unknown rule {rule!r}; use 'positive' or 'rated'")


@dataclass(frozen=True)
class Holdout:
    """A fitted split: the rule, seed and the largest (digest, user, item) held out."""

    rule: str
    seed: int
    fraction: float
    n_eligible: int
    n_test: int
    threshold: tuple[str, int, int] | None

    def is_test(self) -> Column:
        if self.threshold is None:
            return F.lit(False)
        d, u, i = self.threshold
        digest = pair_digest(self.seed)
        before = (digest < F.lit(d)) | (
            (digest == F.lit(d))
            & ((F.col("subsr_id") < F.lit(u)) | ((F.col("subsr_id") == F.lit(u)) & (F.col("program_id") <= F.lit(i))))
        )
        return F.coalesce(eligible(self.rule), F.lit(False)) & before


# Rows of the boundary bucket that are finally ordered in one task.
BOUNDARY_ROWS = 50_000


def _prefix_step(size: int) -> int:
    """Hex digits to add to the bucket prefix so that a bucket of ``size``
    pairs splits into buckets of about ``BOUNDARY_ROWS``; at most 4 digits
    (65,536 counts returned to the driver) per pass."""
    return max(1, min(4, math.ceil(math.log(size / BOUNDARY_ROWS, 16))))


def fit_holdout(ratings: DataFrame, fraction: float = 0.25, seed: int = 0, rule: str = "positive") -> Holdout:
    """Locate the threshold of the holdout over ``ratings`` (pairs with a rating column).

    Each pass counts the pairs of the current bucket per longer digest
    prefix and keeps the sub-bucket holding the k-th pair, until that bucket
    is small enough to order in one task. Digests are uniform, so one pass
    per 4 hex digits (a factor of 65,536) suffices: two passes for 10**12 pairs.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    pairs = (
        ratings.where(eligible(rule))
        .select(*PAIR, pair_digest(seed).alias("digest"))
        .checkpoint()
    )
    n = pairs.count()
    k = math.ceil(fraction * n)
    if k == 0:
        return Holdout(rule, seed, fraction, n, 0, None)
    prefix, rank, size = "", k, n
    while size > BOUNDARY_ROWS and len(prefix) < 32:
        length = len(prefix) + _prefix_step(size)
        buckets = (
            pairs.where(F.col("digest").startswith(prefix))
            .groupBy(F.substring("digest", 1, length).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        seen = 0
        for row in sorted(buckets, key=lambda r: r["bucket"]):
            if seen + row["n"] >= rank:
                prefix, rank, size = row["bucket"], rank - seen, row["n"]
                break
            seen += row["n"]
    order = Window.orderBy("digest", "subsr_id", "program_id")
    hit = (
        pairs.where(F.col("digest").startswith(prefix))
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") == rank)
        .first()
    )
    return Holdout(rule, seed, fraction, n, k, (hit["digest"], int(hit["subsr_id"]), int(hit["program_id"])))


def holdout_split(ratings: DataFrame, holdout: Holdout) -> DataFrame:
    """Eligible pairs with their rating and ``is_test``."""
    return ratings.where(eligible(holdout.rule)).select(*PAIR, "rating", holdout.is_test().alias("is_test"))


def test_pairs(ratings: DataFrame, holdout: Holdout) -> DataFrame:
    return ratings.where(holdout.is_test()).select(*PAIR, "rating")


def mask_holdout(ratings: DataFrame, holdout: Holdout) -> DataFrame:
    """Every pair kept; held-out ratings set to null, ``watched`` unchanged."""
    return ratings.select(
        *PAIR,
        F.when(holdout.is_test(), F.lit(None).cast("double")).otherwise(F.col("rating")).alias("rating"),
        "watched",
    )


def interactions(view: DataFrame, rule: str = "positive") -> DataFrame:
    """Training rows: observed pairs flagged 1 and weighted by their rating."""
    if rule == "positive":
        keep = F.col("rating").isNotNull() & F.col("watched").isNotNull()
    else:
        keep = F.col("rating").isNotNull()
    return view.where(keep).select(*PAIR, F.lit(1).alias("interaction"), F.col("rating").alias("weight"))


def seen_items(view: DataFrame, rule: str = "positive") -> DataFrame:
    """Pairs that must not be recommended: seen under ``rule`` in ``view``."""
    return view.where(seen_flag(rule).isNotNull()).select(*PAIR)


def holdout_split_by_time(watch_log: DataFrame, week: int | None = 40) -> DataFrame:
    """The latest quarter of each subscriber's watched programs, rounded up, held out.

    A pair's time is that of its last valid viewing up to the cutoff. Equal times
    are ordered by program_id. A subscriber has at most as many pairs as there
    are programs, so ordering them is small work for one task.
    """
    from watchrank.operators.features import valid_activity

    pairs = valid_activity(watch_log, week).groupBy(*PAIR).agg(
        F.max(watch_ratio()).alias("rating"), F.max("log_dt").alias("last_watch_dt")).where("rating > 0")
    own = Window.partitionBy("subsr_id")
    latest = F.row_number().over(own.orderBy(F.desc("last_watch_dt"), F.desc("program_id")))
    return pairs.select(*PAIR, "rating", "last_watch_dt", (latest <= F.ceil(F.count("*").over(own) / 4)).alias("is_test"))


_HOLDOUT_CTE = (
    "WITH r AS ({ratings}), e AS (SELECT subsr_id, program_id, rating, "
    "md5(concat_ws(':', '{seed}', subsr_id, program_id)) AS digest FROM r WHERE {eligible}), "
    "k AS (SELECT CAST(ceil({fraction} * count(*)) AS BIGINT) AS k FROM e), "
    "s AS (SELECT *, row_number() OVER (ORDER BY digest, subsr_id, program_id) <= (SELECT k FROM k) AS is_test FROM e) "
)


def holdout_sql(ratings_sql: str, rule: str = "positive", seed: int = 0, fraction: float = 0.25) -> str:
    cond = "rating > 0" if rule == "positive" else "rating IS NOT NULL"
    return _HOLDOUT_CTE.replace("{ratings}", ratings_sql).replace("{seed}", str(seed)).replace(
        "{eligible}", cond).replace("{fraction}", repr(fraction))


def _split_ctes() -> str:
    from watchrank.operators.features import RATINGS_SQL

    return holdout_sql(RATINGS_SQL)


# CTE chain: r = ratings, s = eligible pairs with is_test, m = masked ratings.
SPLIT_CTES = _split_ctes()
MASKED_CTE = (
    ", m AS (SELECT r.subsr_id, r.program_id, CASE WHEN s.is_test THEN NULL ELSE r.rating END AS rating, "
    "r.watched FROM r LEFT JOIN s USING (subsr_id, program_id)) "
)

HOLDOUT_SPLIT_SQL = SPLIT_CTES + "SELECT subsr_id, program_id, rating, is_test FROM s"
MASK_HOLDOUT_SQL = SPLIT_CTES + MASKED_CTE + "SELECT subsr_id, program_id, rating, watched FROM m"
INTERACTIONS_SQL = (
    SPLIT_CTES + MASKED_CTE + "SELECT subsr_id, program_id, 1 AS interaction, rating AS weight FROM m "
    "WHERE rating IS NOT NULL AND watched IS NOT NULL"
)
SEEN_ITEMS_SQL = (
    SPLIT_CTES + MASKED_CTE + "SELECT subsr_id, program_id FROM m WHERE watched = 1 AND rating IS NOT NULL"
)

HOLDOUT_SPLIT_BY_TIME_SQL = """
WITH p AS (SELECT subsr_id, program_id, max(CASE WHEN disp_rtm_sec <> 0 THEN use_tms::DOUBLE / disp_rtm_sec END) AS rating,
                  max(log_dt) AS last_watch_dt FROM watch_log
           WHERE e_bool = 0 AND subsr_id IS NOT NULL AND program_id IS NOT NULL
             AND CAST(strftime(log_dt, '%U') AS INTEGER) <= {week} GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY subsr_id ORDER BY last_watch_dt, program_id)
          > count(*) OVER (PARTITION BY subsr_id) - ceil(count(*) OVER (PARTITION BY subsr_id) / 4) AS is_test
FROM p WHERE rating > 0
"""
