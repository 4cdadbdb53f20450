"""Which subscribers receive lists.

The eligibility rule keeps listed subscribers whose id is strictly below
the largest subscriber id that has a rating row (so that subscriber itself
is left out). The population run additionally needs at least one rating
row, since a subscriber without activity has nothing to rank against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.operators.features import RATINGS_SQL


def eligible_users(subscribers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Subscribers with ``subsr_id`` below the largest rated subscriber id."""
    top = ratings.agg(F.max("subsr_id")).scalar()
    return subscribers.where(F.col("subsr_id") < top)


def eligible_active_users(subscribers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Eligible subscribers that also have at least one rating row."""
    active = ratings.select("subsr_id").distinct()
    return eligible_users(subscribers, ratings).select("subsr_id").join(active, "subsr_id", "left_semi")


ELIGIBLE_USERS_SQL = "SELECT * FROM subscribers WHERE subsr_id < (SELECT max(subsr_id) FROM (" + RATINGS_SQL + "))"

ELIGIBLE_ACTIVE_USERS_SQL = (
    "SELECT subsr_id FROM subscribers WHERE subsr_id < (SELECT max(subsr_id) FROM (" + RATINGS_SQL + ")) "
    "AND subsr_id IN (SELECT subsr_id FROM (" + RATINGS_SQL + "))"
)
