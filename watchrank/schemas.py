"""Declared schemas of the source tables and of the tables the library derives.

Sources are validated against these on load (names and types must match), so
an upstream type change fails loudly instead of silently turning into nulls.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WATCH_LOG = _schema(
    ("subsr_id", LongType()),
    ("program_id", LongType()),
    ("program_name", StringType()),
    ("episode_num", IntegerType()),
    ("log_dt", TimestampNTZType()),
    ("use_tms", LongType()),
    ("disp_rtm_sec", LongType()),
    ("count_watch", IntegerType()),
    ("month", IntegerType()),
    ("e_bool", IntegerType()),
    ("load_dt", TimestampNTZType()),
)

CLICK_LOG = _schema(
    ("subsr_id", LongType()),
    ("program_id", LongType()),
    ("program_name", StringType()),
    ("episode_num", IntegerType()),
    ("log_dt", TimestampNTZType()),
    ("month", IntegerType()),
    ("e_bool", IntegerType()),
    ("load_dt", TimestampNTZType()),
)

PROGRAMS = _schema(
    ("program_id", LongType()),
    ("program_name", StringType()),
    ("ct_cl", StringType()),
    ("program_genre", StringType()),
    ("release_date", StringType()),
    ("age_limit", StringType()),
    ("e_bool", IntegerType()),
)

SUBSCRIBERS = _schema(
    ("subsr_id", LongType()),
    ("join_dt", TimestampNTZType()),
    ("region_cd", StringType()),
    ("product_cd", StringType()),
    ("birth_year", IntegerType()),
)

GENRE_OVERRIDES = _schema(
    ("program_id", LongType()),
    ("program_genre", StringType()),
    ("updated_at", TimestampNTZType()),
)

SOURCE_SCHEMAS = {
    "watch_log": WATCH_LOG,
    "click_log": CLICK_LOG,
    "programs": PROGRAMS,
    "subscribers": SUBSCRIBERS,
    "genre_overrides": GENRE_OVERRIDES,
}

# Working columns kept after validation.
WATCH_COLUMNS = [
    "subsr_id", "program_id", "program_name", "episode_num", "log_dt",
    "use_tms", "disp_rtm_sec", "count_watch", "month",
]
CLICK_COLUMNS = ["subsr_id", "program_id", "program_name", "episode_num", "log_dt", "month"]
CATALOG_COLUMNS = ["program_id", "program_name", "ct_cl", "program_genre", "release_date", "age_limit"]

RATINGS = _schema(
    ("subsr_id", LongType()),
    ("program_id", LongType()),
    ("rating", DoubleType()),
    ("watched", IntegerType()),
)

SPLIT = _schema(
    ("subsr_id", LongType()),
    ("program_id", LongType()),
    ("rating", DoubleType()),
    ("is_test", BooleanType()),
)

FACTORS = _schema(
    ("side", StringType()),
    ("id", LongType()),
    ("bias", DoubleType()),
    ("factors", ArrayType(DoubleType())),
)

RECOMMENDATIONS = _schema(
    ("subsr_id", LongType()),
    ("program_id", LongType()),
    ("rank", IntegerType()),
    ("pred_rating", DoubleType()),
)

METRIC_HISTORY = _schema(
    ("run_id", StringType()),
    ("week", IntegerType()),
    ("metric", StringType()),
    ("value", DoubleType()),
)

# Headline metric names, in the order they are reported.
METRIC_NAMES = ["Precision", "Recall", "MAP", "MAR", "test_Diversity", "all_Diversity"]
