"""Row validation: keep rows flagged valid and set the others aside.

A row is valid when ``e_bool = 0``; rows with ``e_bool`` 1 or null are not
usable. ``quarantine`` returns the rows left out with the reason, so a job
can write them next to its output instead of dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.schemas import CATALOG_COLUMNS, CLICK_COLUMNS, WATCH_COLUMNS


def is_valid() -> F.Column:
    return F.col("e_bool") == 0


def rejection_reason() -> F.Column:
    return (
        F.when(F.col("e_bool").isNull(), F.lit("e_bool is null"))
        .when(F.col("e_bool") != 0, F.concat(F.lit("e_bool = "), F.col("e_bool").cast("string")))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that validation leaves out, all columns kept, plus ``reason``."""
    return raw.where(~F.coalesce(is_valid(), F.lit(False))).withColumn("reason", rejection_reason())


def valid_watch_log(watch_log: DataFrame) -> DataFrame:
    """Valid viewings with the nine working columns; copies and null keys stay."""
    return watch_log.where(is_valid()).select(*WATCH_COLUMNS)


def valid_click_log(click_log: DataFrame) -> DataFrame:
    """Valid clicks with the six working columns; copies, null keys and null names stay."""
    return click_log.where(is_valid()).select(*CLICK_COLUMNS)


def valid_catalog(programs: DataFrame) -> DataFrame:
    """Valid programs with their six descriptive columns, text untouched."""
    return programs.where(is_valid()).select(*CATALOG_COLUMNS)


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose subscriber and program keys are both present."""
    return df.where(F.col("subsr_id").isNotNull() & F.col("program_id").isNotNull())


VALID_WATCH_LOG_SQL = """
SELECT subsr_id, program_id, program_name, episode_num, log_dt, use_tms, disp_rtm_sec, count_watch, month
FROM watch_log WHERE e_bool = 0
"""

VALID_CLICK_LOG_SQL = """
SELECT subsr_id, program_id, program_name, episode_num, log_dt, month
FROM click_log WHERE e_bool = 0
"""

VALID_CATALOG_SQL = """
SELECT program_id, program_name, ct_cl, program_genre, release_date, age_limit
FROM programs WHERE e_bool = 0
"""
