"""Schema-checked access to the five source tables.

``TableSource`` reads Parquet (one file or folder per table under a base
path); ``TextSource`` reads a text export and converts its values;
``JdbcSource`` reads a database table with a partitioned scan so that
a large log is pulled by many tasks instead of one. All return DataFrames
whose schema has been checked against ``watchrank.schemas``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from watchrank.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source does not have the declared column names and types."""


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns with the declared types.

    Nullability is not compared. Returns ``df`` projected to the declared
    column order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, dtype in expected.items():
        if col not in actual:
            problems.append(f"missing column {col} {dtype.simpleString()}")
        elif actual[col] != dtype:
            problems.append(
                f"column {col} is {actual[col].simpleString()}, declared {dtype.simpleString()}"
            )
    for col in actual:
        if col not in expected:
            problems.append(f"unexpected column {col}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


#: How a number and a time are written in text; exports of nullable ids add ".0".
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"
WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def typed(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Text and narrower integers converted to the declared types.

    Null stays null. A value that can't be converted exactly stops the job with
    an error that names the table, the column and the value. Columns of other
    types are left to ``check_schema``.
    """
    types = {f.name: f.dataType for f in declared.fields}

    def converted(field: StructField) -> F.Column:
        value, wanted = F.col(field.name), types.get(field.name, field.dataType)
        if field.dataType == wanted:
            return value
        text = value.cast("string")
        if isinstance(wanted, (LongType, IntegerType)) and field.dataType.typeName() in ("string", "byte", "short", "integer", "long"):
            result = F.when(text.rlike(WHOLE_NUMBER), F.regexp_replace(text, r"\.0+$", "").try_cast(wanted))
        elif isinstance(wanted, TimestampNTZType) and isinstance(field.dataType, StringType):
            result = F.when(text.rlike(WALL_CLOCK), text.try_cast(wanted))
        else:
            return value
        stop = F.raise_error(F.concat(F.lit(f"{name}.{field.name} is not a {wanted.simpleString()}: "), text)).cast(wanted)
        return F.when(value.isNotNull(), F.coalesce(result, stop)).alias(field.name)

    return df.select(*[converted(f).alias(f.name) for f in df.schema.fields])


@dataclass
class TableSource:
    """Parquet tables stored as ``<base>/<name>.parquet`` (file or folder)."""

    spark: SparkSession
    base: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return check_schema(df, SOURCE_SCHEMAS[name], name)

    def watch_log(self) -> DataFrame:
        return self.table("watch_log")

    def click_log(self) -> DataFrame:
        return self.table("click_log")

    def programs(self) -> DataFrame:
        return self.table("programs")

    def subscribers(self) -> DataFrame:
        return self.table("subscribers")

    def genre_overrides(self) -> DataFrame:
        return self.table("genre_overrides")


@dataclass
class TextSource(TableSource):
    """A text export: per table a file or folder ``<base>/<name>.json`` with one
    JSON object a line, whose values are text or null. Line breaks inside values
    are escaped, so that Spark can split large files."""

    suffix: str = ".json"

    def table(self, name: str) -> DataFrame:
        declared = SOURCE_SCHEMAS[name]
        as_text = StructType([StructField(f.name, StringType()) for f in declared.fields])
        rows = self.spark.read.schema(as_text).option("mode", "FAILFAST").json(self.path(name))
        return check_schema(typed(rows, declared, name), declared, name)


@dataclass
class JdbcSource(TableSource):
    """Tables in a relational database, read with a range-partitioned scan.

    ``partitioning`` maps a table name to ``(column, lower, upper, parts)``;
    Spark then issues ``parts`` range queries in parallel. Tables without an
    entry are read by one task, which suits only the small catalog tables.
    """

    url: str = ""
    properties: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)
    base: str = ""

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(parts))
            )
        df = reader.option("preferTimestampNTZ", "true").load()
        declared = SOURCE_SCHEMAS[name]
        return check_schema(typed(df, declared, name), declared, name)
