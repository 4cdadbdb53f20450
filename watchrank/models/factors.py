"""The factor-model container, pair scoring and model persistence."""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.schemas import FACTORS
from watchrank.sources.sinks import recorded_models


@dataclass
class FactorModel:
    """score = global_mean + user bias + item bias + user factors . item factors.

    ``users`` and ``items`` have columns ``id, bias, factors``. ``clip``
    bounds predictions (the explicit model predicts on a 0-1 scale).
    """

    users: DataFrame
    items: DataFrame
    rank: int
    global_mean: float = 0.0
    clip: tuple[float, float] | None = None
    params: dict = field(default_factory=dict)

    def table(self, include_global: bool = False) -> DataFrame:
        """All rows in one table: side ('user', 'item'[, 'global']), id, bias, factors."""
        spark = self.users.sparkSession
        parts = [
            self.users.select(F.lit("user").alias("side"), "id", "bias", "factors"),
            self.items.select(F.lit("item").alias("side"), "id", "bias", "factors"),
        ]
        if include_global:
            parts.append(
                spark.createDataFrame([("global", 0, float(self.global_mean), [])], FACTORS)
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def describe(self) -> dict:
        return {
            "rank": self.rank,
            "global_mean": self.global_mean,
            "clip": list(self.clip) if self.clip else None,
            **self.params,
        }


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays; 0 when either is null."""
    prod = F.zip_with(a, b, lambda x, y: x * y)
    return F.coalesce(F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0))


def score_pairs(model: FactorModel, pairs: DataFrame, out: str = "pred_rating") -> DataFrame:
    """Add the model's score of every (subsr_id, program_id) row as ``out``.

    Unknown ids contribute zero bias and zero factors.
    """
    u = model.users.select(F.col("id").alias("subsr_id"), F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = model.items.select(F.col("id").alias("program_id"), F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    scored = pairs.join(u, "subsr_id", "left").join(i, "program_id", "left")
    score = (
        F.lit(float(model.global_mean))
        + F.coalesce(F.col("_bu"), F.lit(0.0))
        + F.coalesce(F.col("_bi"), F.lit(0.0))
        + dot(F.col("_pu"), F.col("_qi"))
    )
    if model.clip is not None:
        lo, hi = model.clip
        score = F.least(F.greatest(score, F.lit(float(lo))), F.lit(float(hi)))
    return scored.withColumn(out, score).drop("_bu", "_pu", "_bi", "_qi")


# Stand-in model with exact binary-fraction scores, for checking ranking,
# metrics and sinks independently of training. For j = 0..3:
#   user factor  ((subsr_id * (j + 3) + j) mod 11 - 5) / 8
#   item factor  ((program_id * (j + 5) + 2j) mod 13 - 6) / 8
#   item bias    (program_id mod 7) / 16; user bias and global mean 0.
FIXTURE_RANK = 4


def fixture_user_factors(id_col: Column) -> Column:
    return F.array(*[((id_col * (j + 3) + j) % 11 - 5).cast("double") / 8 for j in range(FIXTURE_RANK)])


def fixture_item_factors(id_col: Column) -> Column:
    return F.array(*[((id_col * (j + 5) + 2 * j) % 13 - 6).cast("double") / 8 for j in range(FIXTURE_RANK)])


def fixture_item_bias(id_col: Column) -> Column:
    return (id_col % 7).cast("double") / 16


def fixture_model(user_ids: DataFrame, item_ids: DataFrame) -> FactorModel:
    """The stand-in model over the given ``subsr_id`` and ``program_id`` sets."""
    users = user_ids.select(F.col("subsr_id").alias("id")).distinct().select(
        "id", F.lit(0.0).alias("bias"), fixture_user_factors(F.col("id")).alias("factors")
    )
    items = item_ids.select(F.col("program_id").alias("id")).distinct().select(
        "id", fixture_item_bias(F.col("id")).alias("bias"), fixture_item_factors(F.col("id")).alias("factors")
    )
    return FactorModel(users, items, FIXTURE_RANK, params={"kind": "fixture"})


def fixture_score_expr() -> Column:
    """The stand-in score of a row's own (subsr_id, program_id), without joins."""
    u, i = F.col("subsr_id"), F.col("program_id")
    return fixture_item_bias(i) + dot(fixture_user_factors(u), fixture_item_factors(i))


# --- persistence -----------------------------------------------------------

def save_model(model: FactorModel, path: str, lists: DataFrame | None = None, week: int | None = None,
               history_path: str | None = None) -> str:
    """Publish ``model`` under ``path`` as a new version and return its folder.

    ``lists``, the recommendations that it made for ``week``, are published with it.
    With ``history_path``, readers ignore the version until the metric history there
    names it (``sinks.record_history``), so model and metrics appear together or not at all.

    Each publication writes a fresh version folder: factor tables
    partitioned by side first, the parameters as JSON last. Readers take
    the newest version that has parameters, so they see the previous model
    or the new one as a whole, never a half-written mix, and nothing that
    was published before is deleted.
    """
    spark = model.users.sparkSession
    version = f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.table(include_global=model.clip is not None).write.mode("error").partitionBy("side").parquet(
        version + "/factors"
    )
    if lists is not None:
        lists.write.mode("error").parquet(version + "/lists")
    about = model.describe() | ({} if week is None else {"week": week, "has_lists": lists is not None})
    about |= {} if history_path is None else {"history_path": history_path}
    spark.createDataFrame([(json.dumps(about),)], "params string").coalesce(1).write.mode(
        "error"
    ).text(version + "/params")
    return version


def _newest(versions: DataFrame) -> str | None:
    """The newest version folder, of those that wait for no metric history or are named in theirs."""
    for row in versions.orderBy(F.desc("folder")).toLocalIterator():
        history = row["about"]["history_path"]
        if history is None or row["folder"].rsplit("/", 1)[1] in recorded_models(versions.sparkSession, history):
            return row["folder"]
    return None


def _versions(spark: SparkSession, path: str) -> DataFrame:
    """folder and about (what its parameters say) of each complete version under ``path``."""
    about = F.from_json("value", "week int, has_lists boolean, history_path string").alias("about")
    return spark.read.text(path.rstrip("/") + "/v-*/params").select(F.regexp_replace(F.input_file_name(), "/params/[^/]*$", "").alias("folder"), about)


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete model version published under ``path``."""
    newest = _newest(_versions(spark, path))
    if newest is None:
        raise FileNotFoundError(f"no published model under {path}")
    return newest


def read_lists(spark: SparkSession, path: str, week: int) -> DataFrame:
    """The lists for ``week`` as last published under ``path``; other weeks' lists stand beside them."""
    newest = _newest(_versions(spark, path).where((F.col("about.week") == week) & F.col("about.has_lists")))
    if newest is None:
        raise FileNotFoundError(f"no lists for week {week} under {path}")
    return spark.read.parquet(newest + "/lists")


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """The current published model as one table ``side, id, bias, factors``."""
    version = current_version(spark, path)
    return spark.read.schema("id bigint, bias double, factors array<double>, side string").parquet(
        version + "/factors"
    ).select("side", "id", "bias", "factors")


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Read the current model published under ``path``."""
    version = current_version(spark, path)
    params = json.loads(spark.read.text(version + "/params").first()[0])
    table = read_model_table(spark, path)
    users = table.where(F.col("side") == "user").select("id", "bias", "factors")
    items = table.where(F.col("side") == "item").select("id", "bias", "factors")
    clip = tuple(params.pop("clip")) if params.get("clip") else None
    params.pop("clip", None)
    params.pop("history_path", None)
    rank = params.pop("rank")
    mean = params.pop("global_mean")
    return FactorModel(users, items, rank, mean, clip, params)
