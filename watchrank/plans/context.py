"""Shared state of one job run: the sources, the cutoff and memoised
intermediate tables, so a run that needs ratings, the split and the
candidates builds each of them once."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchrank.config import ensure_checkpoint_dir, fresh_dir, output_root
from watchrank.operators import features, split
from watchrank.sources.tables import TableSource


@dataclass
class RunContext:
    spark: SparkSession
    base: str
    week: int | None = 40
    rule: str = "positive"
    seed: int = 0
    fraction: float = 0.25
    tables: TableSource | None = None
    shares: DataFrame | None = None
    pairs: DataFrame | None = None
    _cache: dict = field(default_factory=dict)

    @property
    def source(self) -> TableSource:
        """The run's tables: those given, or else Parquet tables under ``base``."""
        return self.tables or TableSource(self.spark, self.base)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def watch_log(self) -> DataFrame:
        return self._memo("watch", self.source.watch_log)

    def click_log(self) -> DataFrame:
        return self._memo("click", self.source.click_log)

    def ratings(self) -> DataFrame:
        """Ratings of the run: cut at ``week`` (daily runs) or over all
        history (``week=None``, weekly runs). With ``shares``, a table of
        ``features.weekly_shares``, or ``pairs``, one of ``features.pair_features_v2``,
        the logs aren't read."""
        if self.pairs is not None:
            return self._memo("ratings", lambda: features.ratings_of(self.pairs, "use_tms_ratio"))
        if self.shares is not None:
            return self._memo("ratings", lambda: features.ratings_upto(self.shares, self.week))
        return self._memo("ratings", lambda: features.ratings(self.watch_log(), self.click_log(), self.week))

    def materialize(self) -> "RunContext":
        """Checkpoint the ratings once for runs that read them many times
        (split, masks, candidates, metrics); also cuts their lineage."""
        if "ratings_done" not in self._cache:
            ensure_checkpoint_dir(self.spark)
            self._cache["ratings"] = self.ratings().checkpoint()
            self._cache["ratings_done"] = True
        return self

    def holdout(self) -> split.Holdout:
        return self._memo("holdout", lambda: split.fit_holdout(self.ratings(), self.fraction, self.seed, self.rule))

    def test_pairs(self) -> DataFrame:
        return split.test_pairs(self.ratings(), self.holdout())

    def masked(self) -> DataFrame:
        return split.mask_holdout(self.ratings(), self.holdout())

    def test_users(self) -> DataFrame:
        return self.test_pairs().select("subsr_id").distinct()

    def items(self) -> DataFrame:
        return self.ratings().select("program_id").distinct()

    def out_dir(self, name: str) -> str:
        return fresh_dir(output_root(self.spark), name)


def active_ids(ctx: RunContext) -> tuple[DataFrame, DataFrame]:
    """Subscriber and program ids with any valid keyed activity, all history."""
    w = features.valid_activity(ctx.watch_log()).select("subsr_id", "program_id")
    c = features.valid_activity(ctx.click_log()).select("subsr_id", "program_id")
    both = w.unionByName(c)
    return both.select("subsr_id").distinct(), both.select("program_id").distinct()


def lit_week(week: int):
    return F.lit(week).cast("int")
