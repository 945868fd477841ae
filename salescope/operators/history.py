"""Keeps every state that records were seen in, though each full export overwrites the one before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.steps import Steps

VERSIONS = "deal_id bigint, state string, valid_from date, valid_to date"


def next_versions(current: DataFrame, export: DataFrame, day: dt.date) -> DataFrame:
    """The current versions and those that an export of ``day`` ends and begins.

    ``current`` has one row per deal, ``export`` has ``deal_id, state``; repeated rows count once. A deal that an export lacks
    keeps its version. The join is the only shuffle, and unchanged deals pass straight through it.
    """
    seen = export.select("deal_id", F.col("state").alias("new"), F.lit(True).alias("seen")).dropDuplicates(["deal_id"])
    known = F.col("valid_from").isNotNull()
    changed = F.col("seen").isNotNull() & ~(known & F.col("state").eqNullSafe(F.col("new")))
    today, open_end = F.lit(day), F.lit(None).cast("date")
    old = F.struct("state", "valid_from", F.when(changed, today).alias("valid_to"))
    new = F.struct(F.col("new").alias("state"), today.alias("valid_from"), open_end.alias("valid_to"))
    versions = F.when(~changed, F.array(old)).when(known, F.array(old, new)).otherwise(F.array(new))
    return current.drop("valid_to").join(seen, "deal_id", "full").select("deal_id", F.inline(versions))


class DealHistory:
    """A table of deal versions that grows export by export.

    Each export stores the versions that it ended and the current one of every deal. Ended versions are never
    written again. An export that was taken before is passed over.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.steps = spark, Steps(spark, folder)

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], f"{VERSIONS}, ended boolean")
        return self.spark.read.option("basePath", self.steps.folder).schema(f"{VERSIONS}, ended boolean").parquet(
            *paths).drop("step")

    def _last(self) -> list[str]:
        return list(self.steps.done.values())[-1:]

    def take(self, day: dt.date, export: DataFrame) -> None:
        """Add the export of ``day``. Exports must come oldest first; one older than the last one taken fails."""
        step = day.isoformat()
        if step in self.steps.done:
            return
        if self.steps.done and step < max(self.steps.done):
            raise ValueError(f"the export of {step} comes after that of {max(self.steps.done)}")
        path = self.steps.begin(step)
        current = self._read(*self._last()).where("not ended").drop("ended")
        next_versions(current, export, day).withColumn("ended", F.col("valid_to").isNotNull()).write.partitionBy(
            "ended").parquet(path)
        self.steps.finish(step, path)

    def versions(self) -> DataFrame:
        """All versions; ``valid_to`` is NULL for the current one of each deal."""
        ended = self._read(*self.steps.done.values()).where("ended")
        return ended.unionByName(self._read(*self._last()).where("not ended")).drop("ended")
