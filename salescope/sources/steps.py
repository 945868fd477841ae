"""Keeps the results of a job that builds on its own earlier steps."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Steps:
    """The finished steps of such a job, in a folder of their own.

    A step writes its tables into a new folder and is logged once they are complete, so whatever a stopped run left
    half done is never read, and the next run goes on after the last finished step.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            log = spark.read.schema("step string, path string").parquet(f"{folder}/log").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            log = []
        self.done: dict[str, str] = dict(sorted((row.step, row.path) for row in log))

    def begin(self, step: str) -> str:
        """A new folder for the tables of a step."""
        return f"{self.folder}/step={step}-{uuid.uuid4().hex}"

    def finish(self, step: str, path: str) -> None:
        entry = self.spark.range(1).select(F.lit(step).alias("step"), F.lit(path).alias("path"))
        entry.write.mode("append").parquet(f"{self.folder}/log")
        self.done[step] = path
