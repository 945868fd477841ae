"""Where jobs keep what they write, and how they write it.

Stored tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which
survives the loss of any one machine. Writes replace a table in full: Spark's
commit protocol only makes files visible when the whole job commits, so an
interrupted run leaves either the previous table or nothing, never a mix.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). On a cluster the setting is required: jobs never fall back
    to a machine-local folder there. In local mode, where the driver and
    every executor share one machine, an unset folder is replaced by a fresh
    temporary one for the session.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if conf:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-"))
    return sc.getCheckpointDir().rstrip("/")


def warehouse(spark: SparkSession, source_root: str) -> str:
    """Folder for the tables derived from one set of inputs.

    Different input folders get different warehouses, named by a short hash
    of the input path, so runs over different data never overwrite each other.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/salescope/{tag}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table by name for later SQL or ``spark.table`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet at ``path``, replacing any earlier copy in full.

    Returns the stored table read back, so callers continue from the written
    copy and not from the lineage that produced it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_names(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Store every table in a new folder below ``folder``, then let each name read its new copy.

    No name changes before all copies are complete, so a failed run leaves the earlier tables readable, and
    readers never meet a missing or half-written one. Names are views in the session's catalog and outlive
    the session if the catalog does. Earlier copies are kept; delete old ones when no reader needs them.
    """
    copies = {name: f"{folder}/{name}/{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(copies[name])
    for name, df in tables.items():
        point_name(df.sparkSession, name, copies[name])
    return {name: df.sparkSession.read.schema(df.schema).parquet(copies[name]) for name, df in tables.items()}


def point_name(spark: SparkSession, name: str, path: str, kind: str = "parquet") -> None:
    """Let ``name`` read the complete files at ``path`` from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {kind}.`{path}`")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder among the checkpoints and read back.

    Cuts the lineage as ``checkpoint`` does. Unlike a checkpoint, the result has the size
    statistics of its files instead of estimates, which loops of joins would multiply without end.
    """
    path = f"{shared_dir(df.sparkSession)}/salescope/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_location(spark: SparkSession, source_root: str, *parts: str) -> str:
    return os.path.join(warehouse(spark, source_root), *parts)
