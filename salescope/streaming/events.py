"""Structured Streaming jobs over the product-event log.

Every job reads the event table as a file stream with the declared schema,
keeps its progress in a checkpoint under the shared warehouse, and writes
each micro-batch with ``foreachBatch`` into its own ``batch_id=<n>`` folder.
A micro-batch replayed after a failure overwrites exactly its own folder, so
output is exactly-once; a stopped job restarted from its checkpoint resumes
at the last committed batch. Folders are merged as they grow in number, and readers
take the latest rows of each key.

Stateful work (de-duplication across batches, per-key minima, distinct
users) is held in Spark's state store, keyed like the output, so each batch
emits only the keys it changed. On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
state lives off-heap and on disk.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salescope.functions import hour_start, month_start, parse_time
from salescope.operators.quality import event_rejection_reason
from salescope.sources import RAW_SCHEMAS, table_location, table_path

SESSION_GAP_MINUTES = 30
LATE_LIMIT_HOURS = 48


def event_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event table read as a stream with its declared schema.

    The table may be a folder of Parquet files (new files are picked up as
    they land) or a single Parquet file in ``root``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["backend_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only this name fits lets Spark's own file system tell a folder from a file.
    path = table_path(root, "backend_events")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class BatchFolders:
    """A table written one micro-batch per folder; a replayed batch replaces its folder.

    A batch's rows replace all earlier rows with the same ``keys``. Folders merge like the digits of a binary
    counter: every second batch's folder also takes over the folder before it, every fourth one the three
    before it, and so on. After n batches the table lies in at most log2(n) + 1 folders, and no row was written more
    often than that. Files are sorted by ``keys``, so a filter on the first key skips most of their pages.
    Merged folders are kept, as a slow reader may still use them; delete them when no reader does.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys

    def write(self, df: DataFrame, batch_id: int) -> None:
        done = batch_id + 1
        merged = [n for n in _folders_of(batch_id) if n >= (done & (done - 1))]
        if merged:
            now = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            df = self._latest(self._stored().where(F.col("batch_id").isin(merged)).unionByName(now))
        df.sortWithinPartitions(*self.keys).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The current rows of every key."""
        try:
            rows = self._stored()
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        batches = 1 + max((int(n) for f in rows.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)), default=-1)
        folders = _folders_of(batches)
        # A single folder holds each key's latest rows only.
        return self.folder(folders[0]) if len(folders) == 1 else self._latest(rows.where(F.col("batch_id").isin(folders)))

    def folder(self, batch_id: int) -> DataFrame:
        """The rows in the folder of one batch: its own and those of the folders merged into it."""
        return self._stored().where(F.col("batch_id") == batch_id).drop("batch_id")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id BIGINT").parquet(self.path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("batch_id").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest", "batch_id")


def _folders_of(batches: int) -> list[int]:
    """The folders that together hold the first ``batches`` batches, newest first."""
    folders = []
    while batches:
        folders.append(batches - 1)
        batches &= batches - 1
    return folders


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, committing each batch, then stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


# Version of each job's state and output layout. A checkpoint can only be
# resumed by the logic that wrote it, so a change to a job's logic bumps its
# version and the job starts over in a new folder instead of resuming.
STATE_VERSIONS = {
    "ingest_events": 3,
    "hourly_event_counts": 4,
    "monthly_active_by_org": 3,
    "user_cohorts": 3,
    "user_sessions": 4,
}


def _where(spark: SparkSession, root: str, job: str, *parts: str) -> str:
    return table_location(spark, root, "streams", f"{job}-v{STATE_VERSIONS[job]}", *parts)


CLEAN_SCHEMA = ("event_id STRING, event_name STRING, event_at TIMESTAMP_NTZ, user_id STRING, "
                "organization_id STRING, received_at TIMESTAMP_NTZ")
QUARANTINE_SCHEMA = "event_id STRING, received_at TIMESTAMP_NTZ, reason STRING"
QUARANTINE_KEYS = ["event_id", "received_at"]


def stream_ingest_events(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate, de-duplicate and append clean events; quarantine rejected rows.

    Two queries share the source. The quarantine query appends rejected
    rows with their first failed check. The clean query keeps, in state, the
    earliest delivery of every valid event and emits an event only when it
    is new or an earlier delivery turns up, so redeliveries in later batches
    are dropped. The returned table holds one row per clean event.
    """
    job = "ingest_events"
    raw = event_stream(spark, root, max_files_per_trigger).withColumn("reason", event_rejection_reason())

    quarantine = BatchFolders(spark, _where(spark, root, job, "quarantine"), QUARANTINE_SCHEMA, QUARANTINE_KEYS)

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("reason").isNotNull()).select("event_id", "received_at", "reason")
        quarantine.write(rows.dropDuplicates(QUARANTINE_KEYS), batch_id)

    run_until_caught_up(raw, _where(spark, root, job, "quarantine_checkpoint"), write_quarantine)

    clean = BatchFolders(spark, _where(spark, root, job, "clean"), CLEAN_SCHEMA, ["event_id"])
    first = F.min(F.struct("received_at", "event_timestamp", "event_name", "user_id", "organization_id"))
    earliest = raw.where(F.col("reason").isNull()).groupBy("event_id").agg(first.alias("r"))

    def write_clean(batch: DataFrame, batch_id: int) -> None:
        clean.write(batch.select(
            "event_id", F.col("r.event_name").alias("event_name"),
            parse_time("r.event_timestamp").alias("event_at"), F.col("r.user_id").alias("user_id"),
            F.col("r.organization_id").alias("organization_id"),
            F.col("r.received_at").alias("received_at")), batch_id)

    run_until_caught_up(earliest, _where(spark, root, job, "clean_checkpoint"), write_clean, "update")
    return clean.read()


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows the ingest stream rejected, one per (event_id, received_at)."""
    return BatchFolders(
        spark, _where(spark, root, "ingest_events", "quarantine"), QUARANTINE_SCHEMA, QUARANTINE_KEYS).read()


def stream_hourly_event_counts(spark: SparkSession, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts per event name; events received over 48 hours after they happened never count.

    The lateness test is made per row on its own receipt time, so a late
    redelivery of an on-time event is simply ignored and the result does not
    depend on arrival order or batch split. Each event is counted once
    (its id, time and name are remembered in state; copies agree on all
    three) and every batch upserts the hours it changed. An hour's count is final once rows received more than 48 hours
    after the hour's end arrive, since no on-time event can reach it later;
    an event-time watermark is not used for this because it would also drop
    on-time rows that arrive out of order.
    """
    job = "hourly_event_counts"
    at = parse_time("event_timestamp")
    rows = (
        event_stream(spark, root, max_files_per_trigger)
        .select("event_id", "event_name", at.alias("event_at"), "received_at")
        .where(F.col("event_at").isNotNull() & F.col("event_name").isNotNull())
        .where(F.col("received_at") <= F.col("event_at") + F.expr(f"INTERVAL {LATE_LIMIT_HOURS} HOURS"))
        .dropDuplicates(["event_id", "event_at", "event_name"])
    )
    counts = rows.groupBy(
        hour_start("event_at").alias("hour_start"), "event_name"
    ).agg(F.count(F.lit(1)).alias("events"))
    out = BatchFolders(spark, _where(spark, root, job, "counts"),
                       "hour_start TIMESTAMP_NTZ, event_name STRING, events BIGINT", ["hour_start", "event_name"])
    run_until_caught_up(counts, _where(spark, root, job, "checkpoint"),
                        lambda b, i: out.write(b, i), "update")
    return out.read()


def stream_monthly_active_by_org(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly distinct users per organization, updated as late events arrive.

    Each (organization, month, user) is remembered once in state; the
    per-month counts are upserted whenever a new one appears, however late.
    """
    job = "monthly_active_by_org"
    at = parse_time("event_timestamp")
    firsts = (
        event_stream(spark, root, max_files_per_trigger)
        .select("organization_id", "user_id", month_start(at).alias("month"))
        .where(F.col("month").isNotNull() & F.col("user_id").isNotNull()
               & F.col("organization_id").isNotNull())
        .dropDuplicates(["organization_id", "month", "user_id"])
    )
    counts = firsts.groupBy("organization_id", "month").agg(F.count(F.lit(1)).alias("active_users"))
    out = BatchFolders(spark, _where(spark, root, job, "counts"),
                       "organization_id STRING, month DATE, active_users BIGINT", ["organization_id", "month"])
    run_until_caught_up(counts, _where(spark, root, job, "checkpoint"),
                        lambda b, i: out.write(b, i), "update")
    return out.read()


def stream_user_cohorts(spark: SparkSession, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's cohort month, moved earlier when an earlier late event arrives."""
    job = "user_cohorts"
    at = parse_time("event_timestamp")
    firsts = (
        event_stream(spark, root, max_files_per_trigger)
        .select("user_id", at.alias("event_at"))
        .where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
        .groupBy("user_id").agg(F.min("event_at").alias("first_at"))
    )
    out = BatchFolders(spark, _where(spark, root, job, "cohorts"), "user_id STRING, cohort_month DATE", ["user_id"])
    run_until_caught_up(
        firsts, _where(spark, root, job, "checkpoint"),
        lambda b, i: out.write(b.select("user_id", month_start("first_at").alias("cohort_month")), i),
        "update")
    return out.read()


def minute_index(c: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-free time (no daylight-saving shift)."""
    c = F.col(c) if isinstance(c, str) else c
    days = F.datediff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(c) * 60 + F.minute(c)


def sessions_of(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from ``user_id, event_at``: a new one starts after a gap over ``gap_minutes``.

    A gap of exactly ``gap_minutes`` stays in the session and equal times never split. Time is cut into slots as
    long as the gap, so events of one user and slot are always in one session. A partial aggregate reduces them to
    their first and last time and a count before anything shuffles; only these are chained in time order per user.
    So a user with a large share of all events costs no more per task than one with an event in every slot.
    """
    slots = events.groupBy("user_id", _slot(gap_minutes)).agg(*_slot_session("event_at"))
    return _joined_sessions(slots, gap_minutes)


def _slot(gap_minutes: int) -> Column:
    """Number of the time slot that ``event_at`` lies in."""
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    return F.floor(minute_index("event_at") / gap_minutes).alias("slot")


def _slot_session(at: str | Column) -> list[Column]:
    """The session of a user's events in one slot; its times are NULL if no ``at`` is filled."""
    return [F.min(at).alias("session_start"), F.max(at).alias("session_end"), F.count(at).alias("events")]


def _joined_sessions(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions from those of single slots, joined across the edges of slots."""
    by_time = Window.partitionBy("user_id").orderBy("session_start")
    prev_end = F.lag("session_end").over(by_time)
    starts = F.when(prev_end.isNull() | (
        prev_end + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES") < F.col("session_start")), 1).otherwise(0)
    chained = slots.where("session_start IS NOT NULL").withColumn("_new", starts).withColumn(
        "_chain", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("user_id", "_chain").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
    ).select("user_id", "session_start", "session_end", "events")


def _among_days(placed: DataFrame) -> Column:
    """Whether ``day`` may be one of the days in ``placed``, as a filter that Parquet files can be skipped by.

    Files are skipped by up to ten single values; more days are given as the range they span.
    """
    days = sorted(row.day for row in placed.select("day").distinct().limit(11).collect())
    if 0 < len(days) <= 10:
        return F.col("day").isin(days)
    first, last = placed.agg(F.min("day"), F.max("day")).first()
    return F.col("day").between(F.lit(first), F.lit(last))


def stream_user_sessions(spark: SparkSession, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user sessions (gaps of at most 30 minutes) kept current as events stream in.

    Kept is the session within each half-hour slot of each user; they are joined across slots when read. A batch works
    out anew only the users' slots in which its events lie, and reads only the stored events of those days, so a
    batch costs no more after years of history. The earliest delivery of an event decides its user and time. State
    remembers where other deliveries had put the event, and the event is taken out there.
    """
    job = "user_sessions"
    at = parse_time("event_timestamp")
    events = (
        event_stream(spark, root, max_files_per_trigger)
        .select("event_id", "user_id", at.alias("event_at"), "received_at")
        .where(F.col("user_id").isNotNull() & F.col("event_at").isNotNull())
        .groupBy("event_id").agg(
            F.min(F.struct("received_at", "event_at", "user_id")).alias("first"),
            F.collect_set(F.struct("user_id", "event_at")).alias("places"))
    )
    store = BatchFolders(
        spark, _where(spark, root, job, "events"),
        "day DATE, user_id STRING, event_at TIMESTAMP_NTZ, event_id STRING, counts BOOLEAN, written_by BIGINT",
        ["day", "user_id", "event_at", "event_id"])
    out = BatchFolders(
        spark, _where(spark, root, job, "sessions"),
        "user_id STRING, slot BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT",
        ["user_id", "slot"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.select("event_id", "first", F.inline("places")).select(
            F.col("event_at").cast("date").alias("day"), "user_id", "event_at", "event_id",
            ((F.col("user_id") == F.col("first.user_id")) & (F.col("event_at") == F.col("first.event_at"))).alias("counts"),
            F.lit(batch_id).cast("bigint").alias("written_by")), batch_id)
        placed = store.folder(batch_id).where(F.col("written_by") == batch_id)
        # A slot that has lost its last event gets a row without a session.
        slots = store.read().where(_among_days(placed)).groupBy("user_id", _slot(SESSION_GAP_MINUTES)).agg(
            *_slot_session(F.when(F.col("counts"), F.col("event_at"))), F.max("written_by").alias("written_by"))
        out.write(slots.where(F.col("written_by") == batch_id).drop("written_by"), batch_id)

    run_until_caught_up(events, _where(spark, root, job, "checkpoint"), handle, "update")
    return _joined_sessions(out.read(), SESSION_GAP_MINUTES)
