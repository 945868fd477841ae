"""Streaming jobs give the batch answer whatever the split and order of the input files,
and a rerun after completion changes nothing."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salescope.plans import reports
from salescope.sources import warehouse
from salescope.streaming import events as streams
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def shuffled_root(data_dir):
    """The sf0.01 event table cut into 6 files of shuffled rows, so late rows land in later batches."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "backend_events.parquet"))
    rows = list(range(table.num_rows))
    random.Random(7).shuffle(rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "backend_events.parquet")
    os.makedirs(folder)
    part = len(rows) // 6 + 1
    for i in range(6):
        pq.write_table(table.take(rows[i * part:(i + 1) * part]), os.path.join(folder, f"part-{i}.parquet"))
    return root


@pytest.mark.parametrize("name,batch_job", [
    ("stream_user_cohorts", reports.user_cohorts),
    ("stream_monthly_active_by_org", None),
    ("stream_user_sessions", None),
    ("stream_hourly_event_counts", None),
    ("stream_ingest_events", None),
])
def test_multi_batch_matches_single_batch(spark, data_dir, shuffled_root, name, batch_job):
    job = getattr(streams, name)
    split = job(spark, shuffled_root, max_files_per_trigger=1)
    whole = job(spark, os.path.join(data_dir, "sf0.01"))
    assert_same_rows(split.collect(), whole.collect(), split.columns)
    if batch_job is not None:
        assert_same_rows(split.collect(), batch_job(spark, os.path.join(data_dir, "sf0.01")).collect(),
                         split.columns)


def test_rerun_after_completion_is_stable(spark, data_dir, shuffled_root):
    first = streams.stream_user_cohorts(spark, shuffled_root, max_files_per_trigger=2).collect()
    again = streams.stream_user_cohorts(spark, shuffled_root, max_files_per_trigger=2).collect()
    assert_same_rows(first, again, ["user_id", "cohort_month"])
    assert warehouse(spark, shuffled_root).endswith(tuple("0123456789abcdef"))


JOBS = ["stream_user_cohorts", "stream_monthly_active_by_org", "stream_user_sessions", "stream_hourly_event_counts",
        "stream_ingest_events"]


@pytest.fixture
def growing_root(data_dir):
    """The small event table in 5 files of shuffled rows, with made-up earlier deliveries that name another user."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "backend_events.parquet"))
    again = table.slice(0, 200)
    moved = again.set_column(again.schema.get_field_index("user_id"), "user_id", pa.array(
        [None if u is None else "someone else" for u in again["user_id"].to_pylist()], again.schema.field("user_id").type))
    table = pa.concat_tables([table, moved.set_column(
        moved.schema.get_field_index("received_at"), moved.schema.field("received_at"),
        pa.array([t.replace(year=2001) for t in moved["received_at"].to_pylist()], moved.schema.field("received_at").type))])
    rows = list(range(table.num_rows))
    random.Random(3).shuffle(rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "backend_events.parquet")
    os.makedirs(folder)
    for i in range(5):
        pq.write_table(table.take(rows[i::5]), os.path.join(folder, f"part-{i}.parquet"))
    return root


@pytest.mark.parametrize("name", JOBS)
def test_stopped_stream_goes_on(spark, growing_root, monkeypatch, name):
    """A stream that stops while it writes its fourth batch gives the same rows after a second start."""
    job, write = getattr(streams, name), streams.BatchFolders.write

    def stop(table, df, batch_id):
        write(table, df, batch_id)
        if batch_id == 3:
            raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(streams.BatchFolders, "write", stop)
        with pytest.raises(StreamingQueryException):
            job(spark, growing_root, max_files_per_trigger=1)
    resumed = job(spark, growing_root, max_files_per_trigger=1)
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(pq.read_table(os.path.join(growing_root, "backend_events.parquet")),
                   os.path.join(copy, "backend_events.parquet"))
    assert_same_rows(resumed.collect(), job(spark, copy).collect(), resumed.columns)


def test_many_batches_lie_in_few_folders(spark, tmp_path):
    table = streams.BatchFolders(spark, str(tmp_path / "t"), "k BIGINT, v BIGINT", ["k"])
    for n in range(11):
        table.write(spark.createDataFrame([(n % 4, n), (100 + n, n)], "k long, v long"), n)
    expected = {0: 8, 1: 9, 2: 10, 3: 7} | {100 + n: n for n in range(11)}
    assert {r.k: r.v for r in table.read().collect()} == expected
    assert streams._folders_of(11) == [10, 9, 7]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sessions_shuffle_events_once_and_then_slots(spark, tmp_path):
    rng = random.Random(5)
    start = dt.datetime(2024, 2, 28, 23)
    rows = [(f"u{rng.randrange(3)}", start + dt.timedelta(seconds=rng.randrange(200_000))) for _ in range(900)]
    events = spark.createDataFrame(rows, "user_id string, event_at timestamp_ntz")
    for gap in (1, 7, 30, 90):
        sessions = streams.sessions_of(events, gap)
        assert _shuffles(sessions) == 2
        expected = []
        for user, at in sorted(rows):
            if expected and expected[-1][0] == user and at - expected[-1][2] <= dt.timedelta(minutes=gap):
                expected[-1][2:] = at, expected[-1][3] + 1
            else:
                expected.append([user, at, at, 1])
        assert sorted(map(list, sessions.collect())) == expected
    table = streams.BatchFolders(spark, str(tmp_path / "t"), "user_id STRING, event_at TIMESTAMP_NTZ", ["user_id", "event_at"])
    table.write(events.distinct(), 0)
    assert _shuffles(table.read()) == 0 and table.read().count() == len(set(rows))
