"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from salescope.plans import marts, reports, updates
from salescope.plans.insights_sql import REFERENCE_SQL as INSIGHT_SQL
from salescope.plans.reference_sql import REFERENCE_SQL as PLAN_SQL
from salescope.streaming import events as streams
from salescope.streaming.reference_sql import REFERENCE_SQL as STREAM_SQL
from tests.compare import assert_same_rows

REFERENCE_SQL = {**PLAN_SQL, **INSIGHT_SQL, **STREAM_SQL}
TABLES = ("companies", "deals", "contacts", "backend_events")
JOBS = {**{n: getattr(reports, n) for n in REFERENCE_SQL if hasattr(reports, n)},
        **{n: getattr(updates, n) for n in REFERENCE_SQL if hasattr(updates, n)},
        **{n: getattr(marts, n) for n in REFERENCE_SQL if hasattr(marts, n)},
        **{n: getattr(streams, n) for n in REFERENCE_SQL if hasattr(streams, n)}}


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


SCALES = ["sf0.01", "odd"] + os.environ.get("EXTRA_SCALES", "").split(",") * bool(os.environ.get("EXTRA_SCALES"))


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    df = JOBS[name](spark, root)
    got = df.collect()
    con = _duck(root)
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(got, want, df.columns)
