"""Tables are replaced only by complete ones, and jobs read CSV exports like Parquet tables."""

import os
import tempfile

import pytest

from salescope.plans import marts
from salescope.sources import RAW_SCHEMAS, RAW_TABLES, read_raw
from tests.fixtures import write_tables


def _export(spark, root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        read_raw(spark, root, name).write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv")
    return folder


def test_csv_exports_give_the_same_mart(spark):
    root = write_tables(spark)
    got = marts.funnel_conversion_mart(spark, _export(spark, root)).orderBy("stage_order").collect()
    assert got == marts.funnel_conversion_mart(spark, root).orderBy("stage_order").collect()


def test_damaged_file_leaves_all_raw_tables(spark):
    folder = _export(spark, write_tables(spark))
    marts.load_raw_sources(spark, folder).collect()
    before = spark.table("raw_companies").inputFiles()
    damaged = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in RAW_TABLES[:-1]:
        os.symlink(f"{folder}/{name}.csv", f"{damaged}/{name}.csv")
    # Made-up corruption: a receipt time that is no time.
    with open(f"{damaged}/backend_events.csv", "w") as f:
        f.write(",".join(RAW_SCHEMAS["backend_events"].names) + "\ne1,SearchExecuted,2024-01-01 00:00:00,u,o,never,\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        marts.load_raw_sources(spark, damaged)
    assert spark.table("raw_companies").inputFiles() == before


def test_only_tested_data_is_released(spark, monkeypatch):
    root = write_tables(spark)
    good = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        rows = read_raw(spark, root, name)
        # Deals 4 (no amount) and 6 (no won flag) fail two tests; events have no fault.
        (rows.where("deal_id not in (4, 6)") if name == "deals" else rows).write.parquet(f"{good}/{name}.parquet")
    assert all(r.released for r in marts.gated_mart_release(spark, good).collect())
    before = spark.table("released_acv_mart").collect()

    # Faulty deals that arrive between the tests and the release are not part of it.
    report = marts.quality_report

    def report_then_change(*args):
        rows = report(*args)
        found = spark.createDataFrame(rows.collect(), rows.schema)
        read_raw(spark, root, "deals").where("deal_id in (4, 6)").write.mode("append").parquet(f"{good}/deals.parquet")
        return found

    with monkeypatch.context() as changing:
        changing.setattr(marts, "quality_report", report_then_change)
        marts.gated_mart_release(spark, good)
    assert spark.table("released_acv_mart").collect() == before

    rows = {r.mart_name: r for r in marts.gated_mart_release(spark, good).collect()}
    assert rows["acv_mart"].failed_tests == 2 and not rows["acv_mart"].released
    assert rows["cohort_retention_mart"].released and spark.table("released_cohort_retention_mart").count() > 0
    marts.build_all_marts(spark, good)
    assert spark.table("released_acv_mart").collect() == before
    with pytest.raises(AssertionError, match="staged_deals.amount"):
        marts.run_data_tests(spark, good)
