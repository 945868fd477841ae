"""Readers enforce declared schemas; CSV exports round-trip; tables are replaced whole."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.plans import marts
from salescope.sources import RAW_SCHEMAS, check_schema, publish_table, read_csv_source, read_raw


def test_csv_export_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    deals = read_raw(spark, root, "deals")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (deals.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, "deals")))
    back = read_csv_source(spark, os.path.join(folder, "deals"), RAW_SCHEMAS["deals"])
    # CSV writes empty strings and NULLs alike, so compare with empty text read as NULL.
    cleaned = deals.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                             for c, t in deals.dtypes])
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_mismatched_file_fails_before_loading(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up deals file whose amount column is numeric instead of text.
    read_raw(spark, root, "deals").withColumn("amount", F.lit(1.5)).write.parquet(
        os.path.join(bad, "deals.parquet"))
    with pytest.raises(ValueError, match="amount"):
        read_raw(spark, bad, "deals", validate=True)
    with pytest.raises(ValueError, match="missing column"):
        check_schema(RAW_SCHEMAS["companies"], RAW_SCHEMAS["deals"], "companies")


def test_publish_replaces_whole_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    publish_table(spark.range(10), path)
    assert publish_table(spark.range(3), path).count() == 3


def test_import_profiles_every_column_in_short_rows(spark):
    # Made-up companies: a repeated row, NULLs, and texts and times that differ little. The other tables are empty.
    time = dt.datetime(2024, 11, 3, 1, 30)
    rows = [(1, "a", None, "x", "", "1", time), (1, "a", None, "x", "", "1", time), (2, "A", None, None, " ", "1", None),
            (None, "a ", None, "null", "", "1", time.replace(microsecond=1))]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows if name == "companies" else [], schema).write.parquet(f"{root}/{name}.parquet")
    profile = marts.import_exports(spark, root)
    got = {(r.table_name, r.column_name): (r.row_count, r.filled, r.distinct_values) for r in profile.collect()}
    filled = {"company_id": (3, 2), "company_name": (4, 3), "domain": (0, 0), "industry": (3, 2), "country": (4, 2),
              "number_of_employees": (4, 1), "create_date": (3, 2)}
    assert got == {(name, c): (4, *filled[c]) if name == "companies" else (0, 0, 0)
                   for name, schema in RAW_SCHEMAS.items() for c in schema.names}
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", profile._jdf.queryExecution().executedPlan().toString())
    assert keys and max(k.count("#") for k in keys) <= 3
