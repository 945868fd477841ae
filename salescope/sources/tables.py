"""Declared schemas of the raw inputs and the readers that enforce them.

The raw CRM exports carry times and amounts as text; they are read as text
and converted during staging, so one malformed value can never change a
column's type. Nothing is inferred from the data.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "companies": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("number_of_employees", T.StringType()),
        T.StructField("create_date", T.TimestampNTZType()),
    ]),
    "deals": T.StructType([
        T.StructField("deal_id", T.LongType()),
        T.StructField("deal_name", T.StringType()),
        T.StructField("pipeline", T.StringType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("is_closed_won", T.BooleanType()),
        T.StructField("amount", T.StringType()),
        T.StructField("close_date", T.StringType()),
        T.StructField("create_date", T.StringType()),
        T.StructField("hubspot_company_id", T.LongType()),
        T.StructField("deal_type", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("date_entered_pre_pitch", T.StringType()),
        T.StructField("date_entered_pitching", T.StringType()),
        T.StructField("date_entered_product_testing", T.StringType()),
        T.StructField("date_entered_price_offering", T.StringType()),
        T.StructField("date_entered_contract_negotiation", T.StringType()),
        T.StructField("date_entered_closed_won", T.StringType()),
        T.StructField("date_entered_closed_lost", T.StringType()),
    ]),
    "contacts": T.StructType([
        T.StructField("contact_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("lifecycle_stage", T.StringType()),
        T.StructField("hubspot_company_id", T.LongType()),
        T.StructField("create_date", T.StringType()),
    ]),
    "backend_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("organization_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("properties", T.StringType()),
    ]),
}

RAW_TABLES = ("companies", "deals", "contacts", "backend_events")


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table ``name`` under the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise if ``found`` lacks a declared column or types it differently."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"{f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_parquet_source(spark: SparkSession, path: str, schema: T.StructType,
                        validate: bool = True) -> DataFrame:
    """Read Parquet with a declared schema.

    With ``validate`` the file footer's schema is compared with the declared
    one first (a metadata read, no data scan) so a mismatched file fails
    before any job runs.
    """
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export with a declared schema; an empty field is NULL.

    Rows that do not fit the schema fail the read instead of being dropped. Quoted text may hold commas,
    doubled quotes and line breaks; a file is therefore read by one task, so large exports should come as a
    folder of files.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def read_raw(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """One raw input table from the folder ``root`` with its declared schema.

    Without ``<name>.parquet`` the CSV export ``<name>.csv`` is read.
    """
    try:
        return read_parquet_source(spark, table_path(root, name), RAW_SCHEMAS[name], validate)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv_source(spark, os.path.join(root, f"{name}.csv"), RAW_SCHEMAS[name])
