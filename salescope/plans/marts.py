"""Jobs that load, stage, enrich and publish: the raw copies, staged views and the five marts.

Stored tables go under the warehouse for the input folder (see
``salescope.sources.sinks``) and can be read by name. A name moves to its new
copy once that is complete, so a run that stops part way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.customers import total_customers
from salescope.operators.deals import enrich_deals as enrich
from salescope.operators.funnel import funnel_conversion
from salescope.operators.quality import DECLARED_CHECKS, ordered_report, quality_report
from salescope.operators.retention import cohort_retention
from salescope.operators.revenue import contract_value
from salescope.operators.staging import (
    clean_companies,
    clean_contacts,
    clean_deals,
    clean_events,
    user_event_times,
)
from salescope.operators.trends import win_rate_trend
from salescope.plans import inputs
from salescope.sources import (
    RAW_TABLES,
    point_name,
    publish_names,
    publish_view,
    table_location,
)

MART_NAMES = (
    "total_customers_mart", "acv_mart", "cohort_retention_mart",
    "funnel_conversion_mart", "win_rate_trend_mart",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Copies of the four inputs, readable as ``raw_<name>``; no name changes before all four are complete."""
    sources = {f"raw_{name}": inputs.read_raw_checked(spark, root, name) for name in RAW_TABLES}
    copies = publish_names(sources, table_location(spark, root, "raw"))
    return {name: copies[f"raw_{name}"] for name in RAW_TABLES}


def load_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copy the four raw inputs, schema-checked, into tables named ``raw_<name>``; report row counts.

    A file that does not fit its declared schema fails the run and leaves all earlier tables as they were.
    """
    return _union([
        copy.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
        .select(F.lit(name).alias("table_name"), "rows_loaded")
        for name, copy in _load_raw(spark, root).items()
    ])


def import_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables like ``load_raw_sources`` and profile every column: rows, filled and distinct values.

    Meant for CSV exports, where a damaged file shows as columns that are emptier or more uniform than before.
    """
    def value(number: int, column: str, kind: str) -> Column:
        is_time = kind == "timestamp_ntz"  # Kept as it is, since its text is three times as long.
        return F.struct(
            F.lit(number).alias("number"),
            (F.lit(None) if is_time else F.col(column)).cast("string").alias("text"),
            (F.col(column) if is_time else F.lit(None)).cast("timestamp_ntz").alias("time"))

    def profile(name: str, copy: DataFrame) -> DataFrame:
        # Tasks hold the distinct values of all columns, so each is a short row of its own, not a row as wide as the table.
        values = copy.select(F.inline(F.array(*[value(n, *column) for n, column in enumerate(copy.dtypes)])))
        found = F.col("text").isNotNull() | F.col("time").isNotNull()
        counts = values.groupBy("number", "text", "time").agg(F.count(F.lit(1)).alias("rows")).groupBy("number").agg(
            F.sum("rows").alias("row_count"), F.sum(F.when(found, F.col("rows"))).alias("filled"),
            F.count_if(found).alias("distinct_values"))
        # An empty table has no values; its columns are reported with zeros.
        columns = spark.range(1).select(F.posexplode(F.array(*map(F.lit, copy.columns))).alias("number", "column_name"))
        return columns.join(F.broadcast(counts), "number", "left").fillna(0).withColumn("table_name", F.lit(name))

    profiles = _union([profile(name, copy) for name, copy in _load_raw(spark, root).items()])
    return profiles.select("table_name", "column_name", "row_count", "filled", "distinct_values")


def stage_deals(spark: SparkSession, root: str) -> DataFrame:
    """Staged deals, published by name as ``staged_deals``."""
    return publish_view(inputs.deals(spark, root), "staged_deals")


def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(inputs.companies(spark, root), "staged_companies")


def stage_contacts(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(inputs.contacts(spark, root), "staged_contacts")


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(inputs.events(spark, root), "staged_events")


def enrich_deals(spark: SparkSession, root: str) -> DataFrame:
    """Enriched deals, published by name as ``enriched_deals``."""
    return publish_view(inputs.enriched(spark, root), "enriched_deals")


def _store(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    return publish_names({name: df}, table_location(spark, root, "marts"))[name]


def total_customers_mart(spark: SparkSession, root: str) -> DataFrame:
    df = total_customers(inputs.deals(spark, root), inputs.companies(spark, root))
    return _store(spark, root, "total_customers_mart", df)


def acv_mart(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root, "acv_mart", contract_value(inputs.deals(spark, root)))


def cohort_retention_mart(spark: SparkSession, root: str,
                          as_of: dt.date | str | None = None) -> DataFrame:
    df = cohort_retention(inputs.user_events(spark, root), horizon=3, as_of=as_of)
    return _store(spark, root, "cohort_retention_mart", df)


def funnel_conversion_mart(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root, "funnel_conversion_mart", funnel_conversion(inputs.enriched(spark, root)))


def win_rate_trend_mart(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root, "win_rate_trend_mart", win_rate_trend(inputs.enriched(spark, root)))


def _marts(deals: DataFrame, companies: DataFrame, enriched: DataFrame, raw_events: DataFrame,
           as_of: dt.date | str | None) -> dict[str, DataFrame]:
    """The five marts over staged and enriched tables."""
    return {
        "total_customers_mart": total_customers(deals, companies),
        "acv_mart": contract_value(deals),
        "cohort_retention_mart": cohort_retention(user_event_times(raw_events), horizon=3, as_of=as_of),
        "funnel_conversion_mart": funnel_conversion(enriched),
        "win_rate_trend_mart": win_rate_trend(enriched),
    }


def build_all_marts(spark: SparkSession, root: str,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Load, stage, enrich and write all five marts; report the rows each mart holds.

    Staging reads the raw copies just written, so the marts reflect exactly
    what was loaded. Staged tables are published as views, not stored.
    Enriched deals feed two marts and are persisted for the duration of the
    run only.
    """
    raw = _load_raw(spark, root)
    deals = publish_view(clean_deals(raw["deals"]), "staged_deals")
    companies = publish_view(clean_companies(raw["companies"]), "staged_companies")
    publish_view(clean_contacts(raw["contacts"]), "staged_contacts")
    publish_view(clean_events(raw["backend_events"]), "staged_events")
    enriched = publish_view(enrich(deals), "enriched_deals").persist()
    try:
        marts = _marts(deals, companies, enriched, raw["backend_events"], as_of)
        stored = publish_names(marts, table_location(spark, root, "marts"))
    finally:
        enriched.unpersist()
    return _union([
        stored[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("mart_name"), "row_count")
        for name in MART_NAMES
    ])


#: What the rows of a mart are sorted by in an export. The other marts have one row.
MART_ORDER = {"cohort_retention_mart": "cohort_month", "funnel_conversion_mart": "stage_order", "win_rate_trend_mart": "close_month"}


def export_mart_files(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Write each mart as one CSV file with a header, sorted for reading; return the files' lines.

    ``<mart>_file`` reads the lines of a mart's newest file, and ``spark.table("<mart>_file").inputFiles()`` tells where that
    is. The names move on when all five files are complete, so a failed run leaves the earlier export in place.
    """
    deals = inputs.deals(spark, root)
    marts = _marts(deals, inputs.companies(spark, root), enrich(deals), inputs.raw(spark, root, "backend_events"), as_of)
    folder = table_location(spark, root, "exports", uuid.uuid4().hex)
    for name, mart in marts.items():
        # A mart has a row per month or stage at most, so one task sorts and writes it.
        rows = ordered_report(mart.repartition(1), MART_ORDER[name]) if name in MART_ORDER else mart.coalesce(1)
        rows.write.option("header", True).csv(f"{folder}/{name}")
    lines = []
    for name, mart in marts.items():
        point_name(spark, f"{name}_file", f"{folder}/{name}", "text")
        text = spark.read.text(f"{folder}/{name}", wholetext=True)
        sort_value = F.lit(None).cast("string")
        if name in MART_ORDER:
            sort_value = F.from_csv("line", mart.schema.simpleString()[len("struct<"):-1].replace(":", " "))[
                MART_ORDER[name]].cast("string")
        lines.append(text.select(F.posexplode(F.split("value", "\n")).alias("line_number", "line")).where(
            "line_number > 0 and line != ''").select(
            F.lit(name).alias("mart_name"), F.col("line_number").cast("bigint"), sort_value.alias("sort_value"), "line"))
    return _union(lines)


def data_test_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that the declared data tests look at, made from raw ones."""
    deals, companies = clean_deals(raw["deals"]), clean_companies(raw["companies"])
    return {
        "staged_deals": deals,
        "staged_companies": companies,
        "staged_events": clean_events(raw["backend_events"]),
        "enriched_deals": enrich(deals),
        "total_customers_mart": total_customers(deals, companies),
        "acv_mart": contract_value(deals),
    }


def staging_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The project's fourteen declared data tests, failures counted per test."""
    raw = {name: inputs.raw(spark, root, name) for name in RAW_TABLES}
    return quality_report(data_test_tables(raw), DECLARED_CHECKS)


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the data tests and raise if any test fails; returns the report otherwise."""
    report = staging_data_tests(spark, root)
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}: {r.failures}" for r in failed)
        raise AssertionError(f"data tests failed: {lines}")
    return report


#: Tables whose data tests a mart must pass beside its own.
MART_SOURCES = {
    "total_customers_mart": ("staged_deals", "staged_companies"),
    "acv_mart": ("staged_deals",),
    "cohort_retention_mart": ("staged_events",),
    "funnel_conversion_mart": ("enriched_deals", "staged_deals"),
    "win_rate_trend_mart": ("enriched_deals", "staged_deals"),
}


def gated_mart_release(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild the five marts and release those whose data passed the declared tests, as ``released_<mart>``.

    Raw tables are copied first; tests and marts both read these copies, so nothing that arrives in between is
    released untested. A withheld mart keeps the content of its last release. No other job writes released marts.
    The command line ends with an error if one is withheld.
    """
    raw = _load_raw(spark, root)
    tables = data_test_tables(raw)
    failed = {r.table_name: r.failed for r in quality_report(tables, DECLARED_CHECKS).groupBy("table_name").agg(
        F.count_if(~F.col("passed")).alias("failed")).collect()}
    faults = {name: sum(failed.get(t, 0) for t in (name, *MART_SOURCES[name])) for name in MART_NAMES}
    marts = _marts(tables["staged_deals"], tables["staged_companies"], tables["enriched_deals"], raw["backend_events"], as_of)
    publish_names({f"released_{name}": marts[name] for name in MART_NAMES if not faults[name]},
                  table_location(spark, root, "marts"))
    return spark.createDataFrame([(name, n, n == 0) for name, n in faults.items()],
                                 "mart_name string, failed_tests bigint, released boolean")
