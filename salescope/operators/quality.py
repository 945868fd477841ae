"""Data-quality checks and audits.

Checks return violations, so an empty result is a pass. The report runs a
list of declared checks and counts failures per check; checks on the same
table share one aggregate where they can.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import parse_time
from salescope.operators.staging import ACCEPTED_EVENT_NAMES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column)
        .agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (compared exactly), with counts; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    )


@dataclass(frozen=True)
class Check:
    """One declared data test: ``unique``, ``not_null`` or ``accepted_values``."""

    table_name: str
    column_name: str
    check_name: str
    values: tuple[str, ...] = ()


def _failure_expr(check: Check) -> Column:
    c = F.col(check.column_name)
    if check.check_name == "not_null":
        return F.count_if(c.isNull())
    if check.check_name == "accepted_values":
        return F.count_distinct(F.when(~c.isin(list(check.values)), c))
    raise ValueError(check.check_name)


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """``table_name, column_name, check_name, failures, passed`` for every check.

    ``failures`` counts NULL rows for ``not_null`` and distinct offending
    values for ``unique`` and ``accepted_values``. Per table, the NULL and
    accepted-value checks are one aggregate; each uniqueness check is a
    group-by on its column.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        mine = [c for c in checks if c.table_name == name]
        simple = [c for c in mine if c.check_name != "unique"]
        if simple:
            agg = df.agg(*[_failure_expr(c).alias(f"f{i}") for i, c in enumerate(simple)])
            parts.append(agg.select(F.inline(F.array(*[
                F.struct(F.lit(c.table_name).alias("table_name"),
                         F.lit(c.column_name).alias("column_name"),
                         F.lit(c.check_name).alias("check_name"),
                         F.col(f"f{i}").cast("bigint").alias("failures"))
                for i, c in enumerate(simple)
            ]))))
        for c in mine:
            if c.check_name == "unique":
                parts.append(check_unique(df, c.column_name).agg(
                    F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                    F.lit(c.table_name).alias("table_name"), F.lit(c.column_name).alias("column_name"),
                    F.lit(c.check_name).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# The project's declared data tests, one per (table, column, check).
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("staged_deals", "deal_id", "unique"),
    Check("staged_deals", "deal_id", "not_null"),
    Check("staged_deals", "amount", "not_null"),
    Check("staged_deals", "is_closed_won", "not_null"),
    Check("staged_companies", "company_id", "unique"),
    Check("staged_companies", "company_id", "not_null"),
    Check("staged_events", "event_id", "unique"),
    Check("staged_events", "event_id", "not_null"),
    Check("staged_events", "event_name", "accepted_values", ACCEPTED_EVENT_NAMES),
    Check("enriched_deals", "deal_id", "unique"),
    Check("enriched_deals", "deal_id", "not_null"),
    Check("enriched_deals", "outcome", "accepted_values", ("won", "lost", "open")),
    Check("total_customers_mart", "total_active_customers", "not_null"),
    Check("acv_mart", "average_contract_value", "not_null"),
)


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values seen in more than one row of each raw table, repeats included."""
    parts = [
        check_unique(df.select(F.col(key).cast("string").alias("key_value")), "key_value")
        .select(F.lit(name).alias("table_name"), "key_value",
                F.col("count").cast("bigint").alias("occurrences"))
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_event_names(raw_events: DataFrame) -> DataFrame:
    """Event names outside the accepted list, with the number of distinct events."""
    unknown = raw_events.where(~F.col("event_name").isin(list(ACCEPTED_EVENT_NAMES)))
    return unknown.groupBy("event_name").agg(F.count_distinct("event_id").cast("bigint").alias("events"))


def non_eur_deals(deals: DataFrame) -> DataFrame:
    """Deal currencies other than exactly ``EUR``, with deal counts."""
    return check_accepted_values(deals, "currency", ["EUR"]).select(
        "currency", F.col("count").cast("bigint").alias("deals"))


def normalized_text(c: str | Column) -> Column:
    """Outer white space removed and lower-cased (Unicode)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def contact_duplicate_emails(contacts: DataFrame) -> DataFrame:
    """Normalized emails held by two or more distinct contacts, with their sorted ids.

    Distinct (email, contact) pairs are counted per email with plain hash
    aggregates; ids are gathered only for the emails that turn out to be
    shared, so the many single-contact emails never build a list.
    """
    pairs = (
        contacts.where(F.col("email").isNotNull() & F.col("contact_id").isNotNull())
        .select(normalized_text("email").alias("email"), "contact_id").distinct()
    )
    shared = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("contacts")).where(F.col("contacts") >= 2)
    return (
        pairs.join(shared, "email", "inner")
        .groupBy("email", "contacts").agg(F.array_sort(F.collect_list("contact_id")).alias("contact_ids"))
        .select("email", F.col("contacts").cast("bigint").alias("contacts"), "contact_ids")
    )


def ordered_report(df: DataFrame, by: str | list[str], descending: bool = False,
                   tie_break: str | list[str] | None = None) -> DataFrame:
    """A report sorted for reading: by ``by`` (ascending unless ``descending``), ties by label.

    Sorting is the last step of a report and runs over its aggregated rows.
    """
    keys = [by] if isinstance(by, str) else list(by)
    ties = [] if tie_break is None else ([tie_break] if isinstance(tie_break, str) else list(tie_break))
    order = [F.desc(k) if descending else F.asc(k) for k in keys] + [F.asc(t) for t in ties]
    return df.orderBy(*order)


def top_values(df: DataFrame, column: str, k: int, count_name: str) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value; ``rank`` from 1.

    Counting is a partial aggregate; only the ``k`` winners reach the final
    ranking, which is the report itself.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    order = [F.desc(count_name), F.asc(column)]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        column, F.col(count_name).cast("bigint"))


def event_rejection_reason() -> Column:
    """First failed validation of a raw event row, NULL when the row is valid."""
    name = F.col("event_name")
    return (
        F.when(parse_time("event_timestamp").isNull(), F.lit("bad_time"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(name.isNull() | ~name.isin(list(ACCEPTED_EVENT_NAMES)), F.lit("bad_name"))
    )


def rejected_events(raw_events: DataFrame) -> DataFrame:
    """``event_id, received_at, reason`` of rows that fail validation, once per id and receipt time.

    Every row is judged on its own. Should different rows share an id and receipt time, the
    reason that is checked first is given.
    """
    reason = event_rejection_reason()
    order = {"bad_time": 1, "no_user": 2, "bad_name": 3}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])[reason]
    first = raw_events.where(reason.isNotNull()).groupBy("event_id", "received_at").agg(F.min(rank).alias("_rank"))
    return first.select("event_id", "received_at", F.element_at(
        F.array(*[F.lit(name) for name in order]), F.col("_rank")).alias("reason"))


def key_overlap(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """How many distinct non-NULL left keys equal some right key, compared as text."""
    lk = left.select(F.col(left_key).cast("string").alias("k")).where(F.col("k").isNotNull()).distinct()
    rk = (right.select(F.col(right_key).cast("string").alias("k")).where(F.col("k").isNotNull())
          .distinct().withColumn("_hit", F.lit(True)))
    return lk.join(rk, "k", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("left_keys"),
        F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("matched"),
    ).withColumn("unmatched", (F.col("left_keys") - F.col("matched")).cast("bigint"))
