"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation and never call into Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text accepted by the CRM exports and the event collector:
# `yyyy-MM-dd HH:mm:ss`, optionally with `T` for the space and a fraction of
# a second. Anything else (empty, `N/A`, `31/03/2025`, a bare year) is NULL.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

MONEY_TYPE = "decimal(38,9)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Lenient parse of time text into ``timestamp_ntz``.

    Text must match :data:`TIME_TEXT_PATTERN`; impossible dates such as
    ``2024-02-30`` or ``0000-00-00`` fail the cast and give NULL. A column
    that is already a timestamp is converted without parsing, so typed and
    text inputs share one code path.
    """
    c = col_of(c)
    text = c.cast("string")
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_typed(c: str | Column, dtype: str) -> Column:
    """Like :func:`parse_time`, but keeps already typed timestamps as they are."""
    if dtype.startswith("timestamp"):
        return col_of(c).cast("timestamp_ntz")
    return parse_time(c)


def strict_amount(c: str | Column, what: str = "amount") -> Column:
    """Trimmed text read as ``decimal(38,9)``; non-numeric text fails the job.

    NULL and text made only of spaces stay NULL. The failure is raised with
    ``raise_error`` so it does not depend on the session's ANSI setting.
    """
    trimmed = F.nullif(F.trim(col_of(c).cast("string")), F.lit(""))
    parsed = trimmed.try_cast(MONEY_TYPE)
    return F.when(trimmed.isNull(), F.lit(None).cast(MONEY_TYPE)).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), trimmed)).cast(MONEY_TYPE),
    ).otherwise(parsed)


def lenient_amount(c: str | Column) -> Column:
    """Trimmed text read as ``decimal(38,9)``; anything unreadable is NULL."""
    return F.nullif(F.trim(col_of(c).cast("string")), F.lit("")).try_cast(MONEY_TYPE)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a ``date`` (no time-zone shift)."""
    return F.trunc(col_of(c).cast("date"), "month")


def hour_start(c: str | Column) -> Column:
    """The time truncated to its hour, still without a zone (no daylight-saving shift)."""
    c = col_of(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def month_offset(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (31 Jan -> 1 Feb is 1)."""
    a, b = col_of(later), col_of(earlier)
    return (
        (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)
    ).cast("bigint")


def half_year_label(c: str | Column) -> Column:
    """``YYYY-H1`` for January to June, ``YYYY-H2`` otherwise; NULL stays NULL."""
    c = col_of(c)
    return F.when(
        c.isNotNull(),
        F.concat(
            F.year(c).cast("string"),
            F.when(F.month(c) <= 6, F.lit("-H1")).otherwise(F.lit("-H2")),
        ),
    )


def exact(c: str | Column) -> Column:
    """A count or whole number as an exact decimal, for exact ratios."""
    return col_of(c).cast("decimal(20,0)")


def spread(key: str, row: str) -> Column:
    """A second join key that deals rows without a ``key`` to many tasks by ``row``; 0 where there is a ``key``.

    Such rows match nothing, yet a join on ``key`` alone would send them all to one task.
    """
    return F.when(F.col(key).isNull(), F.xxhash64(row)).otherwise(F.lit(0).cast("bigint"))


def pct(numerator: str | Column, denominator: str | Column, places: int,
        half_even: bool = False) -> Column:
    """``100 * n / d`` rounded from the exact quotient; NULL when ``d`` is 0.

    Rounding is half away from zero unless ``half_even`` is set (the
    dashboard's convention). The result is a double.
    """
    hundred = F.lit(100).cast("decimal(3,0)")
    q = F.try_divide(exact(numerator) * hundred, exact(denominator))
    r = F.bround(q, places) if half_even else F.round(q, places)
    return r.cast("double")


def ratio_round(numerator: Column, denominator: Column, places: int,
                half_even: bool = False) -> Column:
    """``n / d`` on decimals rounded to ``places``; NULL on a zero denominator."""
    q = F.try_divide(numerator.cast("decimal(30,9)"), exact(denominator))
    r = F.bround(q, places) if half_even else F.round(q, places)
    return r.cast("double")


def exact_mean(c: str | Column, places: int | None = None,
               half_even: bool = False) -> Column:
    """Mean of non-NULL values from the exact decimal ``sum / count``.

    Rounded to ``places`` from the decimal quotient; unrounded means divide
    the exact sum by the count in double precision.
    """
    c = col_of(c)
    total = F.sum(c.cast("decimal(30,9)"))
    if places is None:
        return F.try_divide(total.cast("double"), F.count(c).cast("double"))
    q = F.try_divide(total.cast("decimal(30,9)"), exact(F.count(c)))
    r = F.bround(q, places) if half_even else F.round(q, places)
    return r.cast("double")


def euro_text(c: str | Column, places: int) -> Column:
    """Display text such as ``€12,967.74``; ties round to even; NULL stays NULL."""
    c = col_of(c)
    rounded = F.bround(c.cast("decimal(38,9)"), places)
    return F.when(c.isNotNull(), F.concat(F.lit("€"), F.format_number(rounded, places)))
