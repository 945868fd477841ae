"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One word: a run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: ASCII white space, as the characters themselves.
BLANKS = " \t\n\x0b\x0c\r"


def whole_row(rows: DataFrame, replaced: Collection[str] = ()) -> Column:
    """All columns as one, but for those to be replaced.

    Operators carry a table's own columns in this one, so that no name in it can
    clash with theirs. ``select("row.*")`` lays them out again.
    """
    return F.struct(*[rows[f"`{c}`"] for c in rows.columns if c not in replaced]).alias("row")


def filled(text: Column | str) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is.

    ``lower`` does just that for pure ASCII text, far faster than ``translate``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
