"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmine.functions.text import col_of, trim_blanks

# An optional sign followed by ASCII digits only; leading zeros are allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_int64(raw: str | Column) -> Column:
    """The 64-bit integer written in ``raw`` after trimming blanks, else NULL.

    Decimals, exponents, hex, separators, non-ASCII digits and out-of-range values
    give NULL; ``try_cast`` turns overflow into NULL instead of an error.
    """
    t = trim_blanks(col_of(raw))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def int64_invalid_reason(raw: str | Column) -> Column:
    t = trim_blanks(col_of(raw))
    return (F.when(col_of(raw).isNull(), F.lit("null"))
            .when(t == "", F.lit("empty or blank"))
            .when(~t.rlike(INTEGER_PATTERN), F.lit("not an integer"))
            .when(t.try_cast("bigint").isNull(), F.lit("out of 64-bit range")))
