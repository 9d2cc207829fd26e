"""Casts from delivered text to typed values.  None of them raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' and fraction.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# The same with a point, which a whole number can be taken from.
_FRACTION = r"^\s*(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*)\.\d*\s*$"

# Accepted start_date layouts, tried in this order on every row.
START_DATE_FORMATS = ["yyyy-M-d", "M/d/yyyy", "yyyy-M-d H:m:s"]


def integer_from_text(col: Column | str, type_name: str = "bigint") -> Column:
    """Integer rule: trimmed decimal text truncated toward zero; else null.

    '1001.0' and '1001.9' both give 1001, '-.5' gives 0.  Text with a point
    loses its fraction before the one cast, because a failed cast costs more
    than ten others.  Filters on typed values repeat this expression for every
    mention, so it is kept short.  Values that do not fit the target type give
    null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.contains("."), F.regexp_replace(c, _FRACTION, "${sign}0${whole}")).otherwise(c).try_cast(type_name)


def amount_from_text(col: Column | str) -> Column:
    """A finite double from trimmed decimal text; 'inf', '1 250,00', 'abc' give null."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def date_from_text(col: Column | str, formats: list[str] | None = None) -> Column:
    """The first accepted layout that parses the text; impossible dates give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, f) for f in (formats or START_DATE_FORMATS)])
