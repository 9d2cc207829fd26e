"""Exact means and number text for reports."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Amounts are summed as decimals so a mean does not depend on row order.
EXACT_SUM_TYPE = "decimal(38,6)"
# Amounts from here on are no pay; they are summed apart as doubles, so that they stop no report.
LARGEST_EXACT = 1e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ordinary(c: Column) -> Column:
    return F.abs(c) < LARGEST_EXACT


def exact_sum(x: Column | str) -> Column:
    """Order-independent decimal sum of the non-null values below LARGEST_EXACT; null when there are none."""
    c = _col(x)
    return F.sum(F.when(_ordinary(c), c).cast(EXACT_SUM_TYPE))


def beyond_sum(x: Column | str) -> Column:
    """Sum of the values too large for exact_sum; null when there are none."""
    c = _col(x)
    return F.sum(F.when(~_ordinary(c), c.cast("double")))


def total_of_sums(exact: Column, beyond: Column) -> Column:
    """An exact_sum and a beyond_sum together, as a double."""
    total = exact.cast("double")
    return F.when(beyond.isNull(), total).otherwise(beyond + F.coalesce(total, F.lit(0.0)))


def mean_of_sums(exact: Column, beyond: Column, n: Column) -> Column:
    """Mean of n values from their exact_sum and beyond_sum, rounded once."""
    return F.when(beyond.isNull(), ratio_to_double(exact, n)).otherwise(total_of_sums(exact, beyond) / n)


SUM_PARTS_TYPE = f"struct<exact:{EXACT_SUM_TYPE},beyond:double>"


def sum_parts(x: Column | str) -> Column:
    """A sum of values of any size that can be stored and added to: its exact_sum and its beyond_sum."""
    return F.struct(exact_sum(x).alias("exact"), beyond_sum(x).alias("beyond"))


def added_parts(parts: str) -> Column:
    """The sum of a column of sum_parts, in the same form."""
    return F.struct(F.sum(f"{parts}.exact").alias("exact"), F.sum(f"{parts}.beyond").alias("beyond"))


def parts_total(parts: Column | str) -> Column:
    """A sum_parts as a double; null where no value was summed."""
    return total_of_sums(_col(parts)["exact"], _col(parts)["beyond"])


def parts_mean(parts: Column | str, n: Column) -> Column:
    """Mean of the n values in a sum_parts."""
    return mean_of_sums(_col(parts)["exact"], _col(parts)["beyond"], n)


def parts_difference(a: Column, b: Column) -> Column:
    """How much more one sum_parts is than another, rounded once unless very large values are in it."""
    ordinary = a["beyond"].isNull() & b["beyond"].isNull()
    return F.when(ordinary, (a["exact"] - b["exact"]).cast("double")).otherwise(parts_total(a) - parts_total(b))


def exact_total(x: Column | str) -> Column:
    """Sum of all non-null values as a double, exact up to the one conversion for ordinary amounts."""
    return total_of_sums(exact_sum(x), beyond_sum(x))


def ratio_to_double(total: Column, n: Column) -> Column:
    """total / n for a decimal total, rounded once to the nearest double.

    The quotient is taken in decimal to 18 places (the total fits 20
    integer digits, far beyond any payroll), which leaves only a
    negligible chance of a double-rounding slip; totals beyond that range
    fall back to a double division.
    """
    precise = (total.try_cast("decimal(26,6)") / n.cast("decimal(20,0)")).cast("double")
    return F.when(n > 0, F.coalesce(precise, total.cast("double") / n))


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-null values: exact decimal sum over the count, rounded once."""
    return mean_of_sums(exact_sum(x), beyond_sum(x), F.count(_col(x)))


def amount_text(x: Column | str) -> Column:
    """'1,612.50': thousands separators, exactly two decimals, half away from zero.

    The double is taken at its shortest decimal text and rounded once, so
    1234567.005 gives 1,234,567.01.
    """
    return F.coalesce(F.format_number(_two_decimals(x), 2), F.format_number(_col(x), 2))


def _two_decimals(x: Column | str) -> Column:
    """A double's shortest decimal text, rounded once to two decimals; null from 1e20 on, where none has a fraction."""
    return F.round(_col(x).cast("string").try_cast("decimal(38,18)"), 2)


@F.pandas_udf(StringType())
def plain_number_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip text of a double, never in exponent form, at least one decimal.

    Used on aggregated report rows only (a few per report).
    """

    def render(v):
        if v is None or pd.isna(v):
            return None
        text = format(Decimal(repr(float(v))), "f")
        return text if "." in text else text + ".0"

    return values.map(render)


def rounded_mean_text(x: Column | str) -> Column:
    """A mean rounded half up to two decimals without trailing zeros (80, 66.5)."""
    text = _two_decimals(x).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


# Report amount text in SQL (DuckDB dialect): round half away from zero on the
# decimal value, then group thousands.
AMOUNT_TEXT_SQL = ("SELECT DISTINCT gross_salary, format('{:,.2f}', CAST(round(CAST(gross_salary AS DECIMAL(38,10)), 2) "
                   "AS DOUBLE)) AS amount_text FROM typed_salaries WHERE gross_salary IS NOT NULL")
