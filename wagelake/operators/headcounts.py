"""Exact headcounts that merge, from bitmaps of employee ids.

A distinct count cannot be added up: someone paid in two months is one
person of the year.  Bitmaps can be merged.  Each part holds the ids of one
location and month that fall into one range of 32,768 ids, as a bitmap of
4 KB.  Any set of months and locations becomes an exact total from the
parts alone; new salary lines only add parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.calendar import period_date
from wagelake.operators.enrich import SILVER_CTES


def headcount_parts(silver: DataFrame) -> DataFrame:
    """location, year, month, id_range and employees (a bitmap), from silver salary rows.

    Rows without a location are left out.  Rows without a valid period have
    neither year nor month; those without an employee id add nobody.
    """
    date = period_date("year", "month")
    return (silver.where(F.col("location").isNotNull())
            .groupBy("location", F.year(date).alias("year"), F.month(date).alias("month"),
                     F.bitmap_bucket_number("employee_id").alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("employee_id")).alias("employees")))


def merged_parts(parts: DataFrame, *keys: str) -> DataFrame:
    """Parts of the coarser groups that `keys` form; also joins parts of several deliveries into one set."""
    return parts.groupBy(*keys, "id_range").agg(F.bitmap_or_agg("employees").alias("employees"))


def headcounts(parts: DataFrame, *keys: str) -> DataFrame:
    """num_employees for each group of `keys`: distinct paid employee ids."""
    return merged_parts(parts, *keys).groupBy(*keys).agg(F.sum(F.bitmap_count("employees")).alias("num_employees"))


LEVELS = {"month": ["location", "year", "month"], "year": ["location", "year"], "location": ["location"], "all": []}


def headcount_levels(parts: DataFrame) -> DataFrame:
    """level, location, year, month, num_employees: per location by month, by year and overall, and for all locations.

    Undated rows count only where no period is asked for.
    """
    out = None
    for level, keys in LEVELS.items():
        rows = headcounts(parts.where("year IS NOT NULL") if "year" in keys else parts, *keys)
        named = [F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in (("location", "string"), ("year", "int"), ("month", "int"))]
        rows = rows.where("num_employees IS NOT NULL").select(F.lit(level).alias("level"), *named, "num_employees")
        out = rows if out is None else out.unionAll(rows)
    return out


# The same counts from the silver rows themselves (DuckDB dialect).
_DATED = "year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"
HEADCOUNT_LEVELS_SQL = SILVER_CTES + (
    f"SELECT 'month' AS level, location, year, month, count(DISTINCT employee_id) AS num_employees FROM silver "
    f"WHERE location IS NOT NULL AND {_DATED} GROUP BY ALL "
    f"UNION ALL SELECT 'year', location, year, NULL, count(DISTINCT employee_id) FROM silver "
    f"WHERE location IS NOT NULL AND {_DATED} GROUP BY ALL "
    "UNION ALL SELECT 'location', location, NULL, NULL, count(DISTINCT employee_id) FROM silver "
    "WHERE location IS NOT NULL GROUP BY ALL "
    "UNION ALL SELECT 'all', NULL, NULL, NULL, count(DISTINCT employee_id) FROM silver "
    "WHERE location IS NOT NULL HAVING count(*) > 0"
)
