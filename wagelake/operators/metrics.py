"""Gold metrics over the silver salary rows.

Null group keys are left out, null values are skipped, and every mean is an
exact decimal mean, so results do not depend on partitioning or row order.
Rankings break ties by the key in code-point order.  The ranked tables are
aggregates (one row per department, location or position), so ranking them
in one window is cheap.

Every metric takes the silver salary rows, or those of silver_pay, which
carry sums of lines; the former are summed here first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.functions.calendar import period_date
from wagelake.functions.numbers import mean_of_sums, total_of_sums
from wagelake.operators.enrich import SILVER_CTES, summed_pay

PAY_KEYS = ["employee_id", "department", "position", "tenure_in_months", "location"]


def pay_rows(silver: DataFrame, monthly: bool = False) -> DataFrame:
    """Silver rows summed per employee, by month if `monthly`; rows of sums stay as they are."""
    if "exact_pay" in silver.columns:
        return silver
    return summed_pay(silver, *PAY_KEYS, *(["year", "month"] if monthly else []))


def _mean_pay() -> Column:
    return mean_of_sums(F.sum("exact_pay"), F.sum("beyond_pay"), F.sum("amounts"))


def _mean_tenure() -> Column:
    known = F.when(F.col("tenure_in_months").isNotNull(), F.col("lines"))
    return F.sum(F.col("tenure_in_months") * F.col("lines")).cast("double") / F.sum(known)


def _total_pay() -> Column:
    return total_of_sums(F.sum("exact_pay"), F.sum("beyond_pay"))


def _mean_salary_by(silver: DataFrame, key: str) -> DataFrame:
    return (pay_rows(silver).filter(F.col(key).isNotNull())
            .groupBy(key).agg(_mean_pay().alias("avg_gross_salary")))


def avg_salary_by_department(silver: DataFrame) -> DataFrame:
    """department, avg_gross_salary: mean monthly gross pay over all salary rows."""
    return _mean_salary_by(silver, "department")


def avg_salary_by_position(silver: DataFrame) -> DataFrame:
    """position, avg_gross_salary."""
    return _mean_salary_by(silver, "position")


def headcount_by_location(silver: DataFrame) -> DataFrame:
    """location, num_employees: distinct paid employee ids per location."""
    return (pay_rows(silver).filter(F.col("location").isNotNull())
            .groupBy("location").agg(F.count_distinct("employee_id").alias("num_employees")))


def avg_tenure_by_department(silver: DataFrame) -> DataFrame:
    """department, tenure_in_months: mean tenure weighted by salary rows."""
    return (pay_rows(silver).filter(F.col("department").isNotNull())
            .groupBy("department").agg(_mean_tenure().alias("tenure_in_months")))


def monthly_salary_trend(silver: DataFrame) -> DataFrame:
    """date, avg_gross_salary per pay month; rows without a valid period are left out."""
    dated = pay_rows(silver, monthly=True).withColumn("date", period_date("year", "month")).filter(F.col("date").isNotNull())
    return dated.groupBy("date").agg(_mean_pay().alias("avg_gross_salary"))


def _ranked(df: DataFrame, order: list) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def departments_by_salary(silver: DataFrame) -> DataFrame:
    """rank, department, avg_gross_salary: highest mean first."""
    ranked = _ranked(avg_salary_by_department(silver), [F.desc_nulls_last("avg_gross_salary"), F.asc("department")])
    return ranked.select("rank", "department", "avg_gross_salary")


def locations_by_headcount(silver: DataFrame) -> DataFrame:
    """rank, location, num_employees: smallest headcount first."""
    ranked = _ranked(headcount_by_location(silver), [F.asc("num_employees"), F.asc("location")])
    return ranked.select("rank", "location", "num_employees")


def top_paid_positions(silver: DataFrame, k: int = 3) -> DataFrame:
    """rank, position, avg_gross_salary for the k best-paid positions."""
    order = [F.desc_nulls_last("avg_gross_salary"), F.asc("position")]
    top = avg_salary_by_position(silver).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "position", "avg_gross_salary")


def longest_tenure_department(silver: DataFrame) -> DataFrame:
    """The one department with the highest mean tenure (ties: first by name)."""
    return (avg_tenure_by_department(silver)
            .orderBy(F.desc_nulls_last("tenure_in_months"), F.asc("department")).limit(1))


def avg_salary_with_total(silver: DataFrame) -> DataFrame:
    """Mean salary per department plus a grand-total row (a mean of lines)."""
    rows = pay_rows(silver).filter(F.col("department").isNotNull())
    out = rows.rollup("department").agg(
        _mean_pay().alias("avg_gross_salary"),
        (F.grouping("department") == 1).alias("is_total"),
    )
    return out.select("department", "avg_gross_salary", "is_total")


def headcount_with_total(silver: DataFrame) -> DataFrame:
    """Distinct paid employees per location plus an overall distinct total row."""
    rows = pay_rows(silver).filter(F.col("location").isNotNull())
    out = rows.rollup("location").agg(
        F.count_distinct("employee_id").alias("num_employees"),
        (F.grouping("location") == 1).alias("is_total"),
    )
    return out.select("location", "num_employees", "is_total")


def top_tenure_with_total(silver: DataFrame) -> DataFrame:
    """The longest-tenure department and a total row over that department's rows only.

    The mean over the top department's rows is its own mean, so both rows
    come from the one aggregate.
    """
    top = longest_tenure_department(silver)
    rows = F.array(
        F.struct(F.col("department"), F.col("tenure_in_months"), F.lit(False).alias("is_total")),
        F.struct(F.lit(None).cast("string").alias("department"), F.col("tenure_in_months"),
                 F.lit(True).alias("is_total")))
    return top.select(F.explode(rows).alias("r")).select("r.department", "r.tenure_in_months", "r.is_total")


def salary_by_department_month(silver: DataFrame) -> DataFrame:
    """Payroll per department and pay month: lines, distinct employees, total, exact mean."""
    dated = (pay_rows(silver, monthly=True).filter(F.col("department").isNotNull())
             .withColumn("date", period_date("year", "month")).filter(F.col("date").isNotNull()))
    return dated.groupBy("department", "date").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("employee_id").alias("employees"),
        _total_pay().alias("gross_total"),
        _mean_pay().alias("avg_gross_salary"),
    )


def running_payroll_by_department(silver: DataFrame) -> DataFrame:
    """Cumulative monthly payroll per department and each month's share of the total.

    Ordinary amounts stay decimal until the end so the running sum is exact;
    the window holds one department's months, never its salary lines.
    """
    dated = (pay_rows(silver, monthly=True).filter(F.col("department").isNotNull())
             .withColumn("date", period_date("year", "month")).filter(F.col("date").isNotNull()))
    monthly = dated.groupBy("department", "date").agg(
        F.coalesce(F.sum("exact_pay"), F.lit(0).cast("decimal(38,6)")).alias("exact"), F.sum("beyond_pay").alias("beyond"))
    upto = Window.partitionBy("department").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("department")
    total = total_of_sums(F.col("exact"), F.col("beyond"))
    grand = total_of_sums(F.sum("exact").over(whole), F.sum("beyond").over(whole))
    return monthly.select(
        "department", "date",
        total.alias("gross_total"),
        total_of_sums(F.sum("exact").over(upto), F.sum("beyond").over(upto)).alias("running_total"),
        F.when(grand != 0, total / grand).alias("share"),
    )


def location_payroll_totals(silver: DataFrame) -> DataFrame:
    """Yearly payroll per location: total gross, distinct employees, lines."""
    rows = pay_rows(silver, monthly=True).filter(F.col("location").isNotNull() & period_date("year", "month").isNotNull())
    return rows.groupBy("location", "year").agg(
        _total_pay().alias("gross_total"),
        F.count_distinct("employee_id").alias("employees"),
        F.sum("lines").alias("lines"),
    )


def position_pay_rank(silver: DataFrame) -> DataFrame:
    """Positions ranked by mean salary within each department (dense rank)."""
    rows = pay_rows(silver).filter(F.col("department").isNotNull() & F.col("position").isNotNull())
    means = rows.groupBy("department", "position").agg(_mean_pay().alias("avg_gross_salary"))
    w = Window.partitionBy("department").orderBy(F.desc_nulls_last("avg_gross_salary"))
    return means.withColumn("pay_rank", F.dense_rank().over(w).cast("int"))


def dashboard_series(silver: DataFrame, by_employee: DataFrame) -> DataFrame:
    """The four dashboard series as (series, rank, label, value) rows.

    by_employee holds the same rows summed per employee; all but the monthly trend come from it.
    """
    by_dept = departments_by_salary(by_employee).select(
        F.lit("departments_by_salary").alias("series"), "rank",
        F.col("department").alias("label"), F.col("avg_gross_salary").alias("value"))
    by_loc = locations_by_headcount(by_employee).select(
        F.lit("locations_by_headcount").alias("series"), "rank",
        F.col("location").alias("label"), F.col("num_employees").cast("double").alias("value"))
    trend = _ranked(monthly_salary_trend(silver), [F.asc("date")]).select(
        F.lit("monthly_trend").alias("series"), "rank",
        F.date_format("date", "yyyy-MM-dd").alias("label"), F.col("avg_gross_salary").alias("value"))
    top = top_paid_positions(by_employee).select(
        F.lit("top_positions").alias("series"), "rank",
        F.col("position").alias("label"), F.col("avg_gross_salary").alias("value"))
    return by_dept.unionByName(by_loc).unionByName(trend).unionByName(top)


# --- the same metrics as plain SQL (DuckDB dialect) over the delivered tables ----

def _mean_sql(x: str) -> str:
    """Exact mean rounded once: the decimal sum in 1e-18 units over the count, read as a double."""
    units = f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) * 1000000 AS HUGEINT) * CAST(1000000000000 AS HUGEINT)"
    return f"CAST(CAST(({units}) // COUNT({x}) AS VARCHAR) || 'e-18' AS DOUBLE)"


_PERIOD_SQL = "CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END"

AVG_SALARY_BY_DEPARTMENT_SQL = SILVER_CTES + (
    f"SELECT department, {_mean_sql('gross_salary')} AS avg_gross_salary FROM silver "
    "WHERE department IS NOT NULL GROUP BY department")

AVG_SALARY_BY_POSITION_SQL = SILVER_CTES + (
    f"SELECT position, {_mean_sql('gross_salary')} AS avg_gross_salary FROM silver "
    "WHERE position IS NOT NULL GROUP BY position")

HEADCOUNT_BY_LOCATION_SQL = SILVER_CTES + (
    "SELECT location, CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS num_employees FROM silver "
    "WHERE location IS NOT NULL GROUP BY location")

AVG_TENURE_BY_DEPARTMENT_SQL = SILVER_CTES + (
    "SELECT department, AVG(tenure_in_months) AS tenure_in_months FROM silver "
    "WHERE department IS NOT NULL GROUP BY department")

MONTHLY_SALARY_TREND_SQL = SILVER_CTES + (
    f"SELECT date, {_mean_sql('gross_salary')} AS avg_gross_salary "
    f"FROM (SELECT *, {_PERIOD_SQL} AS date FROM silver) WHERE date IS NOT NULL GROUP BY date")

DEPARTMENTS_BY_SALARY_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY avg_gross_salary DESC NULLS LAST, department) AS INTEGER) AS rank, "
    f"department, avg_gross_salary FROM ({AVG_SALARY_BY_DEPARTMENT_SQL})")

LOCATIONS_BY_HEADCOUNT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY num_employees, location) AS INTEGER) AS rank, location, num_employees "
    f"FROM ({HEADCOUNT_BY_LOCATION_SQL})")

TOP_PAID_POSITIONS_SQL = (
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_gross_salary DESC NULLS LAST, position) AS INTEGER) "
    f"AS rank, position, avg_gross_salary FROM ({AVG_SALARY_BY_POSITION_SQL})) WHERE rank <= 3")

LONGEST_TENURE_DEPARTMENT_SQL = (
    f"SELECT department, tenure_in_months FROM ({AVG_TENURE_BY_DEPARTMENT_SQL}) "
    "ORDER BY tenure_in_months DESC NULLS LAST, department LIMIT 1")

AVG_SALARY_WITH_TOTAL_SQL = SILVER_CTES + (
    f"SELECT department, {_mean_sql('gross_salary')} AS avg_gross_salary, false AS is_total FROM silver "
    "WHERE department IS NOT NULL GROUP BY department "
    f"UNION ALL SELECT NULL, {_mean_sql('gross_salary')}, true FROM silver WHERE department IS NOT NULL "
    "HAVING COUNT(*) > 0")

HEADCOUNT_WITH_TOTAL_SQL = SILVER_CTES + (
    "SELECT location, CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS num_employees, false AS is_total FROM silver "
    "WHERE location IS NOT NULL GROUP BY location "
    "UNION ALL SELECT NULL, CAST(COUNT(DISTINCT employee_id) AS BIGINT), true FROM silver "
    "WHERE location IS NOT NULL HAVING COUNT(*) > 0")

TOP_TENURE_WITH_TOTAL_SQL = SILVER_CTES + (
    ", top AS (SELECT department, AVG(tenure_in_months) AS t FROM silver WHERE department IS NOT NULL "
    "GROUP BY department ORDER BY t DESC NULLS LAST, department LIMIT 1) "
    "SELECT department, t AS tenure_in_months, false AS is_total FROM top "
    "UNION ALL SELECT NULL, AVG(s.tenure_in_months), true FROM silver s JOIN top ON s.department = top.department "
    "HAVING COUNT(*) > 0")

SALARY_BY_DEPARTMENT_MONTH_SQL = SILVER_CTES + (
    "SELECT department, date, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT employee_id) AS BIGINT) "
    "AS employees, CAST(SUM(CAST(gross_salary AS DECIMAL(38,6))) AS DOUBLE) AS gross_total, "
    f"{_mean_sql('gross_salary')} AS avg_gross_salary "
    f"FROM (SELECT *, {_PERIOD_SQL} AS date FROM silver) WHERE department IS NOT NULL AND date IS NOT NULL "
    "GROUP BY department, date")

RUNNING_PAYROLL_BY_DEPARTMENT_SQL = SILVER_CTES + (
    ", monthly AS (SELECT department, date, COALESCE(SUM(CAST(gross_salary AS DECIMAL(38,6))), 0) AS total "
    f"FROM (SELECT *, {_PERIOD_SQL} AS date FROM silver) WHERE department IS NOT NULL AND date IS NOT NULL "
    "GROUP BY department, date) "
    "SELECT department, date, CAST(total AS DOUBLE) AS gross_total, "
    "CAST(SUM(total) OVER (PARTITION BY department ORDER BY date ROWS UNBOUNDED PRECEDING) AS DOUBLE) "
    "AS running_total, CASE WHEN SUM(total) OVER (PARTITION BY department) <> 0 THEN CAST(total AS DOUBLE) / "
    "CAST(SUM(total) OVER (PARTITION BY department) AS DOUBLE) END AS share FROM monthly")

LOCATION_PAYROLL_TOTALS_SQL = SILVER_CTES + (
    "SELECT location, year, CAST(SUM(CAST(gross_salary AS DECIMAL(38,6))) AS DOUBLE) AS gross_total, "
    "CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS employees, CAST(COUNT(*) AS BIGINT) AS lines "
    f"FROM silver WHERE location IS NOT NULL AND ({_PERIOD_SQL}) IS NOT NULL GROUP BY location, year")

POSITION_PAY_RANK_SQL = SILVER_CTES + (
    f", means AS (SELECT department, position, {_mean_sql('gross_salary')} AS avg_gross_salary FROM silver "
    "WHERE department IS NOT NULL AND position IS NOT NULL GROUP BY department, position) "
    "SELECT department, position, avg_gross_salary, CAST(dense_rank() OVER (PARTITION BY department "
    "ORDER BY avg_gross_salary DESC NULLS LAST) AS INTEGER) AS pay_rank FROM means")

DASHBOARD_DATASETS_SQL = (
    "SELECT 'departments_by_salary' AS series, rank, department AS label, avg_gross_salary AS value "
    f"FROM ({DEPARTMENTS_BY_SALARY_SQL}) UNION ALL "
    "SELECT 'locations_by_headcount', rank, location, CAST(num_employees AS DOUBLE) "
    f"FROM ({LOCATIONS_BY_HEADCOUNT_SQL}) UNION ALL "
    "SELECT 'monthly_trend', CAST(row_number() OVER (ORDER BY date) AS INTEGER), strftime(date, '%Y-%m-%d'), "
    f"avg_gross_salary FROM ({MONTHLY_SALARY_TREND_SQL}) UNION ALL "
    f"SELECT 'top_positions', rank, position, avg_gross_salary FROM ({TOP_PAID_POSITIONS_SQL})")
