"""Pay seen with the facts of its own month, and the payroll reports built on that view.

An employee's position and department change over the years.  The view
gives each employee month the version of the employee that was in force
then, so that old payrolls stay with the department that paid them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.functions.calendar import day_month_year, tenure_in_months
from wagelake.functions.numbers import beyond_sum, exact_sum, exact_total, mean_of_sums, total_of_sums
from wagelake.operators.deliveries import EFFECTIVE_MONTHLY_PAY_SQL, EMPLOYEE_CURRENT_SQL, EMPLOYEE_HISTORY_SQL
from wagelake.operators.enrich import tenure_to_sql
from wagelake.operators.joins import keyed_join
from wagelake.operators.typed import TYPED_DEPARTMENTS_SQL

CUBE = ["location", "department", "position", "year"]
BRIDGE = ["opening", "joined", "departed", "moved_in", "moved_out", "changed", "closing"]
_NO_END = 10_000 * 12 + 1


def month_number(year: Column | str, month: Column | str) -> Column:
    """Calendar months counted through, so that neighbouring months differ by one."""
    return (F.col(year) if isinstance(year, str) else year) * 12 + (F.col(month) if isinstance(month, str) else month)


def month_start(number: Column | str) -> Column:
    """First day of a month_number."""
    n = (F.col(number) if isinstance(number, str) else number) - 1
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def until(pay: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pay rows up to the month of as_of."""
    return pay.where(month_number("year", "month") <= as_of.year * 12 + as_of.month)


def point_in_time_pay(pay: DataFrame, history: DataFrame, departments: DataFrame) -> DataFrame:
    """Each employee month with the employee's version at its end and that version's department line.

    pay and history are the tables of effective_monthly_pay and
    employee_history.  Months before the first version take that one; ids
    without history keep nulls.  Of several lines for one department, the
    smallest by location and manager counts, nulls last.
    """
    began = month_number(F.year("valid_from"), F.month("valid_from"))
    versions = history.where((F.col("version") == 1) | F.col("valid_from").isNotNull()).select(
        F.col("employee_id").alias("_id"), "first_name", "last_name", "position", "department", F.col("start_date").alias("_start"),
        F.when(F.col("version") == 1, 0).otherwise(began).alias("_from"),
        F.coalesce(F.lead(began).over(Window.partitionBy("employee_id").orderBy("version")), F.lit(_NO_END)).alias("_until"))
    number = month_number("year", "month")
    in_force = (F.col("employee_id") == F.col("_id")) & (number >= F.col("_from")) & (number < F.col("_until"))
    # An employee has few versions and many months, so each task holds its versions and lets the months pass unsorted.
    rows = pay.select("employee_id", "year", "month", "amount").join(versions.hint("shuffle_hash"), in_force, "left")

    line = F.struct(F.col("location").isNull(), "location", F.col("manager").isNull(), "manager")
    places = departments.groupBy("department").agg(F.min(line).alias("line")).select("department", "line.location", "line.manager")
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    return keyed_join(rows, places, ["department"], "left", broadcast_right=True).select(
        "employee_id", "year", "month", "amount", "first_name", "last_name", "position", "department",
        day_month_year("_start").alias("start_date"), tenure_in_months("_start", month_end).alias("tenure_in_months"),
        "location", "manager")


def payroll_cube(rows: DataFrame) -> DataFrame:
    """Payroll and headcount for every combination of CUBE's columns, with all totals.

    level names the columns that a row is about; the others are totalled and
    null.  Pay is summed per employee first, which leaves one row a year to
    the sixteen groupings.
    """
    per_employee = rows.groupBy(*CUBE, "employee_id").agg(
        F.count("amount").alias("n"), exact_sum("amount").alias("exact"), beyond_sum("amount").alias("beyond"))
    level = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in CUBE])
    totals = per_employee.cube(*CUBE).agg(
        F.count_distinct("employee_id").alias("employees"), F.sum("n").alias("n"), F.sum("exact").alias("exact"),
        F.sum("beyond").alias("beyond"), *[F.grouping(c).alias(f"_{c}") for c in CUBE])
    return totals.select(level.alias("level"), *CUBE, "employees", total_of_sums(F.col("exact"), F.col("beyond")).alias("gross_total"),
                         mean_of_sums(F.col("exact"), F.col("beyond"), F.col("n")).alias("avg_amount"))


def payroll_month_bridge(rows: DataFrame) -> DataFrame:
    """What moved each department's payroll from one month to the next.

    Each employee month is compared with the employee's months before and
    after it, which one sort brings together.
    """
    paid = (rows.where(F.col("amount").isNotNull() & F.col("department").isNotNull())
            .select("employee_id", month_number("year", "month").alias("m"), "department", "amount")
            .groupBy("employee_id", "m").agg(F.max(F.struct("department", "amount")).alias("now")))
    months = Window.partitionBy("employee_id").orderBy("m")
    compared = paid.select("m", "now", F.when(F.lag("m").over(months) == F.col("m") - 1, F.lag("now").over(months)).alias("past"),
                           F.coalesce(F.lead("m").over(months) == F.col("m") + 1, F.lit(False)).alias("goes_on"))
    known = F.col("past").isNotNull()
    stays = F.col("now.department") == F.col("past.department")

    def entry(kind: str, side: str, when: Column, later: int = 0, sign: int = 1) -> Column:
        return F.when(when, F.struct((F.col("m") + later).alias("m"), F.col(f"{side}.department").alias("department"),
                                     F.lit(kind).alias("kind"), (F.col(f"{side}.amount") * sign).alias("amount")))

    entries = F.array(entry("closing", "now", F.lit(True)), entry("opening", "now", F.lit(True), later=1),
                      entry("joined", "now", ~known), entry("departed", "now", ~F.col("goes_on"), later=1),
                      entry("moved_in", "now", known & ~stays), entry("moved_out", "past", known & ~stays),
                      entry("changed", "now", stays), entry("changed", "past", stays, sign=-1))
    totals = (compared.select(F.explode(F.array_compact(entries)).alias("e")).groupBy("e.department", "e.m", "e.kind")
              .agg(exact_total("e.amount").alias("total")))
    sums = totals.groupBy("department", "m").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("total"))), F.lit(0.0)).alias(k) for k in BRIDGE],
        F.count_if(F.col("kind") == "closing").alias("_paid"))
    # One row for each department and month: the latest paid month is found on these few.
    latest = F.max(F.when(F.col("_paid") > 0, F.col("m"))).over(Window.partitionBy())
    return sums.withColumn("_latest", latest).where("m <= _latest").select("department", month_start("m").alias("date"), *BRIDGE)


def manager_span(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments, employees and payroll of each manager by month; a manager without employees has one row without a date."""
    held = departments.where("manager IS NOT NULL AND department IS NOT NULL").select("manager", F.col("department").alias("_held")).distinct()
    # An employee month is one row, so counts of departments add up.
    monthly = rows.where("department IS NOT NULL").groupBy("department", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("amount").alias("exact"), beyond_sum("amount").alias("beyond"))
    by_month = (held.join(monthly, F.col("_held") == F.col("department")).groupBy("manager", "year", "month")
                .agg(F.sum("n").alias("n"), F.sum("exact").alias("exact"), F.sum("beyond").alias("beyond")))
    managers = departments.where("manager IS NOT NULL").groupBy(F.col("manager").alias("_manager")).agg(
        F.count_distinct("department").alias("departments"))
    return managers.join(by_month, F.col("_manager") == F.col("manager"), "left").select(
        F.col("_manager").alias("manager"), F.make_date("year", "month", F.lit(1)).alias("date"), "departments",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("employees"),
        F.coalesce(total_of_sums(F.col("exact"), F.col("beyond")), F.lit(0.0)).alias("payroll"))


def hire_cohort_retention(pay: DataFrame, current: DataFrame) -> DataFrame:
    """Share of each month's hires still paid after every further month, up to the latest pay month.

    Employees are counted by hire month and last pay month first; what
    follows works on those counts.
    """
    number = month_number("year", "month")
    spans = pay.where("amount IS NOT NULL").groupBy("employee_id").agg(F.min(number).alias("first"), F.max(number).alias("last"))
    hired = current.where("start_date IS NOT NULL").select(F.col("employee_id").alias("_id"), month_number(F.year("start_date"), F.month("start_date")).alias("m"))
    counts = (spans.join(hired, F.col("employee_id") == F.col("_id"), "left").groupBy("m", "last")
              .agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first")))
    every = Window.partitionBy()
    counts = (counts.withColumn("_first", F.min("first").over(every)).withColumn("_latest", F.max("last").over(every))
              .where("m BETWEEN _first AND _latest"))
    after = counts.select("m", "n", F.explode(F.sequence(F.lit(0), F.col("_latest") - F.col("m"))).alias("k"),
                          (F.col("last") - F.col("m") >= F.col("k")).alias("stays"))
    return (after.groupBy("m", "k").agg(F.sum("n").alias("hired"), F.sum(F.when(F.col("stays"), F.col("n")).otherwise(0)).alias("remaining"))
            .select(month_start("m").alias("cohort"), F.col("k").cast("int").alias("months_since"), "hired", "remaining",
                    (F.col("remaining") / F.col("hired")).alias("share")))


def salary_cost_forecast(pay: DataFrame, current: DataFrame) -> DataFrame:
    """Next month's payroll of each department, on the straight line through its monthly totals."""
    homes = current.where("department IS NOT NULL").select(F.col("employee_id").alias("_id"), "department")
    totals = (pay.where("amount IS NOT NULL").join(homes, F.col("employee_id") == F.col("_id"))
              .groupBy("department", month_number("year", "month").alias("m")).agg(exact_total("amount").alias("total")))
    # Months are counted from the one to forecast, so the line's intercept is the forecast.
    timed = totals.withColumn("next", F.max("m").over(Window.partitionBy()) + 1).withColumn("x", (F.col("m") - F.col("next")).cast("double"))
    line = F.regr_intercept("total", "x")
    return timed.groupBy("department", "next").agg(
        F.count(F.lit(1)).alias("months"), F.when(F.count(F.lit(1)) > 1, line).otherwise(F.max("total")).alias("forecast")).select(
        "department", month_start("next").alias("date"), "months", "forecast")


# --- the same results as plain SQL (DuckDB dialect) over the delivered tables ----

_MONTH_SQL = "make_date(year, month, 1)"
_UNTIL_SQL = f"{_MONTH_SQL} <= DATE '{DEFAULT_AS_OF.isoformat()}'"

POINT_IN_TIME_PAY_SQL = (
    f"WITH pay AS ({EFFECTIVE_MONTHLY_PAY_SQL}), history AS ({EMPLOYEE_HISTORY_SQL}), "
    "places AS (SELECT department, location, manager, ROW_NUMBER() OVER (PARTITION BY department "
    f"ORDER BY location NULLS LAST, manager NULLS LAST) AS r FROM ({TYPED_DEPARTMENTS_SQL})), "
    f"dated AS (SELECT p.employee_id, p.year, p.month, p.amount, last_day({_MONTH_SQL}) AS month_end "
    "FROM pay p), "
    "chosen AS (SELECT d.*, h.first_name, h.last_name, h.position, h.department, h.start_date, ROW_NUMBER() OVER "
    "(PARTITION BY d.employee_id, d.year, d.month ORDER BY CASE WHEN h.valid_from < d.month_end + INTERVAL 1 DAY "
    "THEN -h.version ELSE h.version END) AS r FROM dated d LEFT JOIN history h ON d.employee_id = h.employee_id) "
    "SELECT c.employee_id, c.year, c.month, c.amount, c.first_name, c.last_name, c.position, c.department, "
    f"strftime(c.start_date, '%d-%m-%Y') AS start_date, {tenure_to_sql('c.start_date', 'c.month_end')} AS tenure_in_months, "
    "p.location, p.manager FROM chosen c LEFT JOIN places p ON c.department IS NOT DISTINCT FROM p.department AND p.r = 1 "
    "WHERE c.r = 1")

_SUM_SQL = "CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE)"

PAYROLL_CUBE_SQL = (
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in CUBE) + f") AS level, {', '.join(CUBE)}, "
    f"COUNT(DISTINCT employee_id) AS employees, {_SUM_SQL} AS gross_total, {_SUM_SQL} / COUNT(amount) AS avg_amount "
    f"FROM ({POINT_IN_TIME_PAY_SQL}) WHERE {_UNTIL_SQL} GROUP BY CUBE ({', '.join(CUBE)})")

MANAGER_SPAN_SQL = (
    f"WITH held AS (SELECT DISTINCT manager, department FROM ({TYPED_DEPARTMENTS_SQL}) WHERE manager IS NOT NULL), "
    f"paid AS (SELECT department AS home, {_MONTH_SQL} AS date, employee_id, amount FROM ({POINT_IN_TIME_PAY_SQL}) WHERE {_UNTIL_SQL}), "
    "months AS (SELECT manager, date, COUNT(DISTINCT employee_id) AS employees, "
    f"{_SUM_SQL} AS payroll FROM held JOIN paid ON department = home GROUP BY manager, date) "
    "SELECT h.manager, m.date, h.departments, COALESCE(m.employees, 0) AS employees, COALESCE(m.payroll, 0) AS payroll FROM "
    "(SELECT manager, COUNT(department) AS departments FROM held GROUP BY manager) h LEFT JOIN months m ON h.manager = m.manager")

SALARY_COST_FORECAST_SQL = (
    f"WITH totals AS (SELECT c.department, {_MONTH_SQL} AS date, {_SUM_SQL} AS total FROM ({EFFECTIVE_MONTHLY_PAY_SQL}) p "
    f"JOIN ({EMPLOYEE_CURRENT_SQL}) c ON p.employee_id = c.employee_id WHERE amount IS NOT NULL AND c.department IS NOT NULL "
    f"AND {_UNTIL_SQL} GROUP BY ALL), "
    "timed AS (SELECT *, CAST((SELECT MAX(date) FROM totals) + INTERVAL 1 MONTH AS DATE) AS next FROM totals) "
    "SELECT department, next AS date, COUNT(*) AS months, CASE WHEN COUNT(*) = 1 THEN MAX(total) "
    "ELSE regr_intercept(total, -date_diff('month', date, next)) END AS forecast FROM timed GROUP BY department, next")

HIRE_COHORT_RETENTION_SQL = (
    f"WITH spans AS (SELECT employee_id, MIN({_MONTH_SQL}) AS first, MAX({_MONTH_SQL}) AS last FROM ({EFFECTIVE_MONTHLY_PAY_SQL}) "
    f"WHERE amount IS NOT NULL AND {_UNTIL_SQL} GROUP BY employee_id), "
    "bounds AS (SELECT MIN(first) AS low, MAX(last) AS high FROM spans), "
    "hires AS (SELECT CAST(date_trunc('month', c.start_date) AS DATE) AS cohort, s.last FROM spans s "
    f"JOIN ({EMPLOYEE_CURRENT_SQL}) c ON s.employee_id = c.employee_id WHERE c.start_date IS NOT NULL), "
    "grid AS (SELECT cohort, last, UNNEST(range(0, date_diff('month', cohort, high) + 1)) AS k FROM hires, bounds "
    "WHERE cohort BETWEEN low AND high) "
    "SELECT cohort, CAST(k AS INTEGER) AS months_since, COUNT(*) AS hired, COUNT(*) FILTER (WHERE date_diff('month', cohort, last) >= k) "
    "AS remaining, COUNT(*) FILTER (WHERE date_diff('month', cohort, last) >= k) / COUNT(*) AS share FROM grid GROUP BY cohort, k")
