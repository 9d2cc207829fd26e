"""Silver layer: employee lines with tenure, and salary lines enriched with
their employee and department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake import DEFAULT_AS_OF
from wagelake.functions.calendar import day_month_year, tenure_in_months
from wagelake.functions.numbers import beyond_sum, exact_sum
from wagelake.operators.joins import keyed_join
from wagelake.operators.typed import TYPED_DEPARTMENTS_SQL, TYPED_EMPLOYEES_SQL, TYPED_SALARIES_SQL, carried
from wagelake.sources.landing import quoted

SILVER_SALARY_COLUMNS = [
    "employee_id", "year", "month", "gross_salary", "file_id", "first_name", "last_name",
    "department", "position", "start_date", "tenure_in_months", "location", "manager",
]


def silver_employees(employees: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Typed employee lines, start date as dd-MM-yyyy text, tenure in whole months.

    Tenure is computed from the date before it becomes text.
    """
    return employees.select(
        "employee_id", "first_name", "last_name", "position",
        day_month_year("start_date").alias("start_date"),
        "department", "file_id",
        tenure_in_months("start_date", as_of).alias("tenure_in_months"),
    )


def silver_salaries(salaries: DataFrame, employees: DataFrame, departments: DataFrame,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Each salary line joined to every employee line with its id, then to every
    department line with its name; a null key matches a null key, and a line
    without a match is kept once with nulls.  Nothing is deduplicated.

    salaries, employees and departments are the typed tables.  Extra columns
    of salaries follow file_id.
    """
    people = silver_employees(employees, as_of).select(
        "employee_id", "first_name", "last_name", "department", "position", "start_date", "tenure_in_months"
    )
    extra = carried(salaries)  # one column until the joins are done, so that no name can clash in them
    pay = salaries.select("employee_id", "year", "month", "gross_salary", "file_id",
                          *([F.struct(*map(quoted, extra)).alias("extra")] if extra else []))
    with_people = keyed_join(pay, people, ["employee_id"], "left")
    places = departments.select("department", "location", "manager")
    # The department file is small; it is broadcast once its measured size
    # confirms that, which also keeps a department holding a third of all
    # people from landing in one task.  A large file falls back to the
    # salted shuffle join.
    enriched = keyed_join(with_people, places, ["department"], "left", broadcast_right=True)
    return enriched.select(*SILVER_SALARY_COLUMNS[:5], *(["extra.*"] if extra else []), *SILVER_SALARY_COLUMNS[5:])


def summed_pay(rows: DataFrame, *keys: str) -> DataFrame:
    """Salary lines summed per key: lines, amounts (non-null ones), exact_pay and beyond_pay.

    Sums of these columns give the same totals and means as the lines themselves.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.count("gross_salary").alias("amounts"),
        exact_sum("gross_salary").alias("exact_pay"), beyond_sum("gross_salary").alias("beyond_pay"))


def summed_further(pay: DataFrame, *keys: str) -> DataFrame:
    """Rows of summed_pay added up to the coarser groups that `keys` form."""
    return pay.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("lines", "amounts", "exact_pay", "beyond_pay")])


def silver_pay(salaries: DataFrame, employees: DataFrame, departments: DataFrame,
               as_of: date = DEFAULT_AS_OF, monthly: bool = True) -> DataFrame:
    """The rows of silver_salaries with each employee's lines summed, by month if `monthly`.

    Summing comes before the joins, so an id that holds a large share of the
    lines brings one row a month to them, and adaptive execution can plan
    them by their real size.
    """
    pay = summed_pay(salaries, "employee_id", *(["year", "month"] if monthly else []))
    people = silver_employees(employees, as_of).select(
        F.col("employee_id").alias("_id"), "department", "position", "tenure_in_months")
    with_people = pay.join(people, F.col("employee_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return keyed_join(with_people, departments.select("department", "location"), ["department"], "left",
                      broadcast_right=True)


def tenure_sql(start: str, as_of: date) -> str:
    return tenure_to_sql(start, f"DATE '{as_of.isoformat()}'")


def tenure_to_sql(start: str, end: str) -> str:
    m = f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"
    a = f"CAST({start} + to_months(CAST({m} AS INTEGER)) AS DATE)"
    return (f"CAST(CASE WHEN {start} IS NULL THEN NULL WHEN {start} <= {end} AND {end} < {a} THEN {m} - 1 "
            f"WHEN {a} < {end} AND {end} < {start} THEN {m} + 1 ELSE {m} END AS INTEGER)")


# The silver tables as plain SQL (DuckDB dialect) over the typed_* views.
SILVER_EMPLOYEES_SQL = (
    "SELECT employee_id, first_name, last_name, position, strftime(start_date, '%d-%m-%Y') AS start_date, "
    f"department, file_id, {tenure_sql('start_date', DEFAULT_AS_OF)} AS tenure_in_months FROM typed_employees"
)

SILVER_SALARIES_SQL = (
    "SELECT s.employee_id, s.year, s.month, s.gross_salary, s.file_id, e.first_name, e.last_name, e.department, "
    "e.position, e.start_date, e.tenure_in_months, d.location, d.manager "
    "FROM typed_salaries s "
    "LEFT JOIN silver_employees e ON s.employee_id IS NOT DISTINCT FROM e.employee_id "
    "LEFT JOIN typed_departments d ON e.department IS NOT DISTINCT FROM d.department"
)

# Common table expressions giving typed_* views, silver_employees and silver
# (the enriched salary rows) from the delivered tables; other SQL checks
# build on them.
TYPED_CTES = (
    f"WITH typed_departments AS ({TYPED_DEPARTMENTS_SQL}), typed_employees AS ({TYPED_EMPLOYEES_SQL}), "
    f"typed_salaries AS ({TYPED_SALARIES_SQL}) "
)
SILVER_CTES = TYPED_CTES + f", silver_employees AS ({SILVER_EMPLOYEES_SQL}), silver AS ({SILVER_SALARIES_SQL}) "
