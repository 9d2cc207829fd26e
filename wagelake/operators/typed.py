"""Typing of delivered lines.

Each `*_lines` function keeps the delivered text (with missing tokens as
null) beside the typed values, because validation judges nulls on the text
and cast failures on the pair.  Blank lines, whose text fields are all null,
are dropped here, before any check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.functions.casts import amount_from_text, date_from_text, integer_from_text
from wagelake.functions.text import all_null, null_if_missing
from wagelake.sources.landing import TEXT_COLUMNS, extra_columns, quoted


# Columns of salary_lines, typed_salaries and the silver salary table besides extra ones.
SALARY_LINE_COLUMNS = ["employee_id_text", "year_text", "month_text", "gross_salary_text", "employee_id", "year", "month",
                       "gross_salary", "file_id", "extra_text", "cast_failed"]
_SILVER_COLUMNS = ["first_name", "last_name", "department", "position", "start_date", "tenure_in_months", "location", "manager"]


def carried_names(extra: list[str]) -> dict[str, str]:
    """The name under which each extra salary column is kept: its own, unless that is taken, upper and lower case alike.

    A name taken by another column of the lake's salary tables, or by an
    earlier extra column, gets the ending _delivered (then _delivered2, ...).
    """
    taken = {c.lower() for c in SALARY_LINE_COLUMNS + _SILVER_COLUMNS}
    names = {}
    for column in extra:
        name, number = column, 1
        while name.lower() in taken:
            name = f"{column}_delivered{'' if number == 1 else number}"
            number += 1
        taken.add(name.lower())
        names[column] = name
    return names


def carried(salaries: DataFrame) -> list[str]:
    """Extra columns of a salary_lines or typed_salaries table, by the names they are kept under."""
    return [c for c in salaries.columns if c not in SALARY_LINE_COLUMNS]


def with_missing_as_null(raw: DataFrame, table: str) -> DataFrame:
    """Missing tokens of every text column become null, as do columns not delivered; file_id passes through.

    Extra columns of salaries come together as the array extra_text.
    """
    extra = [null_if_missing(quoted(c).cast("string")) for c in extra_columns(raw)] if table == "salaries" else []
    return raw.select(*[(null_if_missing(c) if c in raw.columns else F.lit(None).cast("string")).alias(c)
                        for c in TEXT_COLUMNS[table]], "file_id", *([F.array(*extra).alias("extra_text")] if extra else []))


def is_blank(table: str):
    """True for a line whose text fields are all null (after token mapping)."""
    return all_null(TEXT_COLUMNS[table])


def non_blank(raw: DataFrame, table: str) -> DataFrame:
    """Token-mapped lines with blank lines dropped."""
    return with_missing_as_null(raw, table).filter(~is_blank(table))


def department_lines(raw: DataFrame) -> DataFrame:
    """department, location, manager, file_id."""
    return non_blank(raw, "departments")


def employee_lines(raw: DataFrame) -> DataFrame:
    """Employee lines with text and typed id and start date side by side."""
    lines = non_blank(raw, "employees")
    return lines.select(
        F.col("employee_id").alias("employee_id_text"),
        F.col("start_date").alias("start_date_text"),
        integer_from_text("employee_id").alias("employee_id"),
        "first_name", "last_name", "position",
        date_from_text("start_date").alias("start_date"),
        "department", "file_id",
    )


def salary_lines(raw: DataFrame) -> DataFrame:
    """Salary lines with text and typed id, year, month and amount side by side.

    Extra columns follow as whole numbers, with their text, in the same
    order, as the array extra_text.  A line that has text in extra columns
    only is blank.
    """
    names = carried_names(extra_columns(raw)).values()
    text = F.col("extra_text")
    extra = [*(integer_from_text(text[i]).alias(name) for i, name in enumerate(names)), text] if names else []
    lines = non_blank(raw, "salaries")
    return lines.select(
        F.col("employee_id").alias("employee_id_text"),
        F.col("year").alias("year_text"),
        F.col("month").alias("month_text"),
        F.col("gross_salary").alias("gross_salary_text"),
        integer_from_text("employee_id").alias("employee_id"),
        integer_from_text("year", "int").alias("year"),
        integer_from_text("month", "int").alias("month"),
        amount_from_text("gross_salary").alias("gross_salary"),
        "file_id", *extra,
    )


def failed(text: str, typed: str):
    """A cast failed where the text is present and the typed value is not."""
    return F.col(text).isNotNull() & F.col(typed).isNull()


def typed_departments(raw: DataFrame) -> DataFrame:
    return department_lines(raw)


def typed_employees(raw: DataFrame) -> DataFrame:
    return employee_lines(raw).select(
        "employee_id", "first_name", "last_name", "position", "start_date", "department", "file_id",
        failed("employee_id_text", "employee_id").alias("id_failed"),
        failed("start_date_text", "start_date").alias("date_failed"),
    )


def typed_salaries(raw: DataFrame) -> DataFrame:
    lines = salary_lines(raw)
    any_failed = (
        failed("employee_id_text", "employee_id") | failed("year_text", "year")
        | failed("month_text", "month") | failed("gross_salary_text", "gross_salary")
    )
    return lines.select("employee_id", "year", "month", "gross_salary", "file_id",
                        any_failed.alias("cast_failed"), *map(quoted, carried(lines)))


# --- the same typing as plain SQL (DuckDB dialect), over views named after the
# delivered tables; used to check the DataFrame plans above.

_TOKENS_SQL = "(" + ", ".join("'" + t + "'" for t in [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]) + ")"
_NUMBER_SQL = r"'\s*[+-]?(\d+\.?\d*|\.\d+)\s*'"


def token_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS_SQL} THEN NULL ELSE {c} END"


def _integer_sql(c: str, t: str) -> str:
    head = rf"regexp_extract({c}, '^\s*([+-]?)(\d*)', 1)"
    digits = rf"regexp_extract({c}, '^\s*([+-]?)(\d*)', 2)"
    return (f"CASE WHEN regexp_full_match({c}, {_NUMBER_SQL}) THEN TRY_CAST({head} || "
            f"CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS {t}) END")


def amount_sql(c: str) -> str:
    v = rf"TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, {_NUMBER_SQL}) AND isfinite({v}) THEN {v} END"


def _date_sql(c: str) -> str:
    return (f"CAST(COALESCE(TRY_STRPTIME({c}, '%Y-%m-%d'), TRY_STRPTIME({c}, '%m/%d/%Y'), "
            f"TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S')) AS DATE)")


def _mapped_sql(table: str) -> str:
    cols = TEXT_COLUMNS[table]
    mapped = ", ".join(f"{token_null_sql(c)} AS {c}" for c in cols)
    blank = " AND ".join(f"{token_null_sql(c)} IS NULL" for c in cols)
    return f"SELECT {mapped}, file_id FROM {table} WHERE NOT ({blank})"


DEPARTMENT_LINES_SQL = _mapped_sql("departments")

EMPLOYEE_LINES_SQL = (
    "SELECT employee_id AS employee_id_text, start_date AS start_date_text, "
    f"{_integer_sql('employee_id', 'BIGINT')} AS employee_id_typed, first_name, last_name, position, "
    f"{_date_sql('start_date')} AS start_date_typed, department, file_id "
    f"FROM ({_mapped_sql('employees')})"
)

SALARY_LINES_SQL = (
    "SELECT employee_id AS employee_id_text, year AS year_text, month AS month_text, "
    "gross_salary AS gross_salary_text, "
    f"{_integer_sql('employee_id', 'BIGINT')} AS employee_id_typed, {_integer_sql('year', 'INTEGER')} AS year_typed, "
    f"{_integer_sql('month', 'INTEGER')} AS month_typed, {amount_sql('gross_salary')} AS gross_salary_typed, file_id "
    f"FROM ({_mapped_sql('salaries')})"
)

TYPED_DEPARTMENTS_SQL = DEPARTMENT_LINES_SQL

TYPED_EMPLOYEES_SQL = (
    "SELECT employee_id_typed AS employee_id, first_name, last_name, position, start_date_typed AS start_date, "
    "department, file_id, (employee_id_text IS NOT NULL AND employee_id_typed IS NULL) AS id_failed, "
    "(start_date_text IS NOT NULL AND start_date_typed IS NULL) AS date_failed "
    f"FROM ({EMPLOYEE_LINES_SQL})"
)

TYPED_SALARIES_SQL = (
    "SELECT employee_id_typed AS employee_id, year_typed AS year, month_typed AS month, "
    "gross_salary_typed AS gross_salary, file_id, "
    "((employee_id_text IS NOT NULL AND employee_id_typed IS NULL) OR (year_text IS NOT NULL AND year_typed IS NULL) "
    "OR (month_text IS NOT NULL AND month_typed IS NULL) "
    "OR (gross_salary_text IS NOT NULL AND gross_salary_typed IS NULL)) AS cast_failed "
    f"FROM ({SALARY_LINES_SQL})"
)
