"""Column functions on hand-made odd values."""

from datetime import date

from pyspark.sql import functions as F

from wagelake.functions.calendar import period_date, tenure_in_months
from wagelake.functions.casts import amount_from_text, date_from_text, integer_from_text
from wagelake.functions.numbers import amount_text, plain_number_text, rounded_mean_text
from wagelake.functions.text import canonical_text, null_if_missing


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_integer_rule(spark):
    values = ["1001", "1001.0", "1001.9", " 1001", "1001 ", "x1", "-0.5", ".5", "+7", "1e3", "", None,
              "99999999999999999999", "-3."]
    got = [r[0] for r in one_column(spark, values).select(integer_from_text("v")).collect()]
    assert got == [1001, 1001, 1001, 1001, 1001, None, 0, 0, 7, None, None, None, None, -3]
    got = [r[0] for r in one_column(spark, ["12", "3000000000", "01"]).select(integer_from_text("v", "int")).collect()]
    assert got == [12, None, 1]


def test_amounts(spark):
    values = ["1612.5", "-250.50", "0", "abc", "inf", "NaN", "1 250,00", "--", " 12.25 ", "1e5"]
    got = [r[0] for r in one_column(spark, values).select(amount_from_text("v")).collect()]
    assert got == [1612.5, -250.5, 0.0, None, None, None, None, None, 12.25, None]


def test_dates(spark):
    values = ["2020-01-15", "7/1/2019", "2017-06-04 00:00:00", "2021-02-30", "31.04.2020", "junk", None]
    got = [r[0] for r in one_column(spark, values).select(date_from_text("v")).collect()]
    assert got == [date(2020, 1, 15), date(2019, 7, 1), date(2017, 6, 4), None, None, None, None]


def test_tenure_month_ends(spark):
    cases = [(date(2021, 1, 30), date(2021, 2, 28), 1), (date(2021, 1, 31), date(2021, 2, 28), 1),
             (date(2025, 8, 10), date(2025, 7, 31), 0), (date(2029, 1, 15), date(2025, 7, 31), -41),
             (date(2018, 11, 20), date(2025, 7, 31), 80), (date(2021, 2, 28), date(2021, 3, 27), 0),
             (date(2020, 2, 29), date(2021, 2, 28), 12), (date(2025, 7, 31), date(2025, 7, 31), 0)]
    for start, as_of, expected in cases:
        df = spark.createDataFrame([(start,)], "s date")
        assert df.select(tenure_in_months("s", as_of)).first()[0] == expected, (start, as_of)
    assert spark.createDataFrame([(None,)], "s date").select(tenure_in_months("s", date(2025, 1, 1))).first()[0] is None


def test_period_dates(spark):
    df = spark.createDataFrame([(2023, 1), (2023, 12), (2023, 0), (2023, 13), (None, 5), (0, 5), (10000, 1)],
                               "y int, m int")
    got = [r[0] for r in df.select(period_date("y", "m")).collect()]
    assert got == [date(2023, 1, 1), date(2023, 12, 1), None, None, None, None, None]


def test_amount_text(spark):
    df = one_column(spark, [1612.5, 1234567.005, 0.0, -2006.25, 12345678.9, 0.004], "double")
    got = [r[0] for r in df.select(amount_text("v")).collect()]
    assert got == ["1,612.50", "1,234,567.01", "0.00", "-2,006.25", "12,345,678.90", "0.00"]


def test_plain_and_rounded_text(spark):
    df = one_column(spark, [1612.5, 80.0, 12345678.25, 1e-05, 66.456, 80.0, None], "double")
    got = df.select(plain_number_text(F.col("v")), rounded_mean_text(F.col("v"))).collect()
    assert [r[0] for r in got] == ["1612.5", "80.0", "12345678.25", "0.00001", "66.456", "80.0", None]
    assert [r[1] for r in got] == ["1612.5", "80", "12345678.25", "0", "66.46", "80", None]


def test_tokens_and_canonical(spark):
    df = one_column(spark, ["NA", "n/a", "#N/A N/A", "x", " ", None, "Ñandú"])
    assert [r[0] for r in df.select(null_if_missing("v")).collect()] == [None, None, None, "x", " ", None, "Ñandú"]
    decomposed = "Field Operations\u0301 "
    df = one_column(spark, ["  Customer Care ", "customer care", decomposed, "Straße"])
    got = [r[0] for r in df.select(canonical_text(F.col("v"))).collect()]
    assert got[0] == got[1] == "customer care"
    assert got[2] == "field operation\u015b" and got[3] == "strasse"


def test_exact_mean_is_rounded_once(spark):
    import random
    from decimal import Decimal
    from fractions import Fraction

    from wagelake.functions.numbers import exact_mean

    rng = random.Random(7)
    rows = [(g, round(rng.uniform(100, 9000), 2)) for g in range(40) for _ in range(rng.randint(3, 60))]
    df = spark.createDataFrame(rows + [(99, None)], "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(Decimal(repr(x)))
    for g, xs in groups.items():
        assert got[g] == float(Fraction(sum(xs)) / len(xs)), g
    assert got[99] is None


def test_filters_on_typed_lines_are_compiled(spark, capsys):
    """Filters repeat the typing for each mention; the JVM runs methods over 8,000 bytes ten times slower, uncompiled."""
    import re

    from pyspark.sql import functions as F
    from tests.conftest import raw_tables
    from wagelake.functions.calendar import valid_period
    from wagelake.operators.typed import typed_salaries

    lines = typed_salaries(raw_tables(spark, salaries=[("1", "2024", "1", "10.5")])["salaries"])
    lines.where(F.col("employee_id").isNotNull() & valid_period("year", "month")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_whole_numbers_from_text_with_a_point(spark):
    from wagelake.functions.casts import integer_from_text

    cases = {"1.": 1, ".5": 0, "-.5": 0, "-1.9": -1, " 1001.0 ": 1001, ".": None, "1.2.3": None, "1.5e3": None, "2147483648.0": None, "007.9": 7}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", integer_from_text("t", "int").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_filter_for_pay_up_to_a_month_is_compiled(spark, capsys, tmp_path):
    import re

    from tests.conftest import raw_tables
    from pyspark.sql import functions as F
    from wagelake.functions.calendar import valid_period
    from wagelake.operators.payroll_views import until
    from wagelake.operators.typed import typed_salaries

    raw_tables(spark, salaries=[("1", "2024", "1", "10.5")])["salaries"].write.parquet(f"{tmp_path}/salaries")
    lines = typed_salaries(spark.read.parquet(f"{tmp_path}/salaries"))
    until(lines.where(F.col("employee_id").isNotNull() & valid_period("year", "month"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
