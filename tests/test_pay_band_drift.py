"""Pay that leaves its position's band from one calendar year to the next."""

from wagelake.operators.bands import pay_band_drift
from wagelake.plans import queries as q


def test_only_moves_between_neighbouring_years_count(spark):
    bands = spark.createDataFrame([("Clerk", 100.0, 1, 100.0), ("Lead", 300.0, 2, 300.0)],
                                  "position string, avg_gross_salary double, band int, centre double")
    current = spark.createDataFrame([(1, "Clerk"), (2, "Clerk"), (3, "Lead"), (4, None), (5, "Clerk")], "employee_id bigint, position string")
    pay = spark.createDataFrame([
        (1, 2023, 1, 90.0), (1, 2024, 1, 250.0), (1, 2024, 2, 350.0), (1, 2025, 1, 310.0),
        (2, 2022, 1, 90.0), (2, 2024, 1, 300.0),   # a year between them
        (3, 2023, 1, 290.0), (3, 2024, 1, 200.0),  # halfway counts as the lower band
        (4, 2023, 1, 90.0), (4, 2024, 1, 300.0),
        (5, 2023, 1, 90.0), (5, 2024, 1, None),
    ], "employee_id bigint, year int, month int, amount double")
    assert sorted(map(tuple, pay_band_drift(pay, current, bands).collect())) == [
        (1, 2024, "Clerk", 1, 90.0, 300.0, 2), (3, 2024, "Lead", 2, 290.0, 200.0, 1)]


def test_runs_on_delivered_tables(spark, data_dir):
    rows = q.pay_band_drift(spark, f"{data_dir}/sf0.001").collect()
    assert all(r["pay_band"] != r["position_band"] for r in rows)
