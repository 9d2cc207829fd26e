"""Streams over small deliveries with made-up people and amounts."""

import glob
import re
from datetime import date, datetime
from decimal import Decimal

from wagelake.streaming import salary_stream as ss


def test_many_small_files_share_a_batch_and_resumed_runs_add_up(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    employees = spark.createDataFrame([(1, "Sales"), (1, "Sales"), (2, "Sales"), (2, None), (3, "Lab"), (None, "Lab")], "employee_id long, department string")
    departments = spark.createDataFrame([("Sales",), ("Sales",), (None,)], "department string")

    def deliver(first, last):
        rows = [(str(i % 4 + 1), "2024", str(i % 2 + 1), "10.5", i) for i in range(first, last)] + [(None, "2024", "1", "1", last)]
        spark.createDataFrame(rows, ss.SALARY_TEXT_SCHEMA).repartition(4).write.mode("append").partitionBy("file_id").parquet(landing)

    for first, last in ((0, 20), (20, 40)):
        deliver(first, last)
        for _ in range(2):  # nothing new for the second run
            ss.track_department_pay(spark, landing, employees, departments, out)
    assert len(glob.glob(f"{out}/department_pay_additions/batch_id=*")) == 2
    got = {(r.department, r.date.month): tuple(r)[2:] for r in ss.department_pay_table(spark, out).collect()}
    # Ten lines each month for every id; ids 1 and 2 meet two lines of Sales, id 1 also two of its own.
    assert got == {("Sales", 1): (40, 1, 420.0, 10.5), ("Sales", 2): (20, 1, 210.0, 10.5), ("Lab", 1): (12, 1, 107.0, 107 / 12)}


def test_department_pay_holds_one_row_for_each_employee_year(spark, tmp_path):
    new_year, january, march = date(2023, 1, 1), date(2024, 1, 1), date(2024, 3, 1)
    batches = [[("Sales", january, 1, 2, (10, None), 2), ("Sales", january, 1, 2, (10, None), 2), ("Sales", march, 1, 1, (None, None), 0)],
               [("Sales", january, 1, 1, (4, None), 1), ("Sales", january, 2, 1, (6, 2e18), 2), ("Sales", new_year, 1, 1, (7, None), 1),
                ("Sales", january, None, 1, (None, None), 0), ("Lab", january, None, 3, (9, None), 3)]]
    schema = f"department string, date date, employee_id long, lines long, total {ss.SUM_PARTS_TYPE}, n long"
    for i, rows in enumerate(batches):
        exact = [(*r[:4], (None if r[4][0] is None else Decimal(r[4][0]), r[4][1]), r[5]) for r in rows]
        spark.createDataFrame(exact, schema).write.parquet(f"{tmp_path}/department_pay_additions/batch_id={i}")
    table = ss.department_pay_table(spark, str(tmp_path))
    # Employees are counted by month, those without an id not at all; their pay and lines count.
    assert {tuple(r) for r in table.collect()} == {
        ("Sales", new_year, 1, 1, 7.0, 7.0), ("Sales", january, 7, 2, 2e18, 2e18 / 7), ("Sales", march, 1, 1, None, None),
        ("Lab", january, 3, 0, 9.0, 3.0)}
    by_employee = re.findall(r"Aggregate \[([^\]]*employee_id[^\]]*)\]", table._jdf.queryExecution().optimizedPlan().toString())
    assert by_employee and not any(re.search(r"\bdate#", keys) for keys in by_employee)


def test_monthly_trend_is_a_sum_of_additions(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    employees = spark.createDataFrame([(1, "Sales"), (1, "Lab"), (None, None)], "employee_id long, department string")
    departments = spark.createDataFrame([("Sales",), ("Sales",), (None,), (None,)], "department string")
    for wave in (0, 10):
        rows = [("1", "2024", "1", "10", wave), ("9", "2024", "1", "70", wave), (None, "2024", "2", "5", wave + 1),
                ("9", "2024", "2", str(wave), wave + 1), ("9", "2024", "13", "1", wave), ("9", "2024", "3", None, wave)]
        spark.createDataFrame(rows, ss.SALARY_TEXT_SCHEMA).write.mode("append").partitionBy("file_id").parquet(landing)
        for _ in range(2):  # nothing new for the second run
            ss.track_monthly_trend(spark, landing, employees, departments, out, files_per_batch=1)
    # Id 1 meets Sales twice and Lab once; no id and unknown ids have no department, which two department lines lack as well.
    got = {r.date: r.avg_gross_salary for r in ss.monthly_trend_table(spark, out).collect()}
    assert got == {date(2024, 1, 1): (3 * 10 + 2 * 70) / 5, date(2024, 2, 1): (4 * 5 + 2 * 0 + 2 * 10) / 8, date(2024, 3, 1): None}
    assert not glob.glob(f"{out}/_checkpoint*/state")


def test_unknown_ids_add_up_over_batches_and_files(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    employees = spark.createDataFrame([(1,), (1,)], "employee_id long")
    files = spark.createDataFrame([(1, datetime(2024, 2, 1)), (2, datetime(2024, 1, 1))], "file_id long, received_at timestamp")
    for file_id in (1, 2, 2, 3):  # file 2 lands in two parts, file 3 is not listed
        rows = [("7", "2024", "1", "10", file_id)] * 3 + [(None, "2024", "1", "5", file_id), ("1", "2024", "1", "5", file_id)]
        spark.createDataFrame(rows, ss.SALARY_TEXT_SCHEMA).write.mode("append").partitionBy("file_id").parquet(landing)
        ss.watch_orphans(spark, landing, employees, files, out)
    got = {r.employee_id: tuple(r)[1:] for r in ss.orphan_monitor_table(spark, out).collect()}
    assert got == {7: (12, 3, datetime(2024, 1, 1)), None: (4, 3, datetime(2024, 1, 1))}
    assert not glob.glob(f"{out}/_checkpoint*/state")


def test_only_small_tables_are_broadcast_to_batches(spark):
    lines = spark.range(4).selectExpr("id AS employee_id")

    def joined():
        known = ss._static(spark.range(1, 4).selectExpr("id AS employee_id").distinct())
        found = lines.join(known, "employee_id", "left_semi")
        return found._jdf.queryExecution().sparkPlan().toString(), sorted(r.employee_id for r in found.collect())

    plan, small = joined()
    assert "BroadcastHashJoin" in plan
    spark.conf.set("spark.wagelake.join.broadcastMaxRows", "2")
    try:
        plan, large = joined()
    finally:
        spark.conf.unset("spark.wagelake.join.broadcastMaxRows")
    assert "Broadcast" not in plan and small == large == [1, 2, 3]
