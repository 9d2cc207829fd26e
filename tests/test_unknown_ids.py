from wagelake.operators.quality import orphan_employee_ids


def test_lines_are_counted_before_ids_are_compared(spark):
    salaries = spark.createDataFrame([(1,)] * 5 + [(7,)] * 300 + [(None,)] * 2, "employee_id long")
    employees = spark.createDataFrame([(1,), (1,), (2,)], "employee_id long")
    unknown = orphan_employee_ids(salaries, employees)
    assert {tuple(r) for r in unknown.collect()} == {(7, 300), (None, 2)}
    assert orphan_employee_ids(salaries, employees.unionAll(salaries)).count() == 0
    plan = unknown._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftAnti") < plan.index("count(1)")  # the join is above the count
