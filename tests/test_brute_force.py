"""Queries without a SQL statement, checked against plain-Python versions on the same rows."""

import math
import os
from collections import defaultdict

import pytest

from wagelake.operators import joins, typed
from wagelake.plans import queries as q


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, small):
    lake = q.Lake(spark, small)
    return {"salaries": lake.typed_salaries().collect(), "employees": lake.typed_employees().collect(),
            "files": {r["file_id"]: r for r in lake.ingest_files().collect()}}


def valid(r):
    return r["employee_id"] is not None and r["month"] is not None and 1 <= r["month"] <= 12 and \
        r["year"] is not None and 1 <= r["year"] <= 9999


def test_effective_monthly_pay(spark, small, tables):
    per = defaultdict(lambda: defaultdict(float))
    has_amount = defaultdict(lambda: defaultdict(bool))
    for r in tables["salaries"]:
        if valid(r) and r["file_id"] in tables["files"]:
            key = (r["employee_id"], r["year"], r["month"])
            per[key][r["file_id"]] += r["gross_salary"] or 0.0
            has_amount[key][r["file_id"]] |= r["gross_salary"] is not None
    expected = {}
    for key, files in per.items():
        last = max(files, key=lambda f: (tables["files"][f]["received_at"], f))
        expected[key] = (round(files[last], 6) if has_amount[key][last] else None, last, len(files))
    got = {(r["employee_id"], r["year"], r["month"]): (None if r["amount"] is None else round(r["amount"], 6),
                                                       r["source_file_id"], r["files"])
           for r in q.effective_monthly_pay(spark, small).collect()}
    assert got == expected


def test_employee_current_and_history(spark, small, tables):
    by_id = defaultdict(list)
    for r in tables["employees"]:
        if r["employee_id"] is not None:
            by_id[r["employee_id"]].append(r)

    def order(f):
        return (tables["files"][f]["received_at"], f)

    def pick(rows):
        key = ("department", "position", "first_name", "last_name", "start_date")
        return min(rows, key=lambda r: tuple((r[k] is not None, r[k] or "") for k in key))

    current = {r["employee_id"]: r for r in q.employee_current(spark, small).collect()}
    history = defaultdict(list)
    for r in q.employee_history(spark, small).collect():
        history[r["employee_id"]].append(r)
    assert set(current) == set(by_id)
    for eid, rows in by_id.items():
        files = sorted({r["file_id"] for r in rows}, key=order)
        chosen = pick([r for r in rows if r["file_id"] == files[-1]])
        assert current[eid]["file_id"] == files[-1]
        assert current[eid]["position"] == chosen["position"] and current[eid]["department"] == chosen["department"]
        versions, last = 0, None
        for f in files:
            line = pick([r for r in rows if r["file_id"] == f])
            tup = (line["first_name"], line["last_name"], line["position"], line["start_date"], line["department"])
            if tup != last:
                versions += 1
            last = tup
        assert len(history[eid]) == versions
        assert sum(1 for h in history[eid] if h["is_current"]) == 1


def test_pay_bands_match_plain_kmeans(spark, small):
    means = sorted((r["avg_gross_salary"], r["position"]) for r in q.avg_salary_by_position(spark, small).collect()
                   if r["avg_gross_salary"] is not None)
    points, k, n = [m for m, _ in means], 4, len(means)
    centres = sorted({points[math.floor((i + 0.5) * n / k)] for i in range(k)})
    for _ in range(200):
        assign = [min(centres, key=lambda c: (abs(p - c), c)) for p in points]
        groups = defaultdict(list)
        for p, c in zip(points, assign):
            groups[c].append(p)
        new = sorted(sum(v) / len(v) for v in groups.values())
        if all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(new, centres)) and len(new) == len(centres):
            break
        centres = new
    assign = [min(centres, key=lambda c: (abs(p - c), c)) for p in points]
    expected = {pos: centres.index(c) + 1 for (_, pos), c in zip(means, assign)}
    got = {r["position"]: r["band"] for r in q.pay_band_clusters(spark, small).collect()}
    assert got == expected


def test_salary_model_beats_position_mean(spark, small):
    from wagelake.operators import estimate

    out = q.salary_estimate_model(spark, small)
    rows = out.collect()
    assert rows and all(r["prediction"] > 0 and math.isfinite(r["prediction"]) for r in rows)

    def median_error(rs):
        errors = sorted(abs(r["prediction"] - r["gross_salary"]) / r["gross_salary"] for r in rs)
        return errors[len(errors) // 2]

    model, train, held = estimate.fit_salary_model(q.Lake(spark, small).silver())
    baseline = estimate.position_mean_baseline(train, held).collect()
    assert median_error(rows) <= 0.25
    assert median_error(rows) < median_error(baseline)


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: one id carries most lines, nulls on both sides, one id unknown.
    left = spark.createDataFrame([(7, i) for i in range(300)] + [(None, 1), (None, 2), (8, 3), (9, 4)],
                                 "employee_id bigint, n int")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (None, "z"), (8, "c")], "employee_id bigint, tag string")
    spark.conf.set(joins.HOT_KEY_ROWS_CONF, "10")
    try:
        for how in ("left", "inner", "left_anti", "left_semi"):
            salted = sorted(map(tuple, joins.keyed_join(left, right, ["employee_id"], how).collect()),
                            key=str)
            cond = left["employee_id"].eqNullSafe(right["employee_id"])
            plain = left.join(right, cond, how)
            plain = plain.drop(right["employee_id"]) if how in ("left", "inner") else plain
            assert salted == sorted(map(tuple, plain.collect()), key=str), how
    finally:
        spark.conf.unset(joins.HOT_KEY_ROWS_CONF)


def test_typed_salaries_flag(spark):
    raw = spark.createDataFrame([("1", "2023", "1", "10"), ("1", "2023", "x", "10"), (None, None, None, None)],
                                "employee_id string, year string, month string, gross_salary string")
    raw = raw.withColumn("file_id", raw["year"].isNull().cast("bigint"))
    rows = typed.typed_salaries(raw).collect()
    assert [r["cast_failed"] for r in rows] == [False, True]


def test_merging_batches_equals_one_pass(spark, small):
    from pyspark.sql import functions as F

    from wagelake.operators import deliveries

    lake = q.Lake(spark, small)
    files = lake.ingest_files()
    cut = files.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = files.filter(F.col("received_at") <= cut), files.filter(F.col("received_at") > cut)

    lines = lake.typed_employees()
    whole = deliveries.employee_current(deliveries.employee_current_state(deliveries.employee_file_lines(lines, files)))
    merged_state = deliveries.merge_employee_current(
        deliveries.employee_current_state(deliveries.employee_file_lines(lines, early)),
        deliveries.employee_current_state(deliveries.employee_file_lines(lines, late)))
    assert sorted(map(tuple, deliveries.employee_current(merged_state).collect()), key=str) == \
        sorted(map(tuple, whole.collect()), key=str)

    pay = lake.typed_salaries()
    whole_pay = deliveries.effective_monthly_pay(deliveries.pay_state(deliveries.monthly_amounts_by_file(pay, files)))
    # Later files first: the merge does not depend on processing order.
    merged_pay = deliveries.merge_monthly_pay(
        deliveries.pay_state(deliveries.monthly_amounts_by_file(pay, late)),
        deliveries.pay_state(deliveries.monthly_amounts_by_file(pay, early)))
    assert sorted(map(tuple, deliveries.effective_monthly_pay(merged_pay).collect()), key=str) == \
        sorted(map(tuple, whole_pay.collect()), key=str)


def test_anomaly_scores_flag_a_planted_error(spark):
    from wagelake.operators import anomalies

    # Made-up pay lines: twelve ordinary months per person, one month paid tenfold by mistake.
    pay = [(str(e), "2023", str(m), str(1000 + e + (m % 3))) for e in range(1, 9) for m in range(1, 13)]
    pay = [(e, y, m, "10050" if (e, m) == ("3", "6") else a) for e, y, m, a in pay]
    salaries = typed.typed_salaries(spark.createDataFrame(
        [p + (1,) for p in pay], "employee_id string, year string, month string, gross_salary string, file_id bigint"))
    employees = typed.typed_employees(spark.createDataFrame(
        [(str(e), "A", "B", "Clerk", "2020-01-01", "Ops", 1) for e in range(1, 9)],
        "employee_id string, first_name string, last_name string, position string, start_date string, "
        "department string, file_id bigint"))
    flagged = [(r["employee_id"], r["period"].month) for r in
               anomalies.pay_anomaly_scores(salaries, employees).filter("flagged").collect()]
    assert flagged == [(3, 6)]


def test_upserts_resume_and_match_one_pass(spark, small, tmp_path):
    from wagelake.plans import upserts

    lake = q.Lake(spark, small)
    expected_pay = sorted(map(tuple, q.deliveries.effective_monthly_pay(q._pay_state(lake)).collect()), key=str)
    root = str(tmp_path / "pay")
    # Seven files per committed version; then a re-run, which must change nothing.
    got = upserts.update_monthly_pay(spark, lake.typed_salaries(), lake.ingest_files(), root, files_per_run=7)
    versions = upserts.committed_versions(spark, root)
    assert len(versions) > 5
    assert sorted(map(tuple, got.collect()), key=str) == expected_pay
    again = upserts.update_monthly_pay(spark, lake.typed_salaries(), lake.ingest_files(), root)
    assert upserts.committed_versions(spark, root) == versions
    assert sorted(map(tuple, again.collect()), key=str) == expected_pay

    expected_people = sorted(map(tuple, q.deliveries.employee_current(q.deliveries.employee_current_state(
        q._employee_file_lines(lake))).collect()), key=str)
    people_root = str(tmp_path / "people")
    got = upserts.update_employee_current(spark, lake.typed_employees(), lake.ingest_files(), people_root,
                                          files_per_run=5)
    assert sorted(map(tuple, got.collect()), key=str) == expected_people
