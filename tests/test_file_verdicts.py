"""Findings from stored counts of each file equal a validation of all files together."""

from tests.conftest import raw_tables
from wagelake.operators import quality, typed
from wagelake.plans import file_verdicts

# Files and lines made up for the test, faults included; the last value of a line is its file.
FILES = [(1, "departments"), (2, "employees"), (3, "salaries"), (4, "salaries"), (5, "employees"), (6, "salaries")]
DEPARTMENTS = [("HR", None, "Iva P.", 1), ("IT", None, "Ana K.", 1)]
EMPLOYEES = [("1", "A", "A", "Clerk", "2020-01-15", "HR", 2), ("x", "B", "B", None, "soon", "IT", 2), ("7", "C", "C", "Clerk", "2099-01-15", "HR", 5)]
SALARIES = [("1", "2024", "1", "100", 3), ("7", "2024", "13", "-5", 3), ("7", "2024", "2", "5", 4), ("8", "2024", "2", "5", 4), ("8", "2024", "2", "5", 4),
            ("1", "2024", "3", "5", 6), ("NA", "", "null", "", 6), ("9", "2024", "3", "5", 99)]


def findings(df):
    return sorted(map(tuple, df.select(*quality.FINDING_COLUMNS).collect()))


def test_equals_whole_validation_after_each_run(spark, tmp_path):
    raw, root = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES), str(tmp_path / "counts")
    for arrived, new in ((2, 2), (4, 2), (4, 0), (6, 2)):
        files = spark.createDataFrame(FILES[:arrived], "file_id long, target string")
        assert file_verdicts.take_in_files(spark, raw, files, root) == new
        known = {t: lines.join(files, "file_id", "left_semi") for t, lines in raw.items()}
        whole = quality.all_findings(typed.department_lines(known["departments"]), typed.employee_lines(known["employees"]), typed.salary_lines(known["salaries"]))
        assert findings(file_verdicts.current_findings(spark, root)) == findings(whole)
        if arrived == 4:
            passed = {r["file_id"]: r["passed"] for r in file_verdicts.file_verdicts(spark, root).collect()}
            assert passed == {1: False, 2: False, 3: False, 4: False}
    # The unknown id 7 of file 4 has come with file 5; 8 is still unknown.
    rows = {r["file_id"]: (r["rows"], r["errors"], r["passed"]) for r in file_verdicts.file_verdicts(spark, root).collect()}
    assert rows[4] == (3, 1, False) and rows[6] == (1, 0, True) and rows[3] == (2, 2, False) and len(rows) == 6


def test_lines_of_earlier_files_are_not_needed(spark, tmp_path):
    raw = raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES)
    first, every = (spark.createDataFrame(FILES[:n], "file_id long, target string") for n in (5, 6))
    file_verdicts.take_in_files(spark, raw, every, str(tmp_path / "at_once"))
    root = str(tmp_path / "later")
    file_verdicts.take_in_files(spark, raw, first, root)
    assert file_verdicts.take_in_files(spark, {t: lines.where("file_id = 6") for t, lines in raw.items()}, every, root) == 1
    assert findings(file_verdicts.current_findings(spark, root)) == findings(file_verdicts.current_findings(spark, str(tmp_path / "at_once")))
