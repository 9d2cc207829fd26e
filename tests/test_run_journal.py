"""A lake run that stopped goes on where it was."""

from tests.conftest import raw_tables
from tests.fixtures import DEPARTMENTS, EMPLOYEES, SALARIES, SUMMARY_REPORT
from wagelake.plans import jobs
from wagelake.sources import landing, sinks


def test_stopped_run_goes_on_with_the_report(spark, tmp_path, monkeypatch):
    lake, delivered = str(tmp_path / "lake"), str(tmp_path / "landing")
    for t, lines in raw_tables(spark, EMPLOYEES, DEPARTMENTS, SALARIES).items():
        lines.write.parquet(landing.landing_path(delivered, t))

    def run():
        return [r["status"] for r in jobs.lake_run(spark, landing.read_all(spark, delivered), lake, resume=True).orderBy("step").collect()]

    with monkeypatch.context() as stopped:  # the report is made to fail for the test
        stopped.setattr(jobs.reports, "summary_report_lines", None)
        assert run() == ["done", "done", "failed", "skipped"]
    # Another writer's silver comes in between; the run still reads its own.
    silver = f"{lake}/silver/salaries"
    sinks.write_table(sinks.read_table(spark, silver).limit(0), silver)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.metrics, "dashboard_series", None)
        assert run() == ["kept", "kept", "done", "failed"]
    assert run() == ["kept", "kept", "kept", "done"]
    assert sinks.read_text_report(spark, f"{lake}/gold/summary_report.csv") == SUMMARY_REPORT
    raw_tables(spark, salaries=[("1001", "2023", "5", "9")])["salaries"].write.mode("append").parquet(landing.landing_path(delivered, "salaries"))
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "silver_enrich", None)
        assert run() == ["done", "failed", "skipped", "skipped"]
