import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wagelake.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("wagelake-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="wagelake-wh-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def raw_tables(spark, employees=(), departments=(), salaries=()):
    """Delivered-line tables built from tuples of text (file_id appended when missing)."""
    def frame(rows, cols):
        fixed = [tuple(r) + ((1,) if len(r) == len(cols) else ()) for r in rows]
        schema = ", ".join(f"{c} string" for c in cols) + ", file_id bigint"
        return spark.createDataFrame(fixed, schema)

    return {
        "employees": frame(employees, ["employee_id", "first_name", "last_name", "position", "start_date",
                                       "department"]),
        "departments": frame(departments, ["department", "location", "manager"]),
        "salaries": frame(salaries, ["employee_id", "year", "month", "gross_salary"]),
    }
