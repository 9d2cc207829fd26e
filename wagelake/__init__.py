"""wagelake: a Spark-native payroll data lake.

Raw employee, department and salary deliveries are typed and validated
(bronze), joined into an enriched salary table (silver) and summarised into
reports and dashboard tables (gold).  Every step is a DataFrame plan, so the
same code runs on a laptop session or a large cluster.
"""

from datetime import date

#: Date against which tenure and "future" checks are judged unless a caller
#: passes its own.
DEFAULT_AS_OF = date(2025, 7, 31)

__all__ = ["DEFAULT_AS_OF"]
