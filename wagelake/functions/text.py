"""Text handling shared by every raw table."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cell values that a CSV reader treats as missing (the pandas default set).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def null_if_missing(col: Column | str) -> Column:
    """The text itself, or null when it is exactly one of the missing tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)


def all_null(cols: list[str | Column]) -> Column:
    """True when every given column (name or expression) is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNull()
    return cond


@F.pandas_udf(StringType())
def canonical_text(values: pd.Series) -> pd.Series:
    """Trimmed of surrounding white space, in Unicode NFC form, case-folded.

    Spark has no Unicode normalisation, so this small helper runs in Python;
    callers apply it to distinct values only, never to every line.
    """

    def canon(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v.strip()).casefold()

    return values.map(canon)
