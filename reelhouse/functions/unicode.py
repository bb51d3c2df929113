"""Unicode NFC normalisation, which Spark has no built-in expression for.

It runs as an Arrow-batched pandas UDF: one vectorised call per batch of
rows, never per row through pickling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@F.pandas_udf("string")
def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column) -> Column:
    """NFC form of a string column; NULL stays NULL."""
    return _nfc_batch(c)
