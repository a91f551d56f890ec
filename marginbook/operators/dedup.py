"""Removal of rows that landed more than once.

Copies of a fill or transfer are identical rows sharing an id, so keeping any
one of them per id is exact. This is written as a plain grouped aggregate
(map-side partial aggregation first), whose output columns are fresh, so the
result can be joined with itself or compared with other frames freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key value (any of its rows), with the input's columns in order."""
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    return df.groupBy(*key).agg(*[F.any_value(c).alias(c) for c in rest]).select(*df.columns)
