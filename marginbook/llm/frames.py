"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``most_bytes`` (one row at least).

    Texts differ in length by orders of magnitude; a fixed row count would let
    a run of long ones exceed a worker's memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str, most_bytes: int = 16 << 20) -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``; ``None`` results are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most_bytes):
            out = function(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
