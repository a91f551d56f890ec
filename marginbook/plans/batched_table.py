"""A parquet table kept current by key that only ever grows: merging a batch rewrites nothing.

Each batch lies in a folder of its own, numbered in the order of merging. A read
takes every key's row from the latest batch that has it, so the work of a merge
follows the size of its batch, not that of the table.

A batch counts once its folder is complete. What a broken-off run leaves is
skipped and written over by the next merge; merging a batch again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.operators.dedup import one_per_key

NUMBER = "_batch"


class BatchedTable:
    """``first_holds`` lets a key keep the row it came with, instead of taking the latest."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], first_holds: bool = False) -> None:
        self.spark, self.path, self.key, self.first_holds = spark, path.rstrip("/"), list(key), first_holds

    def _batches(self) -> list[tuple[int, str]]:
        """Number and name of every complete batch, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        found = [name.partition("-") for name in names if fs.exists(path(f"{self.path}/{name}/_SUCCESS"))]
        return sorted((int(number), batch_id) for number, _, batch_id in found)

    def applied(self, batch_id: str) -> bool:
        return any(name == batch_id for _, name in self._batches())

    def upsert(self, rows: DataFrame, batch_id: str) -> None:
        """Insert or replace rows by key; within ``rows`` one row per key is kept."""
        self._add(one_per_key(rows, self.key), batch_id)

    def _add(self, rows: DataFrame, batch_id: str) -> None:
        number = max((n for n, _ in self._batches()), default=0) + 1
        rows.withColumn(NUMBER, F.lit(number)).write.mode("overwrite").parquet(f"{self.path}/{number}-{batch_id}")

    def _stored(self) -> tuple[DataFrame, int]:
        """All stored rows, and the number of batches they came in."""
        batches = self._batches()
        return self.spark.read.parquet(*[f"{self.path}/{number}-{name}" for number, name in batches]), len(batches)

    def read(self) -> DataFrame:
        """The row that holds of every key. Rows with a null in their key replace nothing and are all kept."""
        rows, batches = self._stored()
        if batches > 1:
            order = F.asc(NUMBER) if self.first_holds else F.desc(NUMBER)
            newest = F.row_number().over(Window.partitionBy(*self.key).orderBy(order))
            no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self.key])
            rows = rows.withColumn("_age", newest).where((F.col("_age") == 1) | no_key).drop("_age")
        return rows.drop(NUMBER)


class GroupedTable(BatchedTable):
    """Rows replaced by whole groups: those of a key's latest batch are all its rows."""

    def upsert(self, rows: DataFrame, batch_id: str) -> None:
        """Make ``rows`` the only ones of every key among them."""
        self._add(rows, batch_id)

    def read(self) -> DataFrame:
        """All rows of every key's latest batch. A large group is joined, so that no task has to hold it."""
        rows, batches = self._stored()
        if batches > 1:
            newest = rows.groupBy(*self.key).agg(F.max(NUMBER).alias(NUMBER))
            rows = rows.join(newest, [*self.key, NUMBER], "left_semi")
        return rows.drop(NUMBER)
