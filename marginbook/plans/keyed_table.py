"""A parquet table kept current by key: upserts that rewrite only the touched buckets.

Rows are stored partitioned by ``_bucket = pmod(xxhash64(key...), buckets)``,
so every version of a key lives in the same bucket. Replacing a set of keys
rewrites just the buckets those keys hash to, through Spark's dynamic
partition overwrite; untouched buckets are never read or written.

A change is first computed into a staging folder named after the batch and
only then swapped into the table, so a run that dies midway leaves the table
as it was and the batch can simply be applied again. Applying the same batch
twice gives the same table (replacement by key is idempotent). Each applied
batch leaves a marker, which lets a restarted job resume after the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators.dedup import one_per_key

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets

    # Paths ---------------------------------------------------------------------
    @property
    def data_path(self) -> str:
        return os.path.join(self.path, "data")

    def _marker(self, batch_id: str) -> str:
        return os.path.join(self.path, "_applied", str(batch_id))

    def _staging(self, batch_id: str) -> str:
        return os.path.join(self.path, "_staging", str(batch_id))

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    # Reads ---------------------------------------------------------------------
    def exists(self) -> bool:
        """Whether the table holds data files (an empty first write leaves none)."""
        jvm, fs = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(self.data_path)
        if not fs.exists(p):
            return False
        return any(st.getPath().getName().startswith(BUCKET + "=") for st in fs.listStatus(p))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.data_path).drop(BUCKET)

    def applied(self, batch_id: str) -> bool:
        return self._exists(self._marker(batch_id))

    def applied_batches(self) -> list[str]:
        jvm, fs = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "_applied"))
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p))

    # Writes --------------------------------------------------------------------
    def _bucket(self, cols: list[str] | None = None):
        cols = cols or self.key
        return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(self.buckets)).cast("int")

    def replace_keys(self, rows: DataFrame, keys: DataFrame, batch_id: str,
                     group: list[str] | None = None) -> None:
        """Make ``rows`` the only rows of every ``group`` value listed in ``keys``.

        ``group`` is the replacement unit and the bucketing key; it defaults to
        the table key (plain upsert). Rows of other groups are kept as they are.
        Every listed group must come with at least one row, so that each
        touched bucket is rewritten.
        """
        group = list(group or self.key)
        incoming = rows.select("*", self._bucket(group).alias(BUCKET))
        touched_keys = keys.select(*group).distinct().select("*", self._bucket(group).alias(BUCKET))
        touched = touched_keys.select(BUCKET).distinct()
        if self.exists():
            current = self.spark.read.parquet(self.data_path)
            # At most ``buckets`` rows: safe to broadcast.
            kept = (current.join(F.broadcast(touched), BUCKET)
                    .join(touched_keys, [*group, BUCKET], "left_anti"))
            staged = kept.unionByName(incoming.select(*kept.columns))
        else:
            staged = incoming
        stage = self._staging(batch_id)
        # A complete stage without its mark is left by a run that died while it
        # replaced buckets. The table may lack some now; the stage has them all.
        if not self._exists(os.path.join(stage, "_SUCCESS")):
            staged.write.mode("overwrite").partitionBy(BUCKET).parquet(stage)
        # An empty change leaves no data files; the schema keeps the read valid.
        fresh = self.spark.read.schema(staged.schema).parquet(stage)
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.data_path))
        self._mark(batch_id)
        self._drop_staging(stage)

    def insert_new(self, rows: DataFrame, batch_id: str) -> None:
        """Append the rows whose key is not in the table yet (one per key).

        Only key columns of the touched buckets are read, and nothing is
        rewritten: the cheap path when a key, once written, never changes.
        Re-applying a batch appends nothing.
        """
        one = one_per_key(rows, self.key).select("*", self._bucket().alias(BUCKET))
        if self.exists():
            touched = one.select(BUCKET).distinct()
            present = (self.spark.read.parquet(self.data_path).select(*self.key, BUCKET)
                       .join(F.broadcast(touched), BUCKET))
            one = one.join(present, [*self.key, BUCKET], "left_anti")
        one.write.mode("append").partitionBy(BUCKET).parquet(self.data_path)
        self._mark(batch_id)

    def upsert(self, rows: DataFrame, batch_id: str) -> None:
        """Insert or replace rows by key; within ``rows`` one row per key is kept."""
        one = one_per_key(rows, self.key)
        self.replace_keys(one, one.select(*self.key), batch_id)

    def _mark(self, batch_id: str) -> None:
        jvm, fs = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(self._marker(batch_id)), True)
        out.close()

    def _drop_staging(self, stage: str) -> None:
        jvm, fs = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(stage), True)
