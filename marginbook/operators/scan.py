"""Running sums per key that stay parallel when one key holds much of the data.

A window partition is a single task. For ordinary keys that is fine, but a
running position has to survive one account trading one market for a third of
all fills. Keys above a row threshold ("hot" keys) are therefore cut into
ordered buckets by ranges of their order column; each bucket is summed locally
with a window, and the totals of earlier buckets are added back as offsets.
Sums are exact decimals, so the two-phase result equals the plain window.

The per-key statistics and the bucket offsets hold one row per hot key or hot
bucket: at most ``rows / rows_per_bucket`` and ``2 * rows / rows_per_bucket``
rows. They are broadcast only after their row count is checked against a
limit, and joined by shuffle otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

ROWS_PER_BUCKET_CONF = "marginbook.scan.rowsPerBucket"
BROADCAST_ROWS_CONF = "marginbook.scan.broadcastMaxRows"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
DEFAULT_BROADCAST_ROWS = 500_000

BUCKET = "bucket"
HOT = "_hot"

# Bucket statistics per input plan and size, for the latest plans. They only balance the work: buckets stay
# ordered along the order column even when the data changed since they were
# taken (values outside the recorded range fall into the first or last
# bucket), so a stale entry can cost balance but never correctness. Hot keys
# are kept only up to the broadcast limit.
_STATS_CACHE: dict = {}


@dataclass(frozen=True)
class Buckets:
    """Outcome of bucket assignment: how many hot keys and buckets there are."""
    hot_keys: int
    hot_buckets: int
    broadcast_max_rows: int

    @property
    def any_hot(self) -> bool:
        return self.hot_keys > 0

    def small(self, rows: int) -> bool:
        return rows <= self.broadcast_max_rows


def partition_keys(keys: list[str], info: Buckets) -> list[str]:
    """Keys to partition by: the bucket joins them only when some key is hot.

    Leaving a constant bucket out keeps later aggregations on a superset of
    the keys free of another exchange.
    """
    return [*keys, BUCKET] if info.any_hot else list(keys)


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def _join_small(big: DataFrame, small: DataFrame, on: list[str], rows: int, limit: int) -> DataFrame:
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on, "left")


def assign_buckets(df: DataFrame, stats_source: DataFrame, keys: list[str], order_col: str,
                   rows_per_bucket: int | None = None,
                   broadcast_max_rows: int | None = None) -> tuple[DataFrame, Buckets]:
    """Attach ``bucket`` (0 for ordinary keys) and ``_hot`` to ``df``.

    ``stats_source`` is any cheap scan holding ``keys`` and ``order_col`` for
    the same rows (copies and invalid rows may be included: the statistics
    only size the buckets). Bucket numbers never decrease along ``order_col``
    within a key, which is all correctness needs; balance comes from the
    order column's spread. The statistics are taken once per input plan.
    """
    rows_per_bucket = rows_per_bucket or _conf_int(df, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    limit = broadcast_max_rows or _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    stats = (stats_source.where(F.col(order_col).isNotNull())
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_lo"),
                  F.max(order_col).alias("_hi"))
             .where(F.col("_n") > F.lit(rows_per_bucket))
             .select(*keys, "_lo", "_hi",
                     F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("bigint").alias("_k")))
    # The size in bytes tells a table that has grown from the one measured before.
    size = stats_source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    cache_key = (stats_source.semanticHash(), str(size), tuple(keys), order_col, rows_per_bucket, limit)
    cached = _STATS_CACHE.get(cache_key)
    if cached is None:
        summary = stats.agg(F.count(F.lit(1)).alias("keys"), F.sum("_k").alias("buckets")).first()
        info = Buckets(int(summary["keys"] or 0), int(summary["buckets"] or 0), limit)
        hot_rows = stats.collect() if info.any_hot and info.small(info.hot_keys) else None
        cached = (info, hot_rows, stats.schema)
        if len(_STATS_CACHE) >= 64:
            _STATS_CACHE.clear()
        _STATS_CACHE[cache_key] = cached
    info, hot_rows, schema = cached
    if not info.any_hot:
        return df.select("*", F.lit(0).cast("bigint").alias(BUCKET), F.lit(False).alias(HOT)), info
    if hot_rows is not None:
        stats = df.sparkSession.createDataFrame(hot_rows, schema)
    width = (F.col("_hi").cast("double") - F.col("_lo").cast("double") + F.lit(1.0)) / F.col("_k")
    raw = F.floor((F.col(order_col).cast("double") - F.col("_lo").cast("double")) / width)
    bucket = F.least(F.greatest(raw, F.lit(0)), F.col("_k") - 1).cast("bigint")
    joined = _join_small(df, stats, keys, info.hot_keys, limit)
    return (joined.select(*df.columns,
                          F.coalesce(bucket, F.lit(0).cast("bigint")).alias(BUCKET),
                          F.col("_k").isNotNull().alias(HOT)), info)


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column],
                 info: Buckets, exclusive: bool = False) -> DataFrame:
    """Add one running sum per entry of ``sums`` along ``order`` within each key.

    ``df`` must carry ``bucket`` and ``_hot`` from :func:`assign_buckets` and is
    best already partitioned by ``keys + [bucket]``, so that the windows run
    without another shuffle. With ``exclusive`` each sum covers only the rows
    strictly before the current one (0 for the first).
    """
    part = partition_keys(keys, info)
    w = Window.partitionBy(*part).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    out = df.select("*", *[F.sum(expr).over(frame).alias(name) for name, expr in sums.items()])
    if exclusive:
        out = out.select(*[c for c in df.columns],
                         *[F.coalesce(F.col(n), F.lit(0).cast(out.schema[n].dataType)).alias(n)
                           for n in sums])
    if not info.any_hot:
        return out
    seg = (df.where(F.col(HOT)).groupBy(*part)
           .agg(*[F.sum(expr).alias(f"_seg_{name}") for name, expr in sums.items()]))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (seg.select(*part, *[F.sum(f"_seg_{n}").over(before).alias(f"_off_{n}") for n in sums])
               .where(F.col(BUCKET) > 0))
    joined = _join_small(out, offsets, part, info.hot_buckets, info.broadcast_max_rows)
    return joined.select(
        *[c for c in out.columns if c not in sums],
        *[_shifted(n, out.schema[n].dataType).alias(n) for n in sums])


def running_latest(df: DataFrame, keys: list[str], order_col: str, values: list[str], any_hot: bool,
                   rows_per_bucket: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its greatest value so far along ``order_col`` within each key.

    Rows of equal order see each other. The values must grow along the order
    column (structs that begin with it do), so the greatest is the latest.
    ``any_hot`` tells whether some key may be too large for one task; only
    then are the rows measured and bucketed.
    """
    part = list(keys)
    if any_hot:
        df, info = assign_buckets(df, df.select(*keys, order_col), keys, order_col, rows_per_bucket)
        part = partition_keys(keys, info)
    rest = [c for c in df.columns if c not in (*values, BUCKET, HOT)]
    so_far = Window.partitionBy(*part).orderBy(order_col)
    if part == list(keys):
        return df.select(*rest, *[F.max(v).over(so_far).alias(v) for v in values])
    df = df.repartition(*part)
    tops = df.where(F.col(HOT)).groupBy(*part).agg(*[F.max(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*part, *[F.max(v).over(before).alias(f"_carry_{v}") for v in values])
    local = df.select(*rest, BUCKET, *[F.max(v).over(so_far).alias(v) for v in values])
    return (_join_small(local, carried, part, info.hot_buckets, info.broadcast_max_rows)
            .select(*rest, *[F.coalesce(v, f"_carry_{v}").alias(v) for v in values]))


def _shifted(name: str, kind: DataType) -> Column:
    """A running sum plus the total of earlier buckets, in the sum's own type."""
    room = DecimalType(37, kind.scale) if isinstance(kind, DecimalType) and kind.precision == 38 else kind
    return (F.col(name).cast(room) + F.coalesce(F.col(f"_off_{name}"), F.lit(0)).cast(room)).cast(kind)
