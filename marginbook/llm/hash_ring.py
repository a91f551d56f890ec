"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of the ring; a key belongs to the first point
clockwise from its own position. A shard takes no more than its even share,
and keys beyond that continue clockwise to the next shard with room. Shards
therefore differ by one row at most, while most rows stay where the plain ring
puts them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task ranks at a time.
ROWS_PER_CELL = 1_000_000


def ring(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ring positions (signed 64-bit) and the shard that owns each."""
    owned = sorted((int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(),
                                   "little", signed=True), s)
                   for s in range(shards) for v in range(points))
    return np.array([p for p, _ in owned], np.int64), np.array([s for _, s in owned])


def deal(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Split every arc's keys among shards, given how many keys each arc holds.

    Returns (arc, first rank, end rank, shard, first slot) pieces. All arcs
    first fill their own shard; what is over continues clockwise.
    """
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    capacity, pieces, taken = list(room), [], np.zeros(len(counts), np.int64)

    def take(arc: int, shard: int) -> None:
        n = min(int(counts[arc] - taken[arc]), room[shard])
        if n:
            start = int(taken[arc])
            pieces.append((arc, start, start + n, shard, capacity[shard] - room[shard]))
            room[shard] -= n
            taken[arc] += n

    for arc in range(len(counts)):
        take(arc, int(owners[arc]))
    for arc in np.flatnonzero(taken < counts):
        for step in range(1, len(counts)):
            take(int(arc), int(owners[(arc + step) % len(counts)]))
            if taken[arc] == counts[arc]:
                break
    return pieces


def assign(docs: DataFrame, shards: int = 8, points: int = 128) -> DataFrame:
    """Put every document into one of ``shards`` shards, row counts at most one apart.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``rows``), shard, slot (gapless from 0 within the shard), grown_shard
    (null: with one more shard, even shares shrink, so some rows also move
    between old shards) and home_shard, the shard of the plain ring. A null
    text counts as empty; a null doc_id is placed by its text. Rows that
    repeat a key each take a slot of their own.
    """
    positions, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position.to_numpy()) % len(positions)).astype("int32")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id")).alias("position"))
    cells = max(1, docs.count() // (len(positions) * ROWS_PER_CELL))
    rows = rows.withColumn("arc", arc_of("position")).withColumn(
        "cell", F.pmod(F.xxhash64("position", "text_crc32"), F.lit(cells)).cast("int"))

    # One row per arc and cell: their number is set by the ring and by ROWS_PER_CELL.
    ranked = Window.partitionBy("arc").orderBy("cell")
    before = (rows.groupBy("arc", "cell").count()
              .withColumn("before", F.sum("count").over(ranked) - F.col("count")).checkpoint())
    counts = np.zeros(len(positions), np.int64)
    for row in before.groupBy("arc").agg(F.sum("count").alias("n")).collect():
        counts[row["arc"]] = row["n"]
    pieces = docs.sparkSession.createDataFrame(
        deal(counts, owners, shards), "arc int, first long, end long, shard int, first_slot long")
    homes = docs.sparkSession.createDataFrame(
        [(arc, int(shard)) for arc, shard in enumerate(owners)], "arc int, home_shard int")

    within = Window.partitionBy("arc", "cell").orderBy("position", "doc_id", "text_crc32", "size")
    placed = (rows.withColumn("rank", F.row_number().over(within) - 1)
              .join(before.drop("count"), ["arc", "cell"])
              .withColumn("rank", F.col("rank") + F.col("before"))
              .join(F.broadcast(pieces.join(homes, "arc")), "arc")
              .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "home_shard")
