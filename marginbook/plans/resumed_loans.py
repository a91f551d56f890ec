"""Margin loans kept current from stored block summaries, without going back over old fills.

Each applied batch adds two folders and rewrites none: its raw fills, and a
summary of every block it changed. A summary holds what a block's loan needs
and the running sums at the block's end, so a pair can go on from any of them:

* fills that follow all earlier ones continue from the pair's last summary,
  and no stored fill is read;
* a fill that lands late sends its pair back to the end of the last block
  before it, and only stored fills after that boundary are read again.

Of several summaries of a block the one of the latest batch holds; blocks
beyond the last one that a pair's latest batch wrote no longer exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators import loans
from marginbook.operators.cleaning import valid_fill_rows
from marginbook.operators.positions import KEYS, positioned_fills
from marginbook.session import checkpoint_root

# Sums of signed sizes have 31 digits, so that their differences keep all places.
OPENED = "struct<side:int,date:timestamp,total:decimal(38,18),amount:decimal(31,10)>"
ENDED = ("struct<fills:bigint,seq:bigint,fill_id:bigint,date:timestamp,total:decimal(38,18),"
         "amount:decimal(31,10),is_closed:boolean>")
SUMMARY = (f"account_id bigint, market string, block bigint, opened {OPENED}, most_total decimal(38,18), "
           f"least_amount decimal(31,10), ended {ENDED}, landed_from timestamp, fills bigint")


def summarise(positioned: DataFrame) -> DataFrame:
    """One mergeable summary per stretch of a block: its first and last fill, extremes and earliest landing."""
    place = F.col("row_in_pair")
    side = F.when(F.col("side") == "Buy", 1).otherwise(2)
    before = [(M.exact("cum_total") - M.exact("total")), F.col("cum_amount") - F.col("amount")]
    return positioned.groupBy(*KEYS, "block").agg(
        F.min_by(F.struct(side, "date", *before), place).cast(OPENED).alias("opened"),
        F.max("cum_total").alias("most_total"), F.min("cum_amount").cast("decimal(31,10)").alias("least_amount"),
        F.max_by(F.struct(place + 1, "seq", "fill_id", "date", "cum_total", "cum_amount", "is_flat"), place)
        .cast(ENDED).alias("ended"),
        F.min("ingested_at").alias("landed_from"), F.count("*").alias("fills"))


def merged(summaries: DataFrame) -> DataFrame:
    """Summaries of whole blocks from those of their stretches."""
    return summaries.groupBy(*KEYS, "block").agg(
        F.min_by("opened", "ended.fills").alias("opened"), F.max("most_total").alias("most_total"),
        F.min("least_amount").alias("least_amount"), F.max("ended").alias("ended"),
        F.min("landed_from").alias("landed_from"), F.sum("fills").alias("fills"))


class ResumedLoans:
    """Loans of all pairs under ``root``, current after each applied batch.

    Batch names must sort in the order of application. A batch that was applied
    is skipped, and one that broke off is simply applied again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _complete(self, path: str) -> bool:
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def _stored(self, kind: str, schema: str, last: str | None) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, batch string").parquet(f"{self.root}/{kind}")
        return rows if last is None else rows.where(F.col("batch") <= last)

    def blocks(self, last: str | None = None) -> DataFrame:
        """The summaries that hold after all batches, or after those up to ``last``."""
        rows = self._stored("blocks", SUMMARY, last)
        reached = (rows.groupBy(*KEYS, "batch").agg(F.max("block").alias("n"))
                   .groupBy(*KEYS).agg(F.max_by("n", "batch").alias("last_block")))
        columns = [c for c in rows.columns if c not in (*KEYS, "block", "batch")]
        newest = rows.groupBy(*KEYS, "block").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        return newest.join(reached, KEYS).where("block <= last_block").select(*KEYS, "block", "row.*")

    def restarts(self, batch: DataFrame, last: str | None) -> DataFrame:
        """Per pair with a valid fill in ``batch``: the summary to go on from (null: none), and how far back that is.

        ``is_late`` tells whether stored fills follow that summary; the first of
        them landed at ``landed_from``.
        """
        touched = valid_fill_rows(batch).groupBy(*KEYS).agg(F.min(F.struct("seq", "fill_id")).alias("earliest"))
        if last is None:
            return touched.select(*KEYS, F.lit(None).cast(f"struct<block:bigint,{_fields()}>").alias("start"),
                                  F.lit(False).alias("is_late"), F.lit(None).cast("timestamp").alias("landed_from"))
        known = self.blocks(last)
        before = F.struct("ended.seq", "ended.fill_id") < F.col("earliest")
        row = F.struct(*[c for c in known.columns if c not in KEYS])
        return touched.join(known, KEYS, "left").groupBy(*KEYS).agg(
            F.max_by(row, F.when(before, F.col("block"))).alias("start"),
            F.coalesce(F.bool_or(~before), F.lit(False)).alias("is_late"),
            F.min(F.when(~before, F.col("landed_from"))).alias("landed_from"))

    def fills_to_read(self, batch: DataFrame, restarts: DataFrame, last: str | None) -> DataFrame:
        """The batch's fills of pairs in order, and all fills after the boundary of those with late ones."""
        late = restarts.where("is_late").select(*KEYS, F.col("start.ended.seq").alias("_seq"),
                                                F.col("start.ended.fill_id").alias("_fill"))
        since = restarts.where("is_late").agg(F.count("*").alias("n"), F.min("landed_from").alias("at")).first()
        if not since["n"]:
            return batch
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
        stored = self._stored("fills", schema, last).drop("batch")
        if since["at"] is not None:  # reaches the files' statistics
            stored = stored.where(F.col("ingested_at") >= F.lit(since["at"]))
        after = F.col("_seq").isNull() | (F.struct("seq", "fill_id") > F.struct("_seq", "_fill"))
        return batch.unionByName(stored.join(late, KEYS).where(after).select(*batch.columns))

    def apply(self, batch: DataFrame, name: str) -> None:
        """Add a batch of raw fills and renew the blocks it changes."""
        target = f"{self.root}/blocks/batch={name}"
        if self._complete(target):
            return
        earlier = self.applied()
        last = earlier[-1] if earlier else None
        if last is not None and last > name:
            raise ValueError(f"batch {name} sorts before {last}, which was applied already")
        checkpoint_root(self.spark)
        batch.write.mode("overwrite").parquet(f"{self.root}/fills/batch={name}")
        batch = self.spark.read.schema(batch.schema).parquet(f"{self.root}/fills/batch={name}")
        restarts = self.restarts(batch, last).checkpoint()
        start = restarts.where("start is not null").select(*KEYS, "start.*")
        carried = start.select(*KEYS, F.col("ended.amount").alias("end_amount"), F.col("ended.total").alias("end_total"),
                               (F.col("block") + F.col("ended.is_closed").cast("int")).alias("end_block"),
                               F.col("ended.fills").alias("end_fills"))
        fresh = summarise(positioned_fills(self.fills_to_read(batch, restarts, last), carried=carried))
        merged(fresh.unionByName(start.where("not ended.is_closed"))).write.mode("overwrite").parquet(target)

    def applied(self) -> list[str]:
        """Names of the applied batches, in order."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/blocks")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n.removeprefix("batch=") for n in names if self._complete(f"{self.root}/blocks/{n}"))

    def loan_events(self) -> DataFrame:
        """Loans and repayments of all blocks, as from the whole history."""
        is_long = F.col("opened.side") == 1
        amount = F.when(is_long, (M.exact("most_total") - M.exact("opened.total")).cast(M.MONEY)).otherwise(
            F.abs(F.col("least_amount") - F.col("opened.amount")).cast(M.MONEY))
        return loans.loan_events(self.blocks().select(
            "account_id", F.concat("market", F.lit("C")).alias("pair"), "block", F.col("opened.date").alias("start_date"),
            F.col("ended.date").alias("last_date"), amount.alias("amount"),
            F.when(is_long, "long").otherwise("short").alias("side"),
            F.when(is_long, M.USDC).otherwise(F.expr("left(market, length(market) - 4)")).alias("currency")))


def _fields() -> str:
    """The summary's columns after the block number, as fields of a struct."""
    return SUMMARY.partition("block bigint, ")[2].replace(", ", ",").replace(" ", ":")
