"""Gains per lot: every closing trade matched to the trades that opened the position, first in first out.

A fill against the position first closes open lots, oldest first; what is left
of it opens a new lot. Number the units of size an account ever opened in a
pair, and those it closed: the k-th unit closed is then the k-th unit opened.
Each fill covers a range of one or both numberings, and a closing fill matches
the lots whose ranges overlap its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.positions import KEYS, positioned_fills
from marginbook.operators.scan import assign_buckets, running_latest

UNITS = "decimal(34,10)"


def fifo_gains(fills: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """One row per lot and fill closing it, with exact quantity and gain; fees are left out.

    Lots still open give no row, nor do fills of size 0. ``side`` is ``long``
    for a lot that was bought and ``short`` for one that was sold.
    """
    positioned = positioned_fills(fills, rows_per_bucket)
    amount, traded, position = (F.col(c).cast(UNITS) for c in ("amount", "cum_size", "cum_amount"))
    # Opened minus closed units are the position's magnitude, opened plus
    # closed units all that was traded: both numberings follow, times two.
    now = F.abs(position)
    before = F.abs(position - amount)
    earlier = traded - F.abs(amount)

    def span(opens: bool, start, end):
        return F.struct(F.lit(opens).alias("opens"), start.cast(UNITS).alias("start"), end.cast(UNITS).alias("end"))

    parts = F.filter(F.array(span(True, earlier + before, traded + now), span(False, earlier - before, traded - now)),
                     lambda s: s["end"] > s["start"])
    fill = F.struct("part.start", "part.end", "fill_id", "date", "price", (F.col("amount") > 0).alias("bought"))
    spans = (positioned.select(*KEYS, "pair", "fill_id", "date", "price", "amount", F.explode(parts).alias("part"))
             .select(*KEYS, "pair", F.col("part.start").alias("start"), F.col("part.opens").alias("opens"),
                     F.when(F.col("part.opens"), fill).alias("lot"), F.when(~F.col("part.opens"), fill).alias("close")))
    _, info = assign_buckets(fills, fills.select(*KEYS, "seq"), KEYS, "seq", rows_per_bucket)
    current = running_latest(spans, KEYS, "start", ["lot", "close"], info.any_hot, rows_per_bucket)

    # Every start of a lot or of a closing fill begins a stretch with one of each.
    matched = current.where((F.col("close.end") > F.col("start"))
                            & ~(F.col("opens") & (F.col("close.start") == F.col("start"))))
    quantity = ((F.least("lot.end", "close.end") - F.col("start")) * F.lit("0.5").cast("decimal(1,1)")).cast(M.SIZE)
    gain = (quantity * (F.col("close.price") - F.col("lot.price")).cast(M.PRICE)).cast(M.MONEY)
    return matched.select(
        "account_id", "pair", F.col("lot.fill_id").alias("open_fill_id"), F.col("close.fill_id").alias("close_fill_id"),
        F.when(F.col("lot.bought"), F.lit("long")).otherwise(F.lit("short")).alias("side"),
        F.col("lot.date").alias("opened"), F.col("close.date").alias("closed"), quantity.alias("quantity"),
        F.col("lot.price").alias("open_price"), F.col("close.price").alias("close_price"),
        F.when(F.col("lot.bought"), gain).otherwise(-gain).alias("gain"))


# Reference SQL (DuckDB): the same numbering by plain windows, matched by a join on overlap.

def _ctes() -> str:
    from marginbook.operators.loans import _ctes as loan_ctes

    return loan_ctes()


FIFO_GAINS_SQL = _ctes() + """,
steps AS (
  SELECT *, sum(amount) OVER w AS after_, sum(amount) OVER w - amount AS before_
  FROM trade_rows WINDOW w AS (PARTITION BY account_id, pair ORDER BY seq, fill_id ROWS UNBOUNDED PRECEDING)),
parts AS (
  SELECT *, CASE WHEN before_ * amount < 0 THEN least(abs(amount), abs(before_)) ELSE 0 END AS closes FROM steps),
spans AS (
  SELECT *, abs(amount) - closes AS opens,
    sum(closes) OVER w AS close_end, sum(abs(amount) - closes) OVER w AS open_end
  FROM parts WINDOW w AS (PARTITION BY account_id, pair ORDER BY seq, fill_id ROWS UNBOUNDED PRECEDING)),
matches AS (
  SELECT o.account_id, o.pair, o.fill_id AS open_fill_id, c.fill_id AS close_fill_id,
    CASE WHEN o.amount > 0 THEN 'long' ELSE 'short' END AS side, o.date AS opened, c.date AS closed,
    CAST(least(o.open_end, c.close_end) - greatest(o.open_end - o.opens, c.close_end - c.closes)
         AS DECIMAL(20,10)) AS quantity, o.price AS open_price, c.price AS close_price
  FROM spans o JOIN spans c ON o.account_id = c.account_id AND o.pair = c.pair AND o.opens > 0 AND c.closes > 0
    AND o.open_end - o.opens < c.close_end AND c.close_end - c.closes < o.open_end)
SELECT *, CAST(quantity * CAST(CASE side WHEN 'long' THEN close_price - open_price ELSE open_price - close_price END
                               AS DECIMAL(17,8)) AS DECIMAL(38,18)) AS gain
FROM matches"""
