"""Running positions and flat-to-flat position blocks per account and pair.

For each account and market, valid fills in ``seq`` order carry:

* ``running_sum``: the exact cumulative signed size, rounded half to even to
  8 places; the history starts flat and never resets;
* ``is_flat``: whether that running sum is exactly 0;
* ``block``: the number of flat fills strictly before the fill, so the fill
  that closes a block stays in it and the next fill opens block + 1.

The partition key is ``(account_id, market)``; ``pair`` is the market with a
trailing ``C`` and so the same key. Copies of a fill are removed inside that
partitioning, after the one shuffle the windows need anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.cleaning import VALID_FILLS_CTE, valid_fill_rows
from marginbook.operators.ledgers import TRADE_LEDGER_COLUMNS, with_trade_columns
from marginbook.operators.scan import BUCKET, HOT, assign_buckets, partition_keys, running_sums

KEYS = ["account_id", "market"]
ORDER = ["seq", "fill_id"]


def order_key():
    """Total order of fills within a key, as one orderable value for min_by/max_by."""
    return F.struct(F.col("seq"), F.col("fill_id"))


def positioned_fills(fills: DataFrame, rows_per_bucket: int | None = None,
                     carried: DataFrame | None = None) -> DataFrame:
    """Valid, de-duplicated fills with trade-ledger columns and their position state.

    ``carried`` lets a history go on where earlier fills ended: one row per
    account_id and market with the ``end_amount``, ``end_total``, ``end_block``
    and ``end_fills`` reached so far. Without one a pair starts flat.

    Adds ``cum_amount``, ``cum_total`` and ``cum_size`` (exact running sums of
    signed size, signed notional and size), ``running_sum``, ``is_flat``, ``block`` and
    ``row_in_pair`` (0-based index of the fill within its account and pair).
    """
    bucketed, info = assign_buckets(fills, fills.select(*KEYS, "seq"), KEYS, "seq", rows_per_bucket)
    # One hash exchange on (account, market[, bucket]) carries the raw rows;
    # copies are dropped, rows validated and ledger columns derived after it,
    # in parallel, and every window below reuses its partitioning and sort.
    keys = partition_keys(KEYS, info)
    w = Window.partitionBy(*keys).orderBy(*ORDER)
    unique = (bucketed.repartition(*keys)
              .select("*", F.lag("fill_id").over(w).alias("_prev_fill"))
              .where(~F.col("_prev_fill").eqNullSafe(F.col("fill_id"))))
    part = with_trade_columns(valid_fill_rows(unique, keep=(BUCKET, HOT)))
    first = running_sums(part, KEYS, ORDER,
                         {"cum_amount": F.col("amount"), "cum_total": F.col("total"),
                          "cum_size": F.abs(F.col("amount")),
                          "cum_n": F.lit(1).cast("bigint")}, info)
    if carried is not None:
        first = _carried_on(first, carried, cum_amount="end_amount", cum_total="end_total", cum_n="end_fills")
    first = first.select(
        "*",
        F.bround(F.col("cum_amount"), 8).cast(M.POSITION).alias("running_sum"))
    first = first.select("*", (F.col("running_sum") == 0).alias("is_flat"))
    second = running_sums(first, KEYS, ORDER,
                          {"block": F.col("is_flat").cast("bigint")}, info, exclusive=True)
    if carried is not None:
        second = _carried_on(second, carried, block="end_block")
    return second.select(
        *[c for c in second.columns if c not in (HOT, "cum_n", BUCKET)],
        (F.col("cum_n") - 1).cast("bigint").alias("row_in_pair"))


def _carried_on(rows: DataFrame, carried: DataFrame, **sums: str) -> DataFrame:
    """Add to each running sum the value of the named column of ``carried``."""
    kinds = {name: rows.schema[name].dataType for name in sums}
    start = carried.select(*KEYS, *[F.col(column).cast(kinds[name]).alias(f"_from_{name}") for name, column in sums.items()])
    room = {name: "decimal(36,18)" if name == "cum_total" else kinds[name] for name in sums}
    return rows.join(start, KEYS, "left").select(
        *[c for c in rows.columns if c not in sums],
        *[(F.col(name).cast(room[name]) + F.coalesce(F.col(f"_from_{name}").cast(room[name]), F.lit(0)))
          .cast(kinds[name]).alias(name) for name in sums])


def running_position(positioned: DataFrame) -> DataFrame:
    return positioned.select("fill_id", "account_id", "pair", "seq", "running_sum")


def position_blocks(positioned: DataFrame) -> DataFrame:
    return positioned.select("fill_id", "account_id", "pair", "seq", "running_sum",
                             "is_flat", F.col("block").cast("bigint").alias("block"))


AUDIT_TRADE_COLUMNS = ("fill_id", "date", "pair", "side", "amount", "price", "total",
                       "fee_amount", "fee_currency", "running_sum")
AUDIT_COLUMNS = ("account_id", "pair_key", "row_number", *AUDIT_TRADE_COLUMNS, "block")


def position_audit(positioned: DataFrame) -> DataFrame:
    """The checking ledger: each pair's fills in order, a blank separator after every flat fill.

    Separators carry the next block's number. ``row_number`` counts every row
    of the account and pair from 0, separators included; it is derived from
    the fill's index and its block (the separators before it), so no
    ordering window over the whole pair is needed.
    """
    sep = F.explode(F.when(F.col("is_flat"), F.array(F.lit(False), F.lit(True)))
                    .otherwise(F.array(F.lit(False)))).alias("_sep")
    x = positioned.select("account_id", "pair", "row_in_pair", "block",
                          *[c for c in AUDIT_TRADE_COLUMNS if c != "pair"], sep)
    bump = F.col("_sep").cast("bigint")
    schema = {f.name: f.dataType for f in x.schema.fields}
    trade = [F.when(F.col("_sep"), F.lit(None).cast(schema[c])).otherwise(F.col(c)).alias(c)
             for c in AUDIT_TRADE_COLUMNS]
    return x.select(
        "account_id",
        F.col("pair").alias("pair_key"),
        (F.col("row_in_pair") + F.col("block") + bump).cast("bigint").alias("row_number"),
        *trade,
        (F.col("block") + bump).cast("bigint").alias("block"))


def trade_ledger_with_blocks(positioned: DataFrame) -> DataFrame:
    return positioned.select(*TRADE_LEDGER_COLUMNS, "running_sum", "is_flat", "block")


def positions_as_of(positioned: DataFrame, as_of) -> DataFrame:
    """Open position per account and pair just before ``as_of`` (a timestamp).

    The latest fill (by seq) created before the instant decides; flat pairs and
    pairs with no earlier fill give no row. Positions come from the whole
    history, and the time filter is applied after them.
    """
    last = (positioned.where(F.col("created") < F.lit(as_of).cast("timestamp"))
            .groupBy("account_id", "pair")
            .agg(F.max_by(F.struct("running_sum", "block", "fill_id"), order_key()).alias("_l")))
    return (last.where(F.col("_l.running_sum") != 0)
            .select("account_id", "pair",
                    F.col("_l.running_sum").alias("position"),
                    F.col("_l.block").cast("bigint").alias("block"),
                    F.col("_l.fill_id").alias("last_fill_id")))


# Reference SQL (DuckDB): the trade ledger and plain per-pair windows, used by
# the tests to check the bucketed plan.

TRADE_LEDGER_CTE = f"""trade_rows AS (
  SELECT fill_id, account_id, seq, date_trunc('minute', created) AS date, market || 'C' AS pair, side,
    CAST(CASE WHEN side = 'Sell' THEN -size ELSE size END AS DECIMAL(21,10)) AS amount, price,
    CAST(CASE WHEN side = 'Sell' THEN -(size * price) ELSE size * price END AS DECIMAL(38,18)) AS total,
    CAST(CASE WHEN fee > 0 THEN -fee ELSE fee END AS DECIMAL(38,18)) AS fee_amount,
    'USDC' AS fee_currency
  FROM valid_fills
)"""

TRADE_LEDGER_SQL = f"""WITH {VALID_FILLS_CTE}, {TRADE_LEDGER_CTE}
SELECT * FROM trade_rows"""

POSITION_BLOCKS_CTE = """pos AS (
  SELECT fill_id, account_id, pair, seq,
    CAST(round_even(sum(amount) OVER (PARTITION BY account_id, pair ORDER BY seq, fill_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 8) AS DECIMAL(38,8)) AS running_sum
  FROM trade_rows
), blocks AS (
  SELECT *, running_sum = 0 AS is_flat,
    CAST(coalesce(sum(CASE WHEN running_sum = 0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id, pair ORDER BY seq, fill_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS block
  FROM pos
)"""

RUNNING_POSITION_SQL = f"""WITH {VALID_FILLS_CTE}, {TRADE_LEDGER_CTE}, {POSITION_BLOCKS_CTE}
SELECT fill_id, account_id, pair, seq, running_sum FROM pos"""

POSITION_BLOCKS_SQL = f"""WITH {VALID_FILLS_CTE}, {TRADE_LEDGER_CTE}, {POSITION_BLOCKS_CTE}
SELECT fill_id, account_id, pair, seq, running_sum, is_flat, block FROM blocks"""
