"""Margin loans inferred from position blocks, and the reports built on them.

A block opened by a buy borrows USDC: the peak of the running sum of signed
notional from the block's first fill (net cash spent, fees left out). A block
opened by a sell borrows the base asset: the magnitude of the lowest running
sum of signed size from the block's first fill. The loan is received one
minute before the block's first fill and repaid one minute after its last,
also when the block is still open.

Both peaks are taken from the whole-pair running sums: within a block the
running sum from its first fill is the pair's running sum minus its value just
before the block, so each summary is one grouped aggregate (with map-side
partial aggregation) instead of another window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.functions.times import month_start, whole_minutes_between

BLOCK_KEYS = ["account_id", "pair", "block"]
SUMMARY_COLUMNS = ("account_id", "pair", "block", "start_date", "last_date", "currency",
                   "amount", "is_closed", "has_flip")
EVENT_COLUMNS = ("account_id", "pair", "block", "date", "received_amount", "received_currency",
                 "sent_amount", "sent_currency", "label")


def one_minute():
    return F.expr("INTERVAL 1 MINUTE")


def block_stats(positioned: DataFrame) -> DataFrame:
    """One row per block holding fills, with everything the loan reports need."""
    liquidated = F.col("type") == F.lit("LIQUIDATED")
    # Fixed-width aggregation buffers (an int for the side, the fill's index in
    # its pair for the order) let Spark hash-aggregate without sorting.
    first = F.col("row_in_pair")
    side_code = F.when(F.col("side") == "Buy", F.lit(1)).when(F.col("side") == "Sell", F.lit(2))
    # Grouping on the market as well keeps the aggregate inside the windows'
    # (account, market) partitioning: no second exchange unless keys were bucketed.
    g = (positioned.groupBy("account_id", "market", "pair", "block")
         .agg(F.min_by(side_code, first).alias("_open"),
              F.min_by("date", first).alias("start_date"),
              F.max_by("date", first).alias("last_date"),
              F.max("cum_total").alias("_max_total"),
              F.min_by(M.exact("cum_total") - M.exact("total"), first).alias("_base_total"),
              F.min("cum_amount").alias("_min_amount"),
              F.min_by(F.col("cum_amount") - F.col("amount"), first).alias("_base_amount"),
              F.max_by("is_flat", first).alias("is_closed"),
              F.max_by("running_sum", first).alias("last_running_sum"),
              F.min("running_sum").alias("_min_rs"),
              F.max("running_sum").alias("_max_rs"),
              F.count(F.lit(1)).alias("fills"),
              F.sum("total").alias("sum_total"),
              F.sum(F.abs(F.col("total"))).alias("notional"),
              F.sum("fee_amount").alias("fees"),
              F.count_if(liquidated).alias("liquidations"),
              F.sum(F.when(liquidated, F.col("size"))).alias("liquidated_size")))
    long_ = F.col("_open") == 1
    short = F.col("_open") == 2
    return g.select(
        *BLOCK_KEYS, "start_date", "last_date", "is_closed", "last_running_sum", "fills",
        "sum_total", "notional", "fees", "liquidations", "liquidated_size",
        F.when(long_, F.lit("long")).when(short, F.lit("short")).alias("side"),
        F.when(long_, F.lit(M.USDC))
        .when(short, F.expr("left(pair, length(pair) - 5)")).alias("currency"),
        F.when(long_, (M.exact("_max_total") - M.exact("_base_total")).cast(M.MONEY))
        .when(short, F.abs(F.col("_min_amount") - F.col("_base_amount")).cast(M.MONEY))
        .alias("amount"),
        F.when(long_, F.col("_min_rs") < 0).when(short, F.col("_max_rs") > 0).alias("has_flip"))


def long_loan_summary(stats: DataFrame) -> DataFrame:
    return (stats.where(F.col("side") == "long")
            .select(*SUMMARY_COLUMNS))


def short_loan_summary(stats: DataFrame) -> DataFrame:
    return (stats.where(F.col("side") == "short")
            .select(*[F.col(c).cast(M.QUANTITY).alias(c) if c == "amount" else F.col(c)
                      for c in SUMMARY_COLUMNS]))


def loan_events(stats: DataFrame) -> DataFrame:
    """Two events per long or short block: the loan, then its repayment."""
    leg = F.explode(F.array(F.lit(True), F.lit(False))).alias("_loan")
    x = stats.where(F.col("side").isNotNull()).select(
        *BLOCK_KEYS, "start_date", "last_date", "currency", "amount", "side", leg)
    loan = F.col("_loan")
    money_null = F.lit(None).cast(M.MONEY)
    text_null = F.lit(None).cast("string")
    return x.select(
        *BLOCK_KEYS,
        F.when(loan, F.col("start_date") - one_minute())
        .otherwise(F.col("last_date") + one_minute()).alias("date"),
        F.when(loan, F.col("amount")).otherwise(money_null).alias("received_amount"),
        F.when(loan, F.col("currency")).otherwise(text_null).alias("received_currency"),
        F.when(~loan, F.col("amount")).otherwise(money_null).alias("sent_amount"),
        F.when(~loan, F.col("currency")).otherwise(text_null).alias("sent_currency"),
        F.when(loan, F.lit(M.MARGIN_LOAN)).otherwise(F.lit(M.MARGIN_REPAYMENT)).alias("label"),
        "side")


def usdc_loans(events: DataFrame) -> DataFrame:
    return events.where(F.col("side") == "long").select(*EVENT_COLUMNS)


def crypto_loans(events: DataFrame) -> DataFrame:
    return events.where(F.col("side") == "short").select(*EVENT_COLUMNS)


def open_positions(stats: DataFrame) -> DataFrame:
    """Each pair still open after its last fill, with the open block's start.

    The pair's last fill is the last fill of its highest block, so this reads
    the block statistics only.
    """
    last = (stats.groupBy("account_id", "pair")
            .agg(F.max_by(F.struct("block", "last_running_sum", "start_date", "last_date"),
                          F.col("block")).alias("_b")))
    pos = F.col("_b.last_running_sum")
    return (last.where(pos != 0)
            .select("account_id", "pair", pos.alias("position"),
                    F.col("_b.block").cast("bigint").alias("block"),
                    F.col("_b.start_date").alias("opened"),
                    F.col("_b.last_date").alias("last_date"),
                    F.when(pos > 0, F.lit("long")).otherwise(F.lit("short")).alias("side")))


def block_cash_flow(stats: DataFrame) -> DataFrame:
    """Realised USDC result of each closed block: net cash and fees."""
    net_cash = (-F.col("sum_total")).cast(M.MONEY)
    fees = F.coalesce(F.col("fees"), M.zero()).cast(M.MONEY)
    return (stats.where(F.col("is_closed"))
            .select(*BLOCK_KEYS, F.col("fills").cast("bigint").alias("fills"),
                    net_cash.alias("net_cash"), fees.alias("fees"),
                    (M.exact(net_cash) + M.exact(fees)).cast(M.MONEY).alias("net_after_fees"),
                    "start_date", "last_date"))


def realised_pnl_by_year(stats: DataFrame) -> DataFrame:
    """Net cash and fees of closed blocks per account, pair and the UTC year they closed in."""
    sums = (block_cash_flow(stats).groupBy("account_id", "pair", F.year("last_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("blocks"), F.sum("net_cash").cast(M.MONEY).alias("net_cash"),
                 F.sum("fees").cast(M.MONEY).alias("fees")))
    return sums.select("*", (M.exact("net_cash") + M.exact("fees")).cast(M.MONEY).alias("realised"))


def account_pair_summary(stats: DataFrame) -> DataFrame:
    """Per account and pair: fills, notional, fees and block counts by kind."""
    is_long = F.col("side") == "long"
    is_short = F.col("side") == "short"
    kinded = is_long | is_short
    return (stats.groupBy("account_id", "pair")
            .agg(F.sum("fills").cast("bigint").alias("fills"),
                 F.sum("notional").cast(M.MONEY).alias("notional"),
                 F.coalesce(F.sum("fees"), M.zero()).cast(M.MONEY).alias("fees"),
                 F.count_if(is_long).alias("long_blocks"),
                 F.count_if(is_short).alias("short_blocks"),
                 F.count_if(kinded & ~F.col("is_closed")).alias("open_blocks"),
                 F.count_if(kinded & F.col("has_flip")).alias("flip_blocks"),
                 F.coalesce(F.sum(F.when(is_long, F.col("amount"))), M.zero())
                 .cast(M.MONEY).alias("usdc_borrowed")))


def account_pairs(stats: DataFrame) -> DataFrame:
    """Distinct pairs per account with fill counts, first and last trade minute and blocks."""
    return (stats.groupBy("account_id", "pair")
            .agg(F.sum("fills").cast("bigint").alias("fills"),
                 F.min_by("start_date", "block").alias("first_date"),
                 F.max_by("last_date", "block").alias("last_date"),
                 F.count(F.lit(1)).alias("blocks")))


def block_duration_stats(stats: DataFrame) -> DataFrame:
    """How long closed long and short blocks last, in whole minutes."""
    minutes = whole_minutes_between("start_date", "last_date")
    closed = stats.where(F.col("side").isNotNull() & F.col("is_closed"))
    return (closed.select("account_id", "pair", minutes.alias("m"))
            .groupBy("account_id", "pair")
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.min("m").cast("bigint").alias("min_minutes"),
                 F.max("m").cast("bigint").alias("max_minutes"),
                 F.avg(F.col("m").cast("double")).alias("avg_minutes"),
                 F.count_if(F.col("m") == 0).alias("same_minute")))


def liquidation_blocks(stats: DataFrame) -> DataFrame:
    """Blocks holding liquidation fills, with the liquidated size and the block's loan."""
    return (stats.where(F.col("liquidations") > 0)
            .select(*BLOCK_KEYS, F.col("liquidations").cast("bigint").alias("liquidations"),
                    F.col("liquidated_size").cast("decimal(30,10)").alias("liquidated_size"),
                    "side",
                    F.col("amount").cast(M.MONEY).alias("loan_amount"),
                    F.col("currency").alias("loan_currency"),
                    "is_closed"))


def loan_overlaps(stats: DataFrame) -> DataFrame:
    """Loans dated before the repayment of the previous block of the same pair.

    Every block below a pair's last one holds at least the flat fill that
    closes it, and every block holding fills opens on a buy or a sell, so the
    nearest lower block with events is always ``block - 1``: an equi-join on
    the block number, which spreads a busy pair over many tasks.
    """
    blocks = stats.where(F.col("side").isNotNull())
    cur = blocks.select("account_id", "pair", "block",
                        (F.col("start_date") - one_minute()).alias("loan_date"))
    prev = blocks.select("account_id", "pair", (F.col("block") + 1).alias("block"),
                         F.col("block").alias("prev_block"),
                         (F.col("last_date") + one_minute()).alias("prev_repayment_date"))
    j = cur.where(F.col("block") > 0).join(prev, ["account_id", "pair", "block"])
    return (j.where(F.col("loan_date") < F.col("prev_repayment_date"))
            .select("account_id", "pair", F.col("block").cast("bigint").alias("block"),
                    F.col("prev_block").cast("bigint").alias("prev_block"),
                    "loan_date", "prev_repayment_date",
                    whole_minutes_between("loan_date", "prev_repayment_date")
                    .alias("overlap_minutes")))


def loan_monthly_totals(events: DataFrame) -> DataFrame:
    """Per account, currency and month: loans taken and repaid, counted and summed."""
    loan = F.col("label") == M.MARGIN_LOAN
    repay = F.col("label") == M.MARGIN_REPAYMENT
    return (events.select("account_id",
                          F.coalesce("received_currency", "sent_currency").alias("currency"),
                          month_start("date").alias("month"), "label",
                          "received_amount", "sent_amount")
            .groupBy("account_id", "currency", "month")
            .agg(F.count_if(loan).alias("loans"),
                 F.coalesce(F.sum(F.when(loan, F.col("received_amount"))), M.zero())
                 .cast(M.MONEY).alias("borrowed"),
                 F.count_if(repay).alias("repayments"),
                 F.coalesce(F.sum(F.when(repay, F.col("sent_amount"))), M.zero())
                 .cast(M.MONEY).alias("repaid")))


def outstanding_loans_daily(stats: DataFrame, first_day: str = "2025-01-01",
                            last_day: str = "2025-12-31") -> DataFrame:
    """Loans outstanding at the end of each UTC day in a range.

    A loan is outstanding at instant x when loan date <= x < repayment date;
    for day d, x is the following midnight. Each block expands to the days it
    covers (at most the length of the range), then days are aggregated.
    """
    tick = F.expr("INTERVAL 1 MICROSECOND")
    one_day = F.expr("INTERVAL 1 DAY")
    loans = stats.where(F.col("side").isNotNull()).select(
        "account_id", "currency", "amount",
        (F.col("start_date") - one_minute()).alias("loan_date"),
        (F.col("last_date") + one_minute()).alias("repay_date"))
    lo = F.greatest(F.to_date(F.col("loan_date") - tick), F.lit(first_day).cast("date"))
    hi = F.least(F.date_sub(F.to_date(F.col("repay_date") - tick), 1), F.lit(last_day).cast("date"))
    days = (loans.select("account_id", "currency", "amount", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi"))
            .select("account_id", "currency", "amount",
                    F.explode(F.sequence("lo", "hi", one_day)).alias("day")))
    return (days.groupBy("account_id", "currency", "day")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("amount").cast(M.MONEY).alias("amount")))


# Reference SQL (DuckDB). Running sums within a block are taken with windows
# partitioned by block here, unlike the Spark plan above, so the tests check
# one formulation against the other.

def _ctes() -> str:
    from marginbook.operators.cleaning import VALID_FILLS_CTE
    from marginbook.operators.positions import TRADE_LEDGER_CTE

    return f"""WITH {VALID_FILLS_CTE}, {TRADE_LEDGER_CTE},
tp AS (
  SELECT t.*, v.created, v.size, v.type,
    CAST(round_even(sum(t.amount) OVER (PARTITION BY t.account_id, t.pair ORDER BY t.seq, t.fill_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 8) AS DECIMAL(38,8)) AS running_sum
  FROM trade_rows t JOIN valid_fills v USING (fill_id)
), tb AS (
  SELECT *, running_sum = 0 AS is_flat,
    CAST(coalesce(sum(CASE WHEN running_sum = 0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY account_id, pair ORDER BY seq, fill_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS block
  FROM tp
), tw AS (
  SELECT *,
    sum(total) OVER wb AS blk_total, sum(amount) OVER wb AS blk_amount,
    first_value(side) OVER wb AS open_side,
    row_number() OVER (PARTITION BY account_id, pair, block ORDER BY seq DESC, fill_id DESC) AS rev
  FROM tb
  WINDOW wb AS (PARTITION BY account_id, pair, block ORDER BY seq, fill_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), summ AS (
  SELECT account_id, pair, block, any_value(open_side) AS open_side,
    arg_min(date, seq) AS start_date, arg_max(date, seq) AS last_date,
    max(blk_total) AS max_total, min(blk_amount) AS min_amount,
    bool_or(rev = 1 AND is_flat) AS is_closed,
    bool_or(running_sum < 0) AS any_neg, bool_or(running_sum > 0) AS any_pos,
    arg_max(running_sum, seq) AS last_rs, count(*) AS fills, sum(total) AS sum_total,
    sum(fee_amount) AS fees, sum(abs(total)) AS notional,
    count(*) FILTER (WHERE type = 'LIQUIDATED') AS liquidations,
    sum(size) FILTER (WHERE type = 'LIQUIDATED') AS liquidated_size
  FROM tw GROUP BY account_id, pair, block
), long_s AS (
  SELECT account_id, pair, block, start_date, last_date, 'USDC' AS currency,
    CAST(max_total AS DECIMAL(38,18)) AS amount, is_closed, any_neg AS has_flip
  FROM summ WHERE open_side = 'Buy'
), short_s AS (
  SELECT account_id, pair, block, start_date, last_date, left(pair, length(pair) - 5) AS currency,
    CAST(abs(min_amount) AS DECIMAL(38,10)) AS amount, is_closed, any_pos AS has_flip
  FROM summ WHERE open_side = 'Sell'
), loans AS (
  SELECT *, 'long' AS side FROM long_s
  UNION ALL SELECT account_id, pair, block, start_date, last_date, currency,
    CAST(amount AS DECIMAL(38,18)), is_closed, has_flip, 'short' FROM short_s
), ev AS (
  SELECT account_id, pair, block, start_date - INTERVAL 1 MINUTE AS date,
    CAST(amount AS DECIMAL(38,18)) AS received_amount, currency AS received_currency,
    CAST(NULL AS DECIMAL(38,18)) AS sent_amount, CAST(NULL AS VARCHAR) AS sent_currency,
    'Margin Loan' AS label, side FROM loans
  UNION ALL
  SELECT account_id, pair, block, last_date + INTERVAL 1 MINUTE, NULL, NULL,
    CAST(amount AS DECIMAL(38,18)), currency, 'Margin Repayment', side FROM loans
)"""


EVENT_SELECT = ("account_id, pair, block, date, received_amount, received_currency, sent_amount, "
                "sent_currency, label")

LONG_LOAN_SUMMARY_SQL = _ctes() + "\nSELECT * FROM long_s"
SHORT_LOAN_SUMMARY_SQL = _ctes() + "\nSELECT * FROM short_s"
LOAN_EVENTS_SQL = _ctes() + f"\nSELECT {EVENT_SELECT}, side FROM ev"
USDC_LOANS_SQL = _ctes() + f"\nSELECT {EVENT_SELECT} FROM ev WHERE side = 'long'"
CRYPTO_LOANS_SQL = _ctes() + f"\nSELECT {EVENT_SELECT} FROM ev WHERE side = 'short'"

OPEN_POSITIONS_SQL = _ctes() + """
SELECT account_id, pair, last_rs AS position, block, start_date AS opened, last_date,
  CASE WHEN last_rs > 0 THEN 'long' ELSE 'short' END AS side
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, pair ORDER BY block DESC) AS r FROM summ)
WHERE r = 1 AND last_rs <> 0"""

BLOCK_CASH_FLOW_SQL = _ctes() + """
SELECT account_id, pair, block, fills, CAST(-sum_total AS DECIMAL(38,18)) AS net_cash,
  CAST(coalesce(fees, 0) AS DECIMAL(38,18)) AS fees,
  CAST(-sum_total + coalesce(fees, 0) AS DECIMAL(38,18)) AS net_after_fees, start_date, last_date
FROM summ WHERE is_closed"""

REALISED_PNL_BY_YEAR_SQL = f"""SELECT account_id, pair, CAST(year(last_date) AS INTEGER) AS year,
  count(*) AS blocks, CAST(sum(net_cash) AS DECIMAL(38,18)) AS net_cash, CAST(sum(fees) AS DECIMAL(38,18)) AS fees,
  CAST(sum(net_after_fees) AS DECIMAL(38,18)) AS realised
FROM ({BLOCK_CASH_FLOW_SQL}) GROUP BY ALL"""

ACCOUNT_PAIR_SUMMARY_SQL = _ctes() + """
SELECT account_id, pair, CAST(sum(fills) AS BIGINT) AS fills,
  CAST(sum(notional) AS DECIMAL(38,18)) AS notional,
  CAST(coalesce(sum(fees), 0) AS DECIMAL(38,18)) AS fees,
  count(*) FILTER (WHERE open_side = 'Buy') AS long_blocks,
  count(*) FILTER (WHERE open_side = 'Sell') AS short_blocks,
  count(*) FILTER (WHERE NOT is_closed) AS open_blocks,
  count(*) FILTER (WHERE (open_side = 'Buy' AND any_neg) OR (open_side = 'Sell' AND any_pos)) AS flip_blocks,
  CAST(coalesce(sum(max_total) FILTER (WHERE open_side = 'Buy'), 0) AS DECIMAL(38,18)) AS usdc_borrowed
FROM summ GROUP BY account_id, pair"""

ACCOUNT_PAIRS_SQL = _ctes() + """
SELECT account_id, pair, CAST(sum(fills) AS BIGINT) AS fills, arg_min(start_date, block) AS first_date,
  arg_max(last_date, block) AS last_date, count(*) AS blocks
FROM summ GROUP BY account_id, pair"""

BLOCK_DURATION_STATS_SQL = _ctes() + """
, d AS (SELECT account_id, pair, CAST(floor(epoch_us(last_date - start_date) / 60000000) AS BIGINT) AS m
        FROM loans WHERE is_closed)
SELECT account_id, pair, count(*) AS blocks, min(m) AS min_minutes, max(m) AS max_minutes,
  avg(CAST(m AS DOUBLE)) AS avg_minutes, count(*) FILTER (WHERE m = 0) AS same_minute
FROM d GROUP BY account_id, pair"""

LIQUIDATION_BLOCKS_SQL = _ctes() + """
SELECT s.account_id, s.pair, s.block, s.liquidations,
  CAST(s.liquidated_size AS DECIMAL(30,10)) AS liquidated_size, l.side,
  l.amount AS loan_amount, l.currency AS loan_currency, s.is_closed
FROM summ s LEFT JOIN loans l USING (account_id, pair, block) WHERE s.liquidations > 0"""

LOAN_OVERLAPS_SQL = _ctes() + """
, lb AS (SELECT account_id, pair, block, start_date - INTERVAL 1 MINUTE AS loan_date,
           last_date + INTERVAL 1 MINUTE AS repay_date,
           lag(block) OVER (PARTITION BY account_id, pair ORDER BY block) AS prev_block,
           lag(last_date + INTERVAL 1 MINUTE) OVER (PARTITION BY account_id, pair ORDER BY block) AS prev_repayment_date
         FROM loans)
SELECT account_id, pair, block, prev_block, loan_date, prev_repayment_date,
  CAST(floor(epoch_us(prev_repayment_date - loan_date) / 60000000) AS BIGINT) AS overlap_minutes
FROM lb WHERE block > 0 AND prev_block IS NOT NULL AND loan_date < prev_repayment_date"""

LOAN_MONTHLY_TOTALS_SQL = _ctes() + """
SELECT account_id, coalesce(received_currency, sent_currency) AS currency,
  CAST(date_trunc('month', date) AS DATE) AS month,
  count(*) FILTER (WHERE label = 'Margin Loan') AS loans,
  CAST(coalesce(sum(received_amount) FILTER (WHERE label = 'Margin Loan'), 0) AS DECIMAL(38,18)) AS borrowed,
  count(*) FILTER (WHERE label = 'Margin Repayment') AS repayments,
  CAST(coalesce(sum(sent_amount) FILTER (WHERE label = 'Margin Repayment'), 0) AS DECIMAL(38,18)) AS repaid
FROM ev GROUP BY ALL"""

OUTSTANDING_LOANS_DAILY_SQL = _ctes() + """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT l.account_id, l.currency, days.day, count(*) AS loans, CAST(sum(l.amount) AS DECIMAL(38,18)) AS amount
FROM loans l JOIN days
  ON l.start_date - INTERVAL 1 MINUTE <= CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP)
 AND CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP) < l.last_date + INTERVAL 1 MINUTE
GROUP BY ALL"""

POSITIONS_AS_OF_SQL = _ctes() + """
SELECT account_id, pair, arg_max(running_sum, seq) AS position, arg_max(block, seq) AS block,
  arg_max(fill_id, seq) AS last_fill_id
FROM tb WHERE created < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY account_id, pair HAVING arg_max(running_sum, seq) <> 0"""
