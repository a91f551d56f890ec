"""Reconciliation and activity reports over the cleaned tables and the ledgers.

Each report is a grouped aggregate (partial aggregation happens map-side, so
a busy account or market does not pile up in one task) or, for ordered
comparisons, a window over keys that are cut into buckets when they are hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.functions.times import month_start, parse_iso, seconds_between
from marginbook.operators.cleaning import FUNDING_PARSE_SQL, unique_rows
from marginbook.operators.scan import BUCKET, HOT, assign_buckets, partition_keys, running_sums


def _zero_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), M.zero()).cast(M.MONEY)


def monthly_fees(clean: DataFrame) -> DataFrame:
    """Per account, month and liquidity role: fees charged, rebates received, fills without a fee."""
    fee = F.col("fee")
    return (clean.select("account_id", month_start("created").alias("month"), "liquidity", "fee")
            .groupBy("account_id", "month", "liquidity")
            .agg(F.count(F.lit(1)).alias("fills"),
                 _zero_sum(F.when(fee > 0, fee)).alias("charged"),
                 _zero_sum(F.when(fee < 0, -fee)).alias("rebated"),
                 F.count_if(fee.isNull()).alias("null_fees")))


def funding_by_market_month(parsed: DataFrame) -> DataFrame:
    """Per account, market and month: net funding, paid and received, and unusable rows."""
    pv = F.col("payment_value")
    return (parsed.where(F.col("effective").isNotNull())
            .select("account_id", "market", month_start("effective").alias("month"), "payment_value")
            .groupBy("account_id", "market", "month")
            .agg(F.count(pv).alias("payments"),
                 _zero_sum(pv).alias("net"),
                 _zero_sum(F.when(pv < 0, pv)).alias("paid"),
                 _zero_sum(F.when(pv > 0, pv)).alias("received"),
                 F.count_if(pv.isNull()).alias("bad")))


def funding_by_position_side(parsed: DataFrame) -> DataFrame:
    """Per account, market and side of the position held: funding payments, paid and received."""
    size, value = F.col("position_size"), F.col("payment_value")
    side = F.when(size > 0, F.lit("long")).when(size < 0, F.lit("short")).otherwise(F.lit("flat"))
    return (parsed.where(F.col("status") == "ok")
            .groupBy("account_id", "market", side.alias("side"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 _zero_sum(F.when(value < 0, value)).alias("paid"),
                 _zero_sum(F.when(value > 0, value)).alias("received"),
                 _zero_sum(value).alias("net")))


def market_funding_rates(parsed: DataFrame) -> DataFrame:
    """Per market and UTC day: funding rates seen in payments and their net payment."""
    return (parsed.where(F.col("effective").isNotNull())
            .groupBy("market", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"),
                 F.avg(F.col("rate").cast("double")).alias("mean_rate"),
                 _zero_sum("payment_value").alias("net_payment")))


def daily_cash_flow(transfer_rows: DataFrame, funding_days: DataFrame, trades: DataFrame) -> DataFrame:
    """USDC moved per account and UTC day by transfers, funding, trading and fees.

    The three inputs are stacked and aggregated once, so the day key is
    shuffled a single time.
    """
    null = F.lit(None).cast(M.MONEY)
    t = (transfer_rows.where(F.col("currency") == M.USDC)
         .select("account_id", F.to_date("date").alias("day"), F.col("amount").alias("transfers"),
                 null.alias("funding"), null.alias("trading"), null.alias("fees")))
    f = funding_days.select("account_id", "day", null.alias("transfers"),
                            F.col("amount").alias("funding"), null.alias("trading"), null.alias("fees"))
    d = trades.select("account_id", F.to_date("date").alias("day"), null.alias("transfers"),
                      null.alias("funding"), (-F.col("total")).cast(M.MONEY).alias("trading"),
                      F.col("fee_amount").alias("fees"))
    g = (t.unionByName(f).unionByName(d).groupBy("account_id", "day")
         .agg(*[_zero_sum(c).alias(c) for c in ("transfers", "funding", "trading", "fees")]))
    return g.select("*", ((M.exact("transfers") + M.exact("funding"))
                          + (M.exact("trading") + M.exact("fees"))).cast(M.MONEY).alias("net"))


def market_daily_volume(clean: DataFrame) -> DataFrame:
    """Per market and UTC day across accounts: fills, traders, volume, notional, buys, liquidations."""
    return (clean.select("market", F.to_date("created").alias("day"), "account_id", "size",
                         (F.col("size") * F.col("price")).alias("notional"), "side", "type")
            .groupBy("market", "day")
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.count_distinct("account_id").alias("traders"),
                 F.sum("size").cast("decimal(30,10)").alias("volume"),
                 F.sum("notional").cast(M.MONEY).alias("notional"),
                 F.count_if(F.col("side") == "Buy").alias("buy_fills"),
                 F.count_if(F.col("type") == "LIQUIDATED").alias("liquidations")))


def top_accounts_by_notional(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the largest traded notional in each UTC month.

    The filter on the row number lets Spark keep only the top rows of each
    month in every map task before the shuffle.
    """
    per = (clean.select(month_start("created").alias("month"), "account_id",
                        (F.col("size") * F.col("price")).alias("n"))
           .groupBy("month", "account_id")
           .agg(F.sum("n").cast(M.MONEY).alias("notional"), F.count(F.lit(1)).alias("fills")))
    w = Window.partitionBy("month").orderBy(F.col("notional").desc(), F.col("account_id").asc())
    return (per.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "account_id", "notional", "fills"))


def order_fill_rollup(clean: DataFrame) -> DataFrame:
    """Fills rolled up to orders: count, size, notional, average price, fees, span, sides."""
    order = F.struct("seq", "fill_id")
    g = (clean.select("order_id", "account_id", "market", "seq", "fill_id", "size", "side",
                      (F.col("size") * F.col("price")).alias("n"), "fee", "created")
         .groupBy("order_id")
         .agg(F.min_by("account_id", order).alias("account_id"),
              F.min_by("market", order).alias("market"),
              F.count(F.lit(1)).alias("fills"),
              F.sum("size").cast("decimal(30,10)").alias("size"),
              F.sum("n").cast(M.MONEY).alias("notional"),
              _zero_sum("fee").alias("fees"),
              F.min("created").alias("first"),
              F.max("created").alias("last"),
              (F.min("side") != F.max("side")).alias("mixed_sides")))
    # Scales chosen so the quotient keeps 16 places before rounding half to even to 8.
    avg = F.bround(F.col("notional").cast("decimal(30,18)") / F.col("size").cast("decimal(22,10)"), 8)
    return g.select("order_id", "account_id", "market", "fills", "size", "notional",
                    F.when(F.col("size") != 0, avg).cast("decimal(38,8)").alias("avg_price"),
                    "fees", "first", "last", "mixed_sides")


def deposit_swap_summary(swaps: DataFrame) -> DataFrame:
    """Per account and sent asset: auto-converted deposits, amounts sent and received."""
    return (swaps.groupBy("account_id", "sent_currency")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.sum("sent_amount").cast(M.MONEY).alias("sent"),
                 F.sum("received_amount").cast(M.MONEY).alias("received"),
                 F.min("date").alias("first"),
                 F.max("date").alias("last")))


def account_activity_span(accounts: DataFrame, clean: DataFrame, transfers: DataFrame,
                          parsed: DataFrame) -> DataFrame:
    """Per account: first and last activity, active days and row counts by source."""
    acts = (clean.select("account_id", F.col("created").alias("t"), F.lit(0).alias("k"))
            .unionByName(transfers.select("account_id", F.col("created").alias("t"), F.lit(1).alias("k")))
            .unionByName(parsed.where(F.col("effective").isNotNull())
                         .select("account_id", F.col("effective").alias("t"), F.lit(2).alias("k"))))
    g = (acts.groupBy("account_id")
         .agg(F.min("t").alias("first_activity"), F.max("t").alias("last_activity"),
              F.count_distinct(F.to_date("t")).alias("active_days"),
              F.count_if(F.col("k") == 0).alias("fills"),
              F.count_if(F.col("k") == 1).alias("transfers"),
              F.count_if(F.col("k") == 2).alias("funding_rows")))
    out = accounts.select("account_id").join(g, "account_id", "left")
    return out.select("account_id", "first_activity", "last_activity",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("active_days", "fills", "transfers", "funding_rows")])


def yearly_statement(transfer_rows: DataFrame, funding_days: DataFrame, trades: DataFrame,
                     events: DataFrame) -> DataFrame:
    """One tax-year summary per account: deposits, withdrawals, funding, trading, fees, loans."""
    null = F.lit(None).cast(M.MONEY)
    zero_n = F.lit(0).cast("bigint")
    cols = ("deposits", "withdrawals", "funding", "trading", "fees")

    def row(df, year, **vals):
        return df.select("account_id", F.year(year).alias("year"),
                         *[vals.get(c, null).cast(M.MONEY).alias(c) for c in cols],
                         vals.get("usdc_loans", zero_n).alias("usdc_loans"),
                         vals.get("crypto_loans", zero_n).alias("crypto_loans"))

    usdc = F.col("currency") == M.USDC
    amt = F.col("amount")
    t = row(transfer_rows, "date", deposits=F.when(usdc & (amt > 0), amt),
            withdrawals=F.when(usdc & (amt < 0), amt))
    f = row(funding_days, "day", funding=F.col("amount"))
    d = row(trades, "date", trading=-F.col("total"), fees=F.col("fee_amount"))
    is_loan = (F.col("label") == M.MARGIN_LOAN).cast("bigint")
    e = row(events, "date",
            usdc_loans=F.when(F.col("side") == "long", is_loan).otherwise(zero_n),
            crypto_loans=F.when(F.col("side") == "short", is_loan).otherwise(zero_n))
    return (t.unionByName(f).unionByName(d).unionByName(e)
            .groupBy("account_id", "year")
            .agg(*[_zero_sum(c).alias(c) for c in cols],
                 F.sum("usdc_loans").cast("bigint").alias("usdc_loans"),
                 F.sum("crypto_loans").cast("bigint").alias("crypto_loans"))
            .select("account_id", F.col("year").cast("int").alias("year"), *cols,
                    "usdc_loans", "crypto_loans"))


def duplicate_landings(fills: DataFrame, transfers: DataFrame, funding: DataFrame) -> DataFrame:
    """Per table and account: rows that landed more than once.

    Counted in two aggregation levels (per id, then per account), both with
    map-side partial aggregation.
    """
    def per_account(source: str, df: DataFrame, id_cols: list[str]) -> DataFrame:
        per_id = df.groupBy("account_id", *id_cols).agg(F.count(F.lit(1)).alias("n"))
        return (per_id.groupBy("account_id")
                .agg(F.sum("n").cast("bigint").alias("rows"),
                     (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
                     F.count_if(F.col("n") > 1).alias("ids"))
                .select(F.lit(source).alias("source"), "account_id", "rows", "copies", "ids"))

    fund_cols = [c for c in funding.columns if c != "account_id"]
    out = (per_account("fills", fills, ["fill_id"])
           .unionByName(per_account("transfers", transfers, ["transfer_id"]))
           .unionByName(per_account("funding_payments", funding, fund_cols)))
    return out.where(F.col("copies") > 0)


def shared_tx_hashes(transfers: DataFrame) -> DataFrame:
    """Transaction hashes carried by two or more distinct transfers."""
    t = unique_rows(transfers, "transfer_id").where(F.col("transaction_hash").isNotNull())
    return (t.groupBy("transaction_hash")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.sum("debit_amount").cast(M.MONEY).alias("total_debit"))
            .where(F.col("transfers") >= 2))


def unconfirmed_transfers(transfers: DataFrame) -> DataFrame:
    """Per account and status other than CONFIRMED: count, debit total, oldest and newest."""
    t = unique_rows(transfers, "transfer_id").where(~F.col("status").eqNullSafe("CONFIRMED"))
    created = parse_iso("created_at")
    return (t.select("account_id", "status", "debit_amount", created.alias("created"))
            .groupBy("account_id", "status")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("debit_amount").cast(M.MONEY).alias("debit_total"),
                 F.min("created").alias("oldest"),
                 F.max("created").alias("newest")))


def withdrawal_fee_gap(transfers: DataFrame) -> DataFrame:
    """Per account and month: the debit-credit gap on USDC withdrawals, which the ledgers omit."""
    def usdc_or_null(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) == M.USDC)

    t = (unique_rows(transfers, "transfer_id")
         .where(F.col("type").isin(*M.WITHDRAWAL_TYPES)
                & F.col("debit_amount").isNotNull() & F.col("credit_amount").isNotNull()
                & usdc_or_null("debit_asset") & usdc_or_null("credit_asset")))
    return (t.select("account_id", month_start(parse_iso("created_at")).alias("month"),
                     (M.exact("debit_amount") - M.exact("credit_amount")).alias("g"))
            .groupBy("account_id", "month")
            .agg(F.count(F.lit(1)).alias("withdrawals"), F.sum("g").cast(M.MONEY).alias("gap")))


def orphan_references(fills: DataFrame, transfers: DataFrame, funding: DataFrame,
                      export_files: DataFrame, accounts: DataFrame, markets: DataFrame) -> DataFrame:
    """References to accounts or markets that do not exist, per table, column and value.

    Each table is first reduced to its distinct values with counts, so the
    anti-joins see one row per value instead of one per input row.
    """
    known_accounts = accounts.select("account_id").distinct()
    known_markets = markets.select("market").distinct()

    def orphans(source: str, df: DataFrame, column: str, known: DataFrame) -> DataFrame:
        counts = (df.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("rows")))
        return (counts.join(known, column, "left_anti")
                .select(F.lit(source).alias("source"), F.lit(column).alias("column"),
                        F.col(column).cast("string").alias("value"), "rows"))

    parts = [orphans("fills", fills, "account_id", known_accounts),
             orphans("transfers", transfers, "account_id", known_accounts),
             orphans("funding_payments", funding, "account_id", known_accounts),
             orphans("export_files", export_files, "account_id", known_accounts),
             orphans("fills", fills, "market", known_markets),
             orphans("funding_payments", funding, "market", known_markets)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_fills_report(positioned: DataFrame, min_lag_seconds: int = 3600,
                      max_key_rows: int | None = None) -> DataFrame:
    """Valid fills that landed more than an hour after trading, and how many later fills beat them.

    ``later_fills`` of a late fill f counts the valid fills g of the same
    account and market with seq(g) > seq(f) that landed before f: a 2-D
    dominance count. With r the fill's index in seq order (from the
    positions), it is

        #{g : landed(g) < landed(f)}  -  #{g : r(g) <= r(f), landed(g) < landed(f)}

    The second term splits the seq prefix [0, r(f) + 1) into aligned blocks
    of a radix-16 tree: at most 15 blocks on each of log16(n) levels, one per
    unit of each digit of r(f) + 1. Every fill is listed once per level (in
    the block holding it), each late fill once per block of its prefix, and
    one running count of fills in landing order per (account, market, level,
    block) answers all late fills at once: O(n log n) rows instead of
    late x all pairs. The running counts use the bucketed scan, so a huge
    block does not sit in one task. ``max_key_rows`` (any upper bound on the
    fills of one account and market) sets the number of levels; without it
    the positions are scanned once more to find it.
    """
    keys = ["account_id", "market"]
    base = positioned.select("fill_id", "account_id", "market", "created", "ingested_at", "seq",
                             F.col("row_in_pair").alias("r"))
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("created")
    late = base.where(lag_us > F.lit(min_lag_seconds * 1_000_000))
    if max_key_rows is None:
        max_key_rows = int((base.agg(F.max("r")).first()[0] or 0) + 1)
    bits = 4
    levels = max(1, -(-int(max_key_rows).bit_length() // bits))
    null_id = F.lit(None).cast("bigint")
    # kind 0 = a late fill asking, 1 = a fill counted; asks sort first on equal
    # landing times, so only fills landed strictly earlier are counted.
    everyone = base.select(*keys, F.lit(-1).alias("lvl"), F.lit(0).cast("bigint").alias("node"),
                           F.col("ingested_at").alias("t"), F.lit(1).alias("kind"), null_id.alias("qid"))
    blocks = (base.select(*keys, "r", F.col("ingested_at").alias("t"),
                          F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("lvl"))
              .select(*keys, "lvl", F.expr(f"shiftright(r, {bits} * lvl)").alias("node"), "t",
                      F.lit(1).alias("kind"), null_id.alias("qid")))
    asks_all = late.select(*keys, F.lit(-1).alias("lvl"), F.lit(0).cast("bigint").alias("node"),
                           F.col("ingested_at").alias("t"), F.lit(0).alias("kind"), F.col("fill_id").alias("qid"))
    prefix_blocks = F.expr(
        f"flatten(transform(sequence(0, {levels - 1}), l -> transform("
        f"filter(sequence(0, {(1 << bits) - 1}), j -> j < (shiftright(r + 1, {bits} * l) & {(1 << bits) - 1})),"
        f" j -> named_struct('lvl', l, 'node', shiftleft(shiftright(r + 1, {bits} * (l + 1)), {bits}) + j))))")
    asks_prefix = (late.select(*keys, "fill_id", "ingested_at", F.explode(prefix_blocks).alias("b"))
                   .select(*keys, F.col("b.lvl").alias("lvl"), F.col("b.node").cast("bigint").alias("node"),
                           F.col("ingested_at").alias("t"), F.lit(0).alias("kind"),
                           F.col("fill_id").alias("qid")))
    rows = everyone.unionByName(blocks).unionByName(asks_all).unionByName(asks_prefix)
    cell = [*keys, "lvl", "node"]
    bucketed, info = assign_buckets(rows, rows.select(*cell, "t"), cell, "t")
    counted = running_sums(bucketed, cell, ["t", "kind"], {"c": F.col("kind").cast("bigint")}, info)
    answers = (counted.where(F.col("kind") == 0).groupBy("qid")
               .agg(F.sum(F.when(F.col("lvl") == -1, F.col("c")).otherwise(-F.col("c")))
                    .cast("bigint").alias("later_fills")))
    return (late.join(answers, late["fill_id"] == answers["qid"], "left")
            .select("fill_id", "account_id", "market", "created", "ingested_at",
                    seconds_between("created", "ingested_at").alias("lag_seconds"),
                    F.coalesce("later_fills", F.lit(0)).cast("bigint").alias("later_fills")))


def seq_time_disorder(clean: DataFrame) -> DataFrame:
    """Fills whose time is earlier than that of the account's previous fill in seq order.

    The comparison needs the previous fill across all markets of an account.
    Hot accounts are cut into ordered buckets; the first fill of a bucket is
    compared with the last fill of the previous non-empty bucket.
    """
    bucketed, info = assign_buckets(clean, clean, ["account_id"], "seq")
    keys = partition_keys(["account_id"], info)
    part = bucketed.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy("seq", "fill_id")
    prev = F.lag(F.struct(F.col("fill_id").alias("fill_id"), F.col("created").alias("created"))).over(w)
    local = part.select("fill_id", "account_id", "seq", "created", BUCKET, HOT, prev.alias("_prev"))
    if info.any_hot:
        tails = (part.where(F.col(HOT)).groupBy("account_id", BUCKET)
                 .agg(F.max_by(F.struct(F.col("fill_id").alias("fill_id"),
                                        F.col("created").alias("created")),
                               F.struct("seq", "fill_id")).alias("_tail")))
        wb = Window.partitionBy("account_id").orderBy(BUCKET)
        carried = tails.select("account_id", BUCKET, F.lag("_tail").over(wb).alias("_carry"))
        side = F.broadcast(carried) if info.small(info.hot_buckets) else carried
        local = (local.join(side, ["account_id", BUCKET], "left")
                 .select("fill_id", "account_id", "seq", "created",
                         F.coalesce("_prev", "_carry").alias("_prev")))
    return (local.where(F.col("created") < F.col("_prev.created"))
            .select("fill_id", "account_id", "seq", "created",
                    F.col("_prev.fill_id").alias("prev_fill_id"),
                    F.col("_prev.created").alias("prev_created")))


def minute_volume(clean: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Per market and trade minute: fills, size and notional of fills that landed on time.

    The batch form of the streaming minute volume: a fill landing more than
    ``lateness_minutes`` after its trade time is left out.
    """
    on_time = (F.unix_micros("ingested_at") - F.unix_micros("created")) <= F.lit(lateness_minutes * 60_000_000)
    return (clean.where(on_time)
            .select("market", F.date_trunc("minute", "created").alias("minute"), "size",
                    (F.col("size") * F.col("price")).alias("n"))
            .groupBy("market", "minute")
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.sum("size").cast("decimal(30,10)").alias("size_sum"),
                 F.sum("n").cast(M.MONEY).alias("notional")))


def large_withdrawals(transfers: DataFrame, threshold: str = "10000") -> DataFrame:
    """Batch form of the withdrawal alerts: USDC withdrawals of at least ``threshold``."""
    created = parse_iso("created_at")
    t = unique_rows(transfers, "transfer_id")
    return (t.where(F.col("type").isin(*M.WITHDRAWAL_TYPES) & (F.col("debit_asset") == M.USDC)
                    & (F.col("debit_amount") >= F.lit(threshold).cast(M.MONEY)))
            .select("transfer_id", "account_id", created.alias("created"), "type", "debit_amount",
                    M.blank_to_null("to_address").alias("to_address"),
                    seconds_between(created, F.col("ingested_at")).alias("delay")))


# Reference SQL (DuckDB) for the reports, used by the tests.

def _fill_ctes() -> str:
    from marginbook.operators.cleaning import VALID_FILLS_CTE
    from marginbook.operators.positions import TRADE_LEDGER_CTE

    return f"WITH {VALID_FILLS_CTE}, {TRADE_LEDGER_CTE}"


_UTC = "(try_cast({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"
_TRANSFERS = "(SELECT DISTINCT * FROM transfers)"
_PARSED = f"""(SELECT account_id, market, {_UTC.format(c='effective_at')} AS effective,
  CAST({_UTC.format(c='effective_at')} AS DATE) AS day,
  try_cast(payment AS DECIMAL(38,18)) AS pv, rate FROM funding_payments)"""

MONTHLY_FEES_SQL = _fill_ctes() + """
SELECT account_id, CAST(date_trunc('month', created) AS DATE) AS month, liquidity, count(*) AS fills,
  CAST(coalesce(sum(fee) FILTER (WHERE fee > 0), 0) AS DECIMAL(38,18)) AS charged,
  CAST(coalesce(sum(-fee) FILTER (WHERE fee < 0), 0) AS DECIMAL(38,18)) AS rebated,
  count(*) FILTER (WHERE fee IS NULL) AS null_fees
FROM valid_fills GROUP BY ALL"""

FUNDING_BY_MARKET_MONTH_SQL = f"""
SELECT account_id, market, CAST(date_trunc('month', effective) AS DATE) AS month, count(pv) AS payments,
  CAST(coalesce(sum(pv), 0) AS DECIMAL(38,18)) AS net,
  CAST(coalesce(sum(pv) FILTER (WHERE pv < 0), 0) AS DECIMAL(38,18)) AS paid,
  CAST(coalesce(sum(pv) FILTER (WHERE pv > 0), 0) AS DECIMAL(38,18)) AS received,
  count(*) FILTER (WHERE pv IS NULL) AS bad
FROM {_PARSED} WHERE effective IS NOT NULL GROUP BY ALL"""

FUNDING_BY_POSITION_SIDE_SQL = f"""
SELECT account_id, market, CASE sign(position_size) WHEN 1 THEN 'long' WHEN -1 THEN 'short' ELSE 'flat' END AS side,
  count(*) AS payments, CAST(coalesce(sum(payment_value) FILTER (payment_value < 0), 0) AS DECIMAL(38,18)) AS paid,
  CAST(coalesce(sum(payment_value) FILTER (payment_value > 0), 0) AS DECIMAL(38,18)) AS received,
  CAST(sum(payment_value) AS DECIMAL(38,18)) AS net
FROM ({FUNDING_PARSE_SQL}) WHERE status = 'ok' GROUP BY ALL"""

MARKET_FUNDING_RATES_SQL = f"""
SELECT market, day, count(*) AS rows, min(rate) AS min_rate, max(rate) AS max_rate,
  avg(CAST(rate AS DOUBLE)) AS mean_rate, CAST(coalesce(sum(pv), 0) AS DECIMAL(38,18)) AS net_payment
FROM {_PARSED} WHERE effective IS NOT NULL GROUP BY ALL"""

MARKET_DAILY_VOLUME_SQL = _fill_ctes() + """
SELECT market, CAST(created AS DATE) AS day, count(*) AS fills, count(DISTINCT account_id) AS traders,
  CAST(sum(size) AS DECIMAL(30,10)) AS volume, CAST(sum(size * price) AS DECIMAL(38,18)) AS notional,
  count(*) FILTER (WHERE side = 'Buy') AS buy_fills,
  count(*) FILTER (WHERE type = 'LIQUIDATED') AS liquidations
FROM valid_fills GROUP BY ALL"""

TOP_ACCOUNTS_BY_NOTIONAL_SQL = _fill_ctes() + """
, per AS (SELECT CAST(date_trunc('month', created) AS DATE) AS month, account_id,
            CAST(sum(size * price) AS DECIMAL(38,18)) AS notional, count(*) AS fills
          FROM valid_fills GROUP BY ALL)
SELECT month, CAST(rank AS INTEGER) AS rank, account_id, notional, fills FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY notional DESC, account_id) AS rank FROM per)
WHERE rank <= 10"""

APPROX_DAILY_TRADERS_SQL = _fill_ctes() + """
SELECT market, CAST(created AS DATE) AS day, CAST(count(DISTINCT account_id) AS DOUBLE) AS traders
FROM valid_fills GROUP BY ALL"""

MINUTE_VOLUME_SQL = _fill_ctes() + """
SELECT market, date_trunc('minute', created) AS minute, count(*) AS fills,
  CAST(sum(size) AS DECIMAL(30,10)) AS size_sum, CAST(sum(size * price) AS DECIMAL(38,18)) AS notional
FROM valid_fills WHERE epoch_us(ingested_at) - epoch_us(created) <= 600000000 GROUP BY ALL"""

DEPOSIT_SWAP_SUMMARY_SQL = f"""
SELECT account_id, debit_asset AS sent_currency, count(*) AS swaps,
  CAST(sum(debit_amount) AS DECIMAL(38,18)) AS sent, CAST(sum(credit_amount) AS DECIMAL(38,18)) AS received,
  min({_UTC.format(c='created_at')}) AS first, max({_UTC.format(c='created_at')}) AS last
FROM {_TRANSFERS} WHERE debit_asset IS DISTINCT FROM 'USDC' GROUP BY ALL"""

UNCONFIRMED_TRANSFERS_SQL = f"""
SELECT account_id, status, count(*) AS transfers, CAST(sum(debit_amount) AS DECIMAL(38,18)) AS debit_total,
  min({_UTC.format(c='created_at')}) AS oldest, max({_UTC.format(c='created_at')}) AS newest
FROM {_TRANSFERS} WHERE status IS DISTINCT FROM 'CONFIRMED' GROUP BY ALL"""

WITHDRAWAL_FEE_GAP_SQL = f"""
SELECT account_id, CAST(date_trunc('month', {_UTC.format(c='created_at')}) AS DATE) AS month,
  count(*) AS withdrawals, CAST(sum(debit_amount - credit_amount) AS DECIMAL(38,18)) AS gap
FROM {_TRANSFERS}
WHERE type IN ('FAST_WITHDRAWAL', 'WITHDRAWAL') AND debit_amount IS NOT NULL AND credit_amount IS NOT NULL
  AND coalesce(debit_asset, 'USDC') = 'USDC' AND coalesce(credit_asset, 'USDC') = 'USDC'
GROUP BY ALL"""

SHARED_TX_HASHES_SQL = f"""
SELECT transaction_hash, count(*) AS transfers, count(DISTINCT account_id) AS accounts,
  CAST(sum(debit_amount) AS DECIMAL(38,18)) AS total_debit
FROM {_TRANSFERS} WHERE transaction_hash IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

LARGE_WITHDRAWALS_SQL = f"""
SELECT transfer_id, account_id, {_UTC.format(c='created_at')} AS created, type, debit_amount,
  nullif(to_address, '') AS to_address,
  CAST(floor((epoch_us(ingested_at) - epoch_us({_UTC.format(c='created_at')})) / 1000000) AS BIGINT) AS delay
FROM {_TRANSFERS}
WHERE type IN ('FAST_WITHDRAWAL', 'WITHDRAWAL') AND debit_asset = 'USDC' AND debit_amount >= 10000"""

DUPLICATE_LANDINGS_SQL = """
WITH f AS (SELECT account_id, fill_id, count(*) AS n FROM fills GROUP BY ALL),
t AS (SELECT account_id, transfer_id, count(*) AS n FROM transfers GROUP BY ALL),
p AS (SELECT account_id, market, effective_at, payment, rate, position_size, price, count(*) AS n
       FROM funding_payments GROUP BY ALL),
u AS (
  SELECT 'fills' AS source, account_id, sum(n) AS rows, sum(n) - count(*) AS copies,
         count(*) FILTER (WHERE n > 1) AS ids FROM f GROUP BY account_id
  UNION ALL SELECT 'transfers', account_id, sum(n), sum(n) - count(*), count(*) FILTER (WHERE n > 1)
    FROM t GROUP BY account_id
  UNION ALL SELECT 'funding_payments', account_id, sum(n), sum(n) - count(*), count(*) FILTER (WHERE n > 1)
    FROM p GROUP BY account_id)
SELECT source, account_id, CAST(rows AS BIGINT) AS rows, CAST(copies AS BIGINT) AS copies, ids
FROM u WHERE copies > 0"""

SEQ_TIME_DISORDER_SQL = _fill_ctes() + """
, o AS (SELECT fill_id, account_id, seq, created,
          lag(fill_id) OVER w AS prev_fill_id, lag(created) OVER w AS prev_created
        FROM valid_fills WINDOW w AS (PARTITION BY account_id ORDER BY seq, fill_id))
SELECT * FROM o WHERE created < prev_created"""

LATE_FILLS_REPORT_SQL = _fill_ctes() + """
, late AS (SELECT * FROM valid_fills WHERE epoch_us(ingested_at) - epoch_us(created) > 3600000000)
SELECT l.fill_id, l.account_id, l.market, l.created, l.ingested_at AT TIME ZONE 'UTC' AS ingested_at,
  CAST(floor((epoch_us(l.ingested_at) - epoch_us(l.created)) / 1000000) AS BIGINT) AS lag_seconds,
  (SELECT count(*) FROM valid_fills o WHERE o.account_id = l.account_id AND o.market = l.market
     AND o.seq > l.seq AND o.ingested_at < l.ingested_at) AS later_fills
FROM late l"""

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'fills' AS source, 'account_id' AS "column", CAST(account_id AS VARCHAR) AS value FROM fills
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'transfers', 'account_id', CAST(account_id AS VARCHAR) FROM transfers
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'funding_payments', 'account_id', CAST(account_id AS VARCHAR) FROM funding_payments
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'export_files', 'account_id', CAST(account_id AS VARCHAR) FROM export_files
    WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'fills', 'market', market FROM fills
    WHERE market IS NOT NULL AND market NOT IN (SELECT market FROM markets)
  UNION ALL SELECT 'funding_payments', 'market', market FROM funding_payments
    WHERE market IS NOT NULL AND market NOT IN (SELECT market FROM markets))
SELECT source, "column", value, count(*) AS rows FROM refs GROUP BY ALL"""

ACCOUNT_ACTIVITY_SPAN_SQL = _fill_ctes() + f"""
, acts AS (
  SELECT account_id, created AS t, 0 AS k FROM valid_fills
  UNION ALL SELECT account_id, {_UTC.format(c='created_at')}, 1 FROM {_TRANSFERS}
  UNION ALL SELECT account_id, effective, 2 FROM {_PARSED} WHERE effective IS NOT NULL)
SELECT a.account_id, min(t) AS first_activity, max(t) AS last_activity,
  count(DISTINCT CAST(t AS DATE)) AS active_days,
  count(*) FILTER (WHERE k = 0) AS fills, count(*) FILTER (WHERE k = 1) AS transfers,
  count(*) FILTER (WHERE k = 2) AS funding_rows
FROM accounts a LEFT JOIN acts USING (account_id) GROUP BY a.account_id"""

APPROX_TOP_PAIRS_SQL = _fill_ctes() + """
, w AS (SELECT pair, sum(abs(total)) AS w FROM trade_rows GROUP BY pair)
SELECT pair, CAST(w AS DOUBLE) AS weight, CAST(w AS DOUBLE) / CAST(sum(w) OVER () AS DOUBLE) AS share
FROM w ORDER BY w DESC, pair LIMIT 10"""

_LEDGER_UNION = """
, tl AS (SELECT DISTINCT transfer_id, account_id,
           date_trunc('minute', try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS date, debit_asset,
           CASE WHEN type = 'FAST_WITHDRAWAL' THEN -debit_amount ELSE debit_amount END AS amount
         FROM transfers),
fd AS (SELECT account_id, CAST(try_cast(effective_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(round_even(coalesce(sum(try_cast(payment AS DECIMAL(38,18))), 0), 10) AS DECIMAL(38,18)) AS amount
       FROM funding_payments GROUP BY ALL HAVING day IS NOT NULL)"""

DAILY_CASH_FLOW_SQL = _fill_ctes() + _LEDGER_UNION + """,
u AS (
  SELECT account_id, CAST(date AS DATE) AS day, amount AS tr, NULL AS fu, NULL AS td, NULL AS fe
    FROM tl WHERE debit_asset = 'USDC'
  UNION ALL SELECT account_id, day, NULL, amount, NULL, NULL FROM fd
  UNION ALL SELECT account_id, CAST(date AS DATE), NULL, NULL, -total, fee_amount FROM trade_rows)
SELECT account_id, day,
  CAST(coalesce(sum(tr), 0) AS DECIMAL(38,18)) AS transfers, CAST(coalesce(sum(fu), 0) AS DECIMAL(38,18)) AS funding,
  CAST(coalesce(sum(td), 0) AS DECIMAL(38,18)) AS trading, CAST(coalesce(sum(fe), 0) AS DECIMAL(38,18)) AS fees,
  CAST(coalesce(sum(tr), 0) + coalesce(sum(fu), 0) + coalesce(sum(td), 0) + coalesce(sum(fe), 0)
       AS DECIMAL(38,18)) AS net
FROM u GROUP BY ALL"""


def _yearly_sql() -> str:
    from marginbook.operators.loans import _ctes as loan_ctes

    return loan_ctes() + _LEDGER_UNION + """,
u AS (
  SELECT account_id, year(date) AS year, CASE WHEN debit_asset = 'USDC' AND amount > 0 THEN amount END AS dep,
    CASE WHEN debit_asset = 'USDC' AND amount < 0 THEN amount END AS wd, NULL AS fu, NULL AS td, NULL AS fe,
    0 AS ul, 0 AS cl FROM tl
  UNION ALL SELECT account_id, year(day), NULL, NULL, amount, NULL, NULL, 0, 0 FROM fd
  UNION ALL SELECT account_id, year(date), NULL, NULL, NULL, -total, fee_amount, 0, 0 FROM trade_rows
  UNION ALL SELECT account_id, year(date), NULL, NULL, NULL, NULL, NULL,
    CASE WHEN side = 'long' AND label = 'Margin Loan' THEN 1 ELSE 0 END,
    CASE WHEN side = 'short' AND label = 'Margin Loan' THEN 1 ELSE 0 END FROM ev)
SELECT account_id, CAST(year AS INTEGER) AS year,
  CAST(coalesce(sum(dep), 0) AS DECIMAL(38,18)) AS deposits, CAST(coalesce(sum(wd), 0) AS DECIMAL(38,18)) AS withdrawals,
  CAST(coalesce(sum(fu), 0) AS DECIMAL(38,18)) AS funding, CAST(coalesce(sum(td), 0) AS DECIMAL(38,18)) AS trading,
  CAST(coalesce(sum(fe), 0) AS DECIMAL(38,18)) AS fees, CAST(sum(ul) AS BIGINT) AS usdc_loans,
  CAST(sum(cl) AS BIGINT) AS crypto_loans
FROM u GROUP BY ALL"""


YEARLY_STATEMENT_SQL = _yearly_sql()
