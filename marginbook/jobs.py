"""Named jobs over a folder of account tables: each takes ``(spark, folder)``.

``folder`` holds one parquet table per name (``fills.parquet``,
``transfers.parquet``, ...). Every job reads what it needs, runs lazily and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators import (approx, balances, cleaning, debts, graph, ledgers, loans, lots, positions,
                                  reconcile, reports, restated, slicing)
from marginbook.plans import audit_archive, csv_lines, export, lookup
from marginbook.plans.named_files import FILE
from marginbook.session import checkpoint_root, ensure_utc, scratch_path
from marginbook.sources import export_files
from marginbook.sources import tables as T


def _positioned(spark: SparkSession, folder: str) -> DataFrame:
    return positions.positioned_fills(T.fills(ensure_utc(spark), folder))


def _block_stats(spark: SparkSession, folder: str) -> DataFrame:
    return loans.block_stats(_positioned(spark, folder))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return loans.loan_events(_block_stats(spark, folder))


# Validation -----------------------------------------------------------------

def clean_fills(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_fills(T.fills(ensure_utc(spark), folder)).select(*cleaning.CLEAN_FILL_COLUMNS)


def fill_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_quarantine(T.fills(ensure_utc(spark), folder))


def clean_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transfers(T.transfers(ensure_utc(spark), folder))


def funding_parse(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.funding_parse(T.funding_payments(ensure_utc(spark), folder))


# Ledgers --------------------------------------------------------------------

def transfer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.transfer_ledger(T.transfers(ensure_utc(spark), folder))


def deposit_swaps(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.deposit_swaps(T.transfers(ensure_utc(spark), folder))


def daily_funding(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.daily_funding(T.funding_payments(ensure_utc(spark), folder))


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledgers.trade_ledger(T.fills(ensure_utc(spark), folder))


# Positions and loans ----------------------------------------------------------

def running_position(spark: SparkSession, folder: str) -> DataFrame:
    return positions.running_position(_positioned(spark, folder))


def position_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return positions.position_blocks(_positioned(spark, folder))


def position_audit(spark: SparkSession, folder: str) -> DataFrame:
    return positions.position_audit(_positioned(spark, folder))


def long_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loans.long_loan_summary(_block_stats(spark, folder))


def short_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loans.short_loan_summary(_block_stats(spark, folder))


def loan_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder)


def usdc_loans(spark: SparkSession, folder: str) -> DataFrame:
    return loans.usdc_loans(_events(spark, folder))


def crypto_loans(spark: SparkSession, folder: str) -> DataFrame:
    return loans.crypto_loans(_events(spark, folder))


def net_loans(spark: SparkSession, folder: str) -> DataFrame:
    return debts.net_loans(_events(spark, folder))


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    return loans.open_positions(_block_stats(spark, folder))


def positions_as_of(spark: SparkSession, folder: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    return positions.positions_as_of(_positioned(spark, folder), as_of)


def block_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    return loans.block_cash_flow(_block_stats(spark, folder))


def account_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loans.account_pair_summary(_block_stats(spark, folder))


def account_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return loans.account_pairs(_block_stats(spark, folder))


def block_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return loans.block_duration_stats(_block_stats(spark, folder))


def liquidation_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return loans.liquidation_blocks(_block_stats(spark, folder))


def loan_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return loans.loan_overlaps(_block_stats(spark, folder))


def loan_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return loans.loan_monthly_totals(_events(spark, folder))


def outstanding_loans_daily(spark: SparkSession, folder: str) -> DataFrame:
    return loans.outstanding_loans_daily(_block_stats(spark, folder))


# Reports ----------------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_fills(T.fills(ensure_utc(spark), folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.funding_parse(T.funding_payments(ensure_utc(spark), folder))


def monthly_fees(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_fees(_clean(spark, folder))


def funding_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_market_month(_parsed(spark, folder))


def market_funding_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_funding_rates(_parsed(spark, folder))


def daily_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    return reports.daily_cash_flow(ledgers.transfer_ledger(T.transfers(spark, folder)),
                                   ledgers.daily_funding(T.funding_payments(spark, folder)),
                                   ledgers.trade_ledger(T.fills(spark, folder)))


def market_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.market_daily_volume(_clean(spark, folder))


def top_accounts_by_notional(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_accounts_by_notional(_clean(spark, folder))


def order_fill_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_fill_rollup(_clean(spark, folder))


def deposit_swap_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.deposit_swap_summary(ledgers.deposit_swaps(T.transfers(ensure_utc(spark), folder)))


def account_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    return reports.account_activity_span(T.accounts(spark, folder), _clean(spark, folder),
                                         cleaning.clean_transfers(T.transfers(spark, folder)),
                                         _parsed(spark, folder))


def yearly_statement(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    positioned = _positioned(spark, folder)
    return reports.yearly_statement(
        ledgers.transfer_ledger(T.transfers(spark, folder)),
        ledgers.daily_funding(T.funding_payments(spark, folder)),
        positioned.select("account_id", "date", "total", "fee_amount"),
        loans.loan_events(loans.block_stats(positioned)))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    return reports.duplicate_landings(T.fills(spark, folder), T.transfers(spark, folder),
                                      T.funding_payments(spark, folder))


def shared_tx_hashes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_tx_hashes(T.transfers(ensure_utc(spark), folder))


def unconfirmed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unconfirmed_transfers(T.transfers(ensure_utc(spark), folder))


def withdrawal_fee_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.withdrawal_fee_gap(T.transfers(ensure_utc(spark), folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    return reports.orphan_references(T.fills(spark, folder), T.transfers(spark, folder),
                                     T.funding_payments(spark, folder), T.export_files(spark, folder),
                                     T.accounts(spark, folder), T.markets(spark, folder))


def late_fills_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = T.fills(ensure_utc(spark), folder)
    # Rows per (account, market) in the raw table bound the fills per key.
    bound = raw.groupBy("account_id", "market").count().agg(F.max("count")).first()[0] or 1
    return reports.late_fills_report(_positioned(spark, folder), max_key_rows=bound)


def seq_time_disorder(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seq_time_disorder(_clean(spark, folder))


def funding_without_position(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.funding_without_position(_parsed(spark, folder), _positioned(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    checkpoint_root(spark)
    return graph.linked_accounts(cleaning.clean_transfers(T.transfers(spark, folder)))


def approx_daily_traders(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_traders(_clean(spark, folder))


def approx_notional_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_notional_quantiles(_clean(spark, folder))


def approx_top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_pairs(ledgers.trade_ledger(T.fills(ensure_utc(spark), folder)))


def audit_block_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.audit_block_sample(positions.position_audit(_positioned(spark, folder)))


# Gains, balances and corrections --------------------------------------------------

def fifo_gains(spark: SparkSession, folder: str) -> DataFrame:
    return lots.fifo_gains(T.fills(ensure_utc(spark), folder))


def realised_pnl_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return loans.realised_pnl_by_year(_block_stats(spark, folder))


def funding_by_position_side(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_position_side(funding_parse(spark, folder))


def wallet_balances(spark: SparkSession, folder: str) -> DataFrame:
    spark = ensure_utc(spark)
    return balances.wallet_balances(T.fills(spark, folder), T.transfers(spark, folder),
                                    T.funding_payments(spark, folder))


def restated_loans(spark: SparkSession, folder: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    return restated.restated_loans(T.fills(ensure_utc(spark), folder), cutoff)


def uploaded_trade_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Margin loans and repayments from the uploaded trade exports alone."""
    fills = export_files.uploaded_fills(T.export_files(ensure_utc(spark), folder))
    events = loans.loan_events(loans.block_stats(positions.positioned_fills(fills)))
    return events.select("account_id", "pair", "block", "side", *loans.EVENT_COLUMNS[3:])


# Slices and lookups -------------------------------------------------------------

SLICE_START = "2025-03-01"
SLICE_END = "2025-03-31"


def date_slice(spark: SparkSession, folder: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """Every ledger row dated in [start, end] (or undated), keyed by ledger, account and reference."""
    spark = ensure_utc(spark)
    tr = T.transfers(spark, folder)
    positioned = _positioned(spark, folder)
    events = loans.loan_events(loans.block_stats(positioned))
    loan_ref = F.concat_ws("|", "pair", F.col("block").cast("string"), "label")
    parts = [
        ("transfers", ledgers.transfer_ledger(tr), F.col("transfer_id").cast("string"), F.col("date")),
        ("deposit_swaps", ledgers.deposit_swaps(tr), F.col("transfer_id").cast("string"), F.col("date")),
        ("funding", ledgers.daily_funding(T.funding_payments(spark, folder)),
         F.date_format("day", "yyyy-MM-dd"), F.col("day").cast("timestamp")),
        ("trades", positioned, F.col("fill_id").cast("string"), F.col("date")),
        ("usdc_loans", loans.usdc_loans(events), loan_ref, F.col("date")),
        ("crypto_loans", loans.crypto_loans(events), loan_ref, F.col("date")),
    ]
    out = None
    for name, df, ref, date in parts:
        rows = (df.select(F.lit(name).alias("ledger"), "account_id", ref.alias("ref"), date.alias("date"))
                .where(slicing.in_range_or_undated(F.col("date"), start, end)))
        out = rows if out is None else out.unionByName(rows)
    return out


def block_slice(spark: SparkSession, folder: str, start: str = SLICE_START, end: str = SLICE_END,
                keep_single_trade_blocks: bool = False) -> DataFrame:
    return slicing.block_slice(positions.position_audit(_positioned(spark, folder)), start, end,
                               keep_single_trade_blocks=keep_single_trade_blocks)


def run_store_audit(spark: SparkSession, folder: str, root: str) -> str:
    """Store the audit ledgers of all pairs by month in the new folder ``root``."""
    return audit_archive.write_archive(_positioned(spark, folder), root)


def archived_block_slice(spark: SparkSession, folder: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """Store the audit ledgers by month in a fresh folder and cut the slice from the months it covers."""
    root = run_store_audit(spark, folder, _run_folder(spark, "audit"))
    return audit_archive.slice_archive(spark, root, start, end)


def audit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return slicing.audit_by_month(position_audit(spark, folder))


def pair_lookup(spark: SparkSession, folder: str, kind: str = "trade", pair: str | None = None) -> DataFrame:
    fills = T.fills(ensure_utc(spark), folder)
    if pair is not None:  # reaches the scan
        fills = fills.where(F.col("market") == pair.removesuffix("C"))
    return lookup.pair_lookup(positions.positioned_fills(fills), kind, pair)


# Whole exports -------------------------------------------------------------------

def _run_folder(spark: SparkSession, kind: str) -> str:
    import uuid

    return scratch_path(spark, kind, uuid.uuid4().hex)


def run_export(spark: SparkSession, folder: str, out_dir: str) -> str:
    spark = ensure_utc(spark)
    export.export_all(spark, T.fills(spark, folder), T.transfers(spark, folder),
                      T.funding_payments(spark, folder), out_dir)
    return out_dir


def export_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole export into a fresh folder under the checkpoint root and read it back."""
    out_dir = run_export(spark, folder, os.path.join(_run_folder(spark, "exports"), "Output"))
    return export.written_files(spark, out_dir)


def folder_slice(spark: SparkSession, folder: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """Export, slice the export folder to [start, end], and read the slice folder back."""
    out_dir = run_export(spark, folder, os.path.join(_run_folder(spark, "exports"), "Output"))
    sliced = export.folder_slice(spark, out_dir, start, end)
    return export.written_files(spark, sliced)


def tax_import_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledgers as the tax product imports them into a fresh folder and read their lines back."""
    spark = ensure_utc(spark)
    out_dir = _run_folder(spark, "imports")
    csv_lines.write_import_files(T.fills(spark, folder), T.transfers(spark, folder),
                                 T.funding_payments(spark, folder), out_dir)
    return csv_lines.read_lines(spark, out_dir, ["account_id"]).select(
        F.col("account_id").cast("bigint").alias("account_id"),
        F.regexp_replace(FILE, r"\.csv$", "").alias("ledger"), "line_no", "fields")


def uploaded_file_slice(spark: SparkSession, folder: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """Slice every uploaded CSV file to [start, end], write the slices to a fresh folder and list their lines.

    Each slice has the name of its file and lies in a folder named after the
    file's id, which keeps files of equal name apart.
    """
    slices = export_files.file_slices(T.export_files(ensure_utc(spark), folder), start, end)
    whole = slices.withColumn("fields", F.concat(F.array("date_text"), "fields")).withColumnRenamed("file_name", FILE)
    csv_lines.write_lines(whole, ["file_id"], ["line_no"], _run_folder(spark, "slices"))
    return slices.select("file_id", "file_name", "line_no", "date", "fields")


# Uploaded export files -------------------------------------------------------------

def export_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return export_files.export_file_ingest(T.export_files(ensure_utc(spark), folder))


def export_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return export_files.export_file_rejects(T.export_files(ensure_utc(spark), folder))


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return export_files.export_file_inventory(T.export_files(ensure_utc(spark), folder))


def minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_volume(_clean(spark, folder))


def large_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.large_withdrawals(T.transfers(ensure_utc(spark), folder))


def run_import_files_from_csv(spark: SparkSession, trades_csv: str, transfers_csv: str, funding_csv: str,
                              account_id: int, out_dir: str) -> str:
    """From one account's exchange CSV files to the six ledger files that the tax product imports."""
    from marginbook.sources import exchange_csv

    spark = ensure_utc(spark)
    csv_lines.write_import_files(exchange_csv.read_trades(spark, trades_csv, account_id),
                                 exchange_csv.read_transfers(spark, transfers_csv, account_id),
                                 exchange_csv.read_funding(spark, funding_csv, account_id), out_dir)
    return out_dir


def run_export_from_csv(spark: SparkSession, trades_csv: str, transfers_csv: str, funding_csv: str,
                        account_id: int, out_dir: str) -> str:
    """The whole export for one account's exchange CSV files (the exchange's own format)."""
    from marginbook.sources import exchange_csv

    spark = ensure_utc(spark)
    export.export_all(spark, exchange_csv.read_trades(spark, trades_csv, account_id),
                      exchange_csv.read_transfers(spark, transfers_csv, account_id),
                      exchange_csv.read_funding(spark, funding_csv, account_id), out_dir)
    return out_dir
