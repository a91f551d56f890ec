"""Reference SQL for DuckDB, by query name, over views named like the tables.

Each statement restates a query's rules independently of the Spark plan; the
tests run both and compare.
"""

from __future__ import annotations

from marginbook.operators import (balances, cleaning, debts, ledgers, loans, lots, positions, reconcile, reports,
                                  restated)


def oracle_queries() -> dict[str, str]:
    return {
        "clean_fills": cleaning.CLEAN_FILLS_SQL,
        "fill_quarantine": cleaning.FILL_QUARANTINE_SQL,
        "clean_transfers": cleaning.CLEAN_TRANSFERS_SQL,
        "funding_parse": cleaning.FUNDING_PARSE_SQL,
        "transfer_ledger": ledgers.TRANSFER_LEDGER_SQL,
        "deposit_swaps": ledgers.DEPOSIT_SWAPS_SQL,
        "daily_funding": ledgers.DAILY_FUNDING_SQL,
        "trade_ledger": positions.TRADE_LEDGER_SQL,
        "running_position": positions.RUNNING_POSITION_SQL,
        "position_blocks": positions.POSITION_BLOCKS_SQL,
        "long_loan_summary": loans.LONG_LOAN_SUMMARY_SQL,
        "short_loan_summary": loans.SHORT_LOAN_SUMMARY_SQL,
        "loan_events": loans.LOAN_EVENTS_SQL,
        "usdc_loans": loans.USDC_LOANS_SQL,
        "crypto_loans": loans.CRYPTO_LOANS_SQL,
        "net_loans": debts.NET_LOANS_SQL,
        "open_positions": loans.OPEN_POSITIONS_SQL,
        "block_cash_flow": loans.BLOCK_CASH_FLOW_SQL,
        "account_pair_summary": loans.ACCOUNT_PAIR_SUMMARY_SQL,
        "account_pairs": loans.ACCOUNT_PAIRS_SQL,
        "block_duration_stats": loans.BLOCK_DURATION_STATS_SQL,
        "liquidation_blocks": loans.LIQUIDATION_BLOCKS_SQL,
        "loan_overlaps": loans.LOAN_OVERLAPS_SQL,
        "loan_monthly_totals": loans.LOAN_MONTHLY_TOTALS_SQL,
        "outstanding_loans_daily": loans.OUTSTANDING_LOANS_DAILY_SQL,
        "positions_as_of": loans.POSITIONS_AS_OF_SQL,
        "monthly_fees": reports.MONTHLY_FEES_SQL,
        "funding_by_market_month": reports.FUNDING_BY_MARKET_MONTH_SQL,
        "market_funding_rates": reports.MARKET_FUNDING_RATES_SQL,
        "market_daily_volume": reports.MARKET_DAILY_VOLUME_SQL,
        "top_accounts_by_notional": reports.TOP_ACCOUNTS_BY_NOTIONAL_SQL,
        "approx_daily_traders": reports.APPROX_DAILY_TRADERS_SQL,
        "minute_volume": reports.MINUTE_VOLUME_SQL,
        "deposit_swap_summary": reports.DEPOSIT_SWAP_SUMMARY_SQL,
        "unconfirmed_transfers": reports.UNCONFIRMED_TRANSFERS_SQL,
        "withdrawal_fee_gap": reports.WITHDRAWAL_FEE_GAP_SQL,
        "shared_tx_hashes": reports.SHARED_TX_HASHES_SQL,
        "large_withdrawals": reports.LARGE_WITHDRAWALS_SQL,
        "duplicate_landings": reports.DUPLICATE_LANDINGS_SQL,
        "seq_time_disorder": reports.SEQ_TIME_DISORDER_SQL,
        "late_fills_report": reports.LATE_FILLS_REPORT_SQL,
        "orphan_references": reports.ORPHAN_REFERENCES_SQL,
        "account_activity_span": reports.ACCOUNT_ACTIVITY_SPAN_SQL,
        "approx_top_pairs": reports.APPROX_TOP_PAIRS_SQL,
        "daily_cash_flow": reports.DAILY_CASH_FLOW_SQL,
        "yearly_statement": reports.YEARLY_STATEMENT_SQL,
        "fifo_gains": lots.FIFO_GAINS_SQL,
        "realised_pnl_by_year": loans.REALISED_PNL_BY_YEAR_SQL,
        "funding_by_position_side": reports.FUNDING_BY_POSITION_SIDE_SQL,
        "wallet_balances": balances.WALLET_BALANCES_SQL,
        "restated_loans": restated.RESTATED_LOANS_SQL,
        "funding_without_position": reconcile.FUNDING_WITHOUT_POSITION_SQL,
    }
