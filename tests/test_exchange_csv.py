"""Reading the exchange's CSV exports from disk: header binding, CRLF, quotes, file order."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from marginbook.operators import loans, positions
from marginbook.sources import exchange_csv
from tests.fixtures import TRADES


def test_trades_file_newest_first_gives_the_worked_loans(spark, tmp_folder):
    # The worked example written as an export: newest first, CRLF, quoted,
    # columns in a different order, no final newline.
    lines = ['"side","size","price","fee","createdAt","market","liquidity","type"']
    for seq, created, market, side, size, price, fee in reversed(TRADES):
        lines.append(f'"{side}","{size}","{price}","{fee}","{created}","{market}","TAKER","LIMIT"')
    path = os.path.join(tmp_folder, "Trades.csv")
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(lines))
    fills = exchange_csv.read_trades(spark, path, 7)
    got = sorted((r["seq"], r["created_at"]) for r in fills.collect())
    assert [c for _, c in got] == [t[1] for t in TRADES]
    events = loans.loan_events(loans.block_stats(positions.positioned_fills(fills)))
    usdc = [r for r in loans.usdc_loans(events).collect() if r["label"] == "Margin Loan"]
    assert sorted(r["received_amount"] for r in usdc) == [D("1300"), D("2400"), D("6200")]


def test_transfers_file(spark, tmp_folder):
    # Made-up transfers in the export's layout, with blank addresses as "".
    text = ('"createdAt","type","debitAsset","creditAsset","debitAmount","creditAmount","transactionHash",'
            '"status","confirmedAt","fromAddress","toAddress"\r\n'
            '"2023-05-04T10:20:59.999Z","FAST_WITHDRAWAL","USDC","USDC","500.25","495","0xaa","CONFIRMED",'
            '"2023-05-04T10:25:00.000Z","0xf1","0xt1"\r\n'
            '"2023-05-02T08:30:15.250Z","DEPOSIT","ETH","USDC","2","3700","0xcc","CONFIRMED",'
            '"2023-05-02T08:31:00.000Z","",""')
    path = os.path.join(tmp_folder, "Transfers.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    rows = sorted(exchange_csv.read_transfers(spark, path, 7).collect(), key=lambda r: r["seq"])
    assert [r["type"] for r in rows] == ["DEPOSIT", "FAST_WITHDRAWAL"]
    assert rows[1]["debit_amount"] == D("500.25") and isinstance(rows[1]["ingested_at"], dt.datetime)


def test_split_trades_file_keeps_every_fill_in_order(spark, tmp_folder):
    head = "createdAt,market,side,size,price,fee,liquidity,type"
    lines = [f"{created},{market},{side},{size},{price},{fee},TAKER,LIMIT"
             for _, created, market, side, size, price, fee in reversed(TRADES)]
    for name, part in (("a.csv", lines[:5]), ("b.csv", lines[5:])):
        with open(os.path.join(tmp_folder, name), "w") as fh:
            fh.write("\n".join([head, *part]))
    fills = exchange_csv.read_trades(spark, tmp_folder, 7)
    rows = sorted(fills.collect(), key=lambda r: (r["seq"], r["fill_id"]))
    assert [r["created_at"] for r in rows] == [t[1] for t in TRADES]
    assert len({r["fill_id"] for r in rows}) == len(TRADES)


def test_fills_of_one_instant_run_from_the_last_line_up(spark, tmp_folder):
    path = os.path.join(tmp_folder, "Trades.csv")
    with open(path, "w") as fh:
        fh.write("createdAt,market,side,size,price,fee,liquidity,type\n" + "".join(
            f"2024-01-01T00:00:00.000Z,BTC-USD,BUY,{n},1,0,TAKER,LIMIT\n" for n in range(12, 0, -1)))
    rows = sorted(exchange_csv.read_trades(spark, path, 7).collect(), key=lambda r: (r["seq"], r["fill_id"]))
    assert [int(r["size"]) for r in rows] == list(range(1, 13))
