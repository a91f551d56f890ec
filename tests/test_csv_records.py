"""Records with line breaks in quoted fields survive, also as Python's csv module reads them."""

from __future__ import annotations

import csv
import glob
import os
import random

from marginbook import jobs
from marginbook.sources import csv_records, exchange_csv


def test_texts_come_back_character_for_character(spark, tmp_folder):
    dice = random.Random(4)
    texts = ["a\nb", "a\r\nb", "a\rb", '"', '""', 'x"\n,"y', "\\", '\\"', "a\\\n", "  pad\t ", "\n", "\r", ",", "é 漢", "#", "x" * 200_000]
    texts += ["".join(dice.choice('ab",\n\r\\ #\t') for _ in range(dice.randint(1, 30))) for _ in range(400)]
    rows = [(i, t, t[::-1]) for i, t in enumerate(texts)] + [(1000, None, ""), (1001, "", None)]
    schema = "n long, a string, b string"
    out = os.path.join(tmp_folder, "csv")
    csv_records.write_records(spark.createDataFrame(rows, schema).repartition(3), out)
    got = {r["n"]: tuple(r)[1:] for r in csv_records.read_records(spark, out, schema).collect()}
    assert got == {n: (a or None, b or None) for n, a, b in rows}
    plain = {}
    csv.field_size_limit(1 << 20)
    for path in glob.glob(f"{out}/part-*"):
        with open(path, newline="", encoding="utf-8") as fh:
            plain.update({int(r["n"]): (r["a"] or None, r["b"] or None) for r in csv.DictReader(fh)})
    assert plain == got


def test_exchange_file_with_a_line_break_in_a_field(spark, tmp_folder):
    # Made-up export; the type of the first trade is quoted and holds a line break.
    path = os.path.join(tmp_folder, "Trades.csv")
    for end in ("\n", "\r\n"):
        with open(path, "w", newline="") as fh:
            fh.write(end.join(["createdAt,market,side,size,price,fee,liquidity,type",
                               '2025-01-01T10:00:00.000Z,BTC-USD,BUY,1,100,0,TAKER,"LIM\nIT"',
                               "2025-01-01T09:00:00.000Z,BTC-USD,SELL,1,100,0,TAKER,LIMIT", ""]))
        rows = exchange_csv.read_trades(spark, path, 7).orderBy("seq").collect()
        assert [(r["side"], r["type"]) for r in rows] == [("SELL", "LIMIT"), ("BUY", "LIM\nIT")]


def test_lookup_of_one_pair_filters_the_scan(spark, sf001):
    one = jobs.pair_lookup(spark, sf001, "trade", "ARX-USDC")
    assert "EqualTo(market,ARX-USD)" in one._jdf.queryExecution().toString()
    assert one.count() == jobs.pair_lookup(spark, sf001).where("pair_key = 'ARX-USDC'").count() > 0
