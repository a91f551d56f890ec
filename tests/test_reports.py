"""Reports without reference SQL, checked against brute-force readings of the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from marginbook import jobs


def test_linked_accounts_are_connected_components(spark, sf01):
    rows = jobs.clean_transfers(spark, sf01).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        for token in (("h", r["transaction_hash"]), ("a", r["to_address"]), ("a", r["from_address"])):
            if token[1] is None:
                continue
            if token in owner:
                a, b = find(owner[token]), find(r["account_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[token] = r["account_id"]
                find(r["account_id"])
    groups = defaultdict(set)
    for acc in parent:
        groups[find(acc)].add(acc)
    want = {acc: (min(g), len(g)) for g in groups.values() if len(g) > 1 for acc in g}
    got = {r["account_id"]: (r["group_id"], r["size"]) for r in jobs.linked_accounts(spark, sf01).collect()}
    assert got == want


def test_notional_quantiles_within_rank_error(spark, sf01):
    fills = jobs.clean_fills(spark, sf01).select("market", (F.col("size") * F.col("price")).alias("n"))
    by_market = defaultdict(list)
    for r in fills.collect():
        by_market[r["market"]].append(float(r["n"]))
    for r in jobs.approx_notional_quantiles(spark, sf01).collect():
        values = by_market[r["market"]]
        assert r["fills"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in values if x <= v) / len(values)
            above = sum(1 for x in values if x >= v) / len(values)
            assert v in values
            assert below >= q - 0.01 and above >= 1 - q - 0.01


def test_audit_sample_keeps_whole_blocks(spark, sf01):
    audit = jobs.position_audit(spark, sf01)
    sample = jobs.audit_block_sample(spark, sf01)
    owner = F.when(F.col("fill_id").isNull(), F.col("block") - 1).otherwise(F.col("block"))
    blocks = audit.where(F.col("fill_id").isNotNull()).select("account_id", "pair_key", "block").distinct()
    n = blocks.count()
    kept = sample.select("account_id", "pair_key", owner.alias("block")).distinct()
    k = kept.count()
    assert abs(k - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    cols = sample.columns
    full = audit.select(*cols, owner.alias("_o")).join(
        kept.withColumnRenamed("block", "_o"), ["account_id", "pair_key", "_o"]).select(*cols)
    assert full.exceptAll(sample).count() == 0 and sample.exceptAll(full).count() == 0


def test_order_rollup_matches_python(spark, sf001):
    fills = jobs.clean_fills(spark, sf001).collect()
    orders = defaultdict(list)
    for r in fills:
        orders[r["order_id"]].append(r)
    got = {r["order_id"]: r for r in jobs.order_fill_rollup(spark, sf001).collect()}
    assert set(got) == set(orders)
    for oid, rs in orders.items():
        first = min(rs, key=lambda r: (r["seq"], r["fill_id"]))
        size = sum(r["size"] for r in rs)
        notional = sum(r["size"] * r["price"] for r in rs)
        g = got[oid]
        assert g["account_id"] == first["account_id"] and g["market"] == first["market"]
        assert g["fills"] == len(rs) and g["size"] == size and g["notional"] == notional
        assert g["avg_price"] == (notional / size).quantize(Decimal("1e-8"), rounding=ROUND_HALF_EVEN)
        assert g["fees"] == sum((r["fee"] for r in rs if r["fee"] is not None), Decimal(0))
        assert g["mixed_sides"] == (len({r["side"] for r in rs}) > 1)
