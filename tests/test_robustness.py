"""Long chains, sums with many decimals, odd white space and runs that died midway."""

from decimal import Decimal

from pyspark.sql import functions as F

from marginbook.functions import money as M
from marginbook.operators.cleaning import normalise_side
from marginbook.operators.graph import connected_components
from marginbook.operators.scan import _shifted
from marginbook.plans.keyed_table import KeyedTable


def test_a_long_chain_is_one_component(spark):
    chain = [((i * 7919) % 1009, ((i + 1) * 7919) % 1009) for i in range(1000)]
    rows = connected_components(spark.createDataFrame([*chain, (5000, 5001), (6000, 6000)], "a long, b long")).collect()
    nodes = {n for pair in chain for n in pair}
    assert {r["node"]: r["component"] for r in rows} == {**dict.fromkeys(nodes, min(nodes)), 5000: 5000, 5001: 5000}
    assert len(rows) == len(nodes) + 2


def test_sums_keep_all_eighteen_places(spark):
    a, b = Decimal("1.000000010100000001"), Decimal("-0.000000000000000002")
    row = spark.createDataFrame([(a, b)], "x decimal(38,18), _off_x decimal(38,18)").select(
        (M.exact("x") + M.exact("_off_x")).cast(M.MONEY).alias("sum"),
        _shifted("x", spark.createDataFrame([], "x decimal(38,18)").schema["x"].dataType).alias("shifted")).first()
    assert row["sum"] == row["shifted"] == a + b


def test_sides_may_have_any_white_space_around(spark):
    rows = spark.createDataFrame([("\tbuy\n",), (" SELL ",), ("b uy",)], "s string").select(normalise_side(F.col("s")))
    assert [r[0] for r in rows.collect()] == ["Buy", "Sell", None]


def test_a_batch_that_died_between_delete_and_rename_loses_nothing(spark, tmp_folder, monkeypatch):
    table = KeyedTable(spark, tmp_folder + "/t", ["k"], buckets=2)
    table.upsert(spark.createDataFrame([(i, "old") for i in range(20)], "k long, v string"), "1")
    monkeypatch.setattr(table, "_drop_staging", lambda stage: None)
    new = spark.createDataFrame([(3, "new")], "k long, v string")
    table.upsert(new, "2")
    monkeypatch.undo()
    # The state such a run leaves: a complete stage, no mark, and a bucket gone.
    jvm, fs = table._fs()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    bucket = spark.read.parquet(table.data_path).where("k = 3").select("_bucket").first()[0]
    fs.delete(hadoop_path(table._marker("2")), False)
    fs.delete(hadoop_path(f"{table.data_path}/_bucket={bucket}"), True)
    KeyedTable(spark, tmp_folder + "/t", ["k"], buckets=2).upsert(new, "2")
    rows = {r["k"]: r["v"] for r in table.read().collect()}
    assert rows == {i: "new" if i == 3 else "old" for i in range(20)}
