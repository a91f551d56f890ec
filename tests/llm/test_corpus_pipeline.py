"""The whole pipeline on a small invented corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = ("time year people way day man thing woman life child world school state family student group country problem hand "
         "part place case week company system program question work government number night point home water room").split()


def test_run_drops_what_each_stage_is_for_and_keeps_the_rest(spark, tmp_folder):
    dice = random.Random(8)

    def prose(n):
        return " ".join(dice.choice(WORDS) for _ in range(n))

    item = prose(40)
    clean = {i: prose(120) for i in range(60)}
    texts = {**clean, 100: "12 + 7 = 19", 101: None, 102: clean[3], 103: prose(30) + " " + item + " " + prose(30)}
    rows = [(i, t, "en", f"site{i % 9}", len(t or ""), "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, bits string") \
        .write.parquet(os.path.join(tmp_folder, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_folder, "benchmark.parquet"))
    kept = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, tmp_folder).collect()}
    assert set(kept) == set(clean)
    assert all(100 <= n <= 400 for n in kept.values())


def test_texts_are_not_shuffled_to_find_the_few_contaminated_documents(spark, tmp_folder):
    dice = random.Random(9)
    texts = [" ".join(dice.choice(WORDS) for _ in range(60)) for _ in range(20)]
    spark.createDataFrame([(1, texts[4])], "item_id long, text string").write.parquet(os.path.join(tmp_folder, "benchmark.parquet"))
    spark.createDataFrame([(i, t, f"site{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string") \
        .write.parquet(os.path.join(tmp_folder, "documents.parquet"))
    kept = corpus_pipeline.remove_benchmark_texts(spark, spark.read.parquet(os.path.join(tmp_folder, "documents.parquet")), tmp_folder)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert {r["doc_id"] for r in kept.collect()} == set(range(20)) - {4}
