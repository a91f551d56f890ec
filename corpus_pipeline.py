"""Corpus preparation: from raw documents to tokenised ones, stage by stage.

Every stage is a function of (spark, docs, folder). It reads the documents its
predecessor kept, and its result is written before the next stage starts, so a
failed run can resume from the last finished stage. ``folder`` holds the
benchmark table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.llm import byte_bpe, decontamination, language_id, line_dedup, near_dedup
from marginbook.llm.frames import documents, free_name
from marginbook.session import checkpoint_root


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without one stay."""
    gone = free_name(docs, "gone")
    return docs.join(ids.toDF(gone), docs["doc_id"] == F.col(gone), "left_anti")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the corpus."""
    models = language_id.fit(docs)
    return docs if models is None else language_id.accepted(docs, models)


def _without_lines(docs: DataFrame, passage_words: int | None) -> DataFrame:
    """``docs`` without shared lines, and without documents that held nothing else."""
    removed = free_name(docs, "n_removed_lines")
    cleaned = line_dedup.remove_boilerplate(docs, passage_words=passage_words).where(
        (F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text").cast("long"))
                                     .otherwise(F.col("n_chars")))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources share; drop documents that held nothing else.

    Passages on fewer sources stay until near duplicates are gone: without
    them, the rest of an edited copy would no longer resemble its original.
    """
    return _without_lines(docs, passage_words=None)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    doc, text, copy = (free_name(docs, c) for c in ("kept_id", "kept_text", "copy"))
    kept = (near_dedup.near_duplicates(docs).where("kept").select("doc_id", "text_hash").distinct().toDF(doc, text))
    hashed = F.xxhash64(docs["text"].cast("string"))
    once = Window.partitionBy(doc, text).orderBy(F.lit(1))
    return (docs.join(kept, docs["doc_id"].eqNullSafe(F.col(doc)) & (hashed == F.col(text)))
            .withColumn(copy, F.row_number().over(once)).where(F.col(copy) == 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark table, then passages that the others repeat.

    In this order, the document that keeps a passage is one that stays. The
    ids to drop lie in files, whose size Spark knows: while they are few, they
    travel to the texts, which are read several times, and not the texts to them.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = f"{checkpoint_root(spark)}/contaminated-{uuid.uuid4().hex}"
    decontamination.contaminated(docs, benchmark).select("doc_id").distinct().write.parquet(found)
    return _without_lines(_without(docs, spark.read.parquet(found)), passage_words=50)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left, with the 50k vocabulary in TOKENIZER_DIR."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(docs, ranks)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the checkpoint folder."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
