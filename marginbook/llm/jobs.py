"""Named jobs over the documents table, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm import (
    byte_bpe,
    decontamination,
    hash_ring,
    language_id,
    line_dedup,
    near_dedup,
    periodic_runs,
    quality_rules,
    secret_scan,
    suffix_tree,
    toxicity,
    url_filter,
    vector_codes,
)
from marginbook.llm.frames import documents

# Hosts with paths that are always judged alike, subdomains included.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary.

    The rank file is read from the folder named by the environment variable
    TOKENIZER_DIR.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(documents(spark, folder), ranks)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return quality_rules.judge(documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of equal row counts on a hash ring."""
    return hash_ring.assign(documents(spark, folder))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return line_dedup.remove_boilerplate(documents(spark, folder)).select(
        "doc_id", "text", "n_removed_lines")


def _held_out(parts: int) -> Column:
    """Documents left out of training: one of ``parts`` by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    The models learn from the texts and languages of three quarters of the
    documents; the rest are held out. Without any labelled text every
    document is ``und``.
    """
    docs = documents(spark, folder)
    models = language_id.fit(docs.where(~_held_out(4)))
    if models is None:
        return docs.select("doc_id", _held_out(4).alias("held_out"), F.lit("und").alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    return language_id.identify(docs, models).select(
        "doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "bits", "rejected")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    return suffix_tree.score_texts(documents(spark, folder), _held_out(7))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document: 0 harmless, 1 toxic, 2 toxic and of low quality.

    The grades to learn from come from the labels table.
    """
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels.selectExpr("doc_id", "toxic * (2 - coalesce(quality, 1)) as grade"))
    if model is None:
        return docs.selectExpr("doc_id", "0D severity", "0 grade", "0D toxic_probability", "false is_toxic")
    return toxicity.grade_texts(docs, model)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by fixed patterns and the trained network."""
    docs = documents(spark, folder)
    return secret_scan.scan(docs, secret_scan.fit(docs))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder), width=4).drop("text_hash")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by rule or by the model of the library's labelled table."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES, model)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most repeats, and checksums of all.

    Of runs with equal length per period, the first is given, then the one of
    the shortest period; without a run its columns are null.
    """
    found = periodic_runs.find_runs(docs)
    ahead = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]), F.lit(0)),
        F.nullif(F.signum(a["start"] - b["start"]), F.lit(0)), F.signum(a["period"] - b["period"])).cast("int"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    most = F.get(ahead, F.lit(0))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.start", "most.length", "most.period",
             F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors, also summed by label, and the codebooks' checksum."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = coded.checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books and books.digest()).cast("string").alias("codebooks_sha256"))
