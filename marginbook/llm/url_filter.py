"""Judging addresses: rules for hosts and paths, and a model for all that no rule decides.

The model is a logistic regression on hashed character n-grams of host and
path. Everything runs as Spark expressions over the addresses alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.llm.labelled_urls import ALLOWED, BLOCKED

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z in lower case; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; '' without one."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules``, such as ``example.com/de/``, that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the
    rule's. Of rules of equal length, the one with the longer host wins.
    """
    fits = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule.find("/"))):
        name, slash, start = rule.partition("/")
        fits.insert(-1, F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits)


def _character_grams(text: Column, kind: str, sizes: tuple[int, ...]) -> Column:
    """All n-grams of a framed text, marked with the part of the address they come from."""
    chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    grams, found = chars, []
    for size in range(2, max(sizes) + 1):
        grams = F.zip_with(grams, F.slice(chars, F.lit(size), F.length(text) + 2), lambda a, b: F.concat(a, b))
        if size in sizes:
            found.append(F.transform(F.array_compact(grams), lambda gram: F.concat(F.lit(kind), gram)))
    return F.concat(*found)


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_character_grams(F.col("host"), "h", (3, 4, 5)),
                                             _character_grams(F.col("path"), "p", (3, 4))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library: url, blocked."""
    return spark.createDataFrame([(url, label) for label, urls in ((1.0, BLOCKED), (0.0, ALLOWED)) for url in urls.split()],
                                 "url string, blocked double")


def fit(labelled: DataFrame, buckets: int = 1 << 14, most_rows: int = 100_000) -> PipelineModel:
    """Learn from ``labelled`` (url, blocked 0 or 1); rows without a label are left out.

    Of a larger table, the ``most_rows`` rows whose hashes are lowest are used.
    """
    rows = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).where("blocked is not null")
    rows = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(most_rows)
    weight = 1 / F.count("*").over(Window.partitionBy("blocked"))  # both labels count alike
    rows = _with_grams(rows.select("blocked", weight.alias("weight"), host_of(F.col("url")).alias("host"),
                                   path_of(F.col("url")).alias("path")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=buckets),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="blocked", featuresCol="features", probabilityCol="chances", weightCol="weight",
                           standardization=False, regParam=0.0005, maxIter=40),
    ]).fit(rows)


def judge(pages: DataFrame, rules: Mapping[str, str], model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """Verdict on every url; returns page_id, host, path, rule, verdict and block_probability.

    ``rules`` maps each rule to its verdict, ``allow`` or ``block``. Where
    none fits, the model blocks from a probability of ``threshold`` on. A null
    url, or one without ``://``, has an empty host and path and is judged like
    any other. Every row of ``pages`` gives one row; other columns are not read.
    """
    urls = pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"),
                        path_of(F.col("url").cast("string")).alias("path"))
    scored = model.transform(_with_grams(urls)).select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.get(vector_to_array("chances"), F.lit(1)).alias("block_probability"))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()],
                         F.when(F.col("block_probability") >= threshold, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", decided.alias("verdict"), "block_probability")
