"""Removal of boilerplate lines that spread over many sites, and of repeated passages.

A HyperLogLog sketch per line, merged by the aggregation itself, estimates on
how many sites the line occurs. Lines whose estimate is near the threshold are
counted exactly. A line as long as a passage is no chance match, so a second
document is enough, on whatever site. The first document with a line keeps it;
all others lose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import free_name
from marginbook.session import checkpoint_root


def _plain(line: Column) -> Column:
    """A line without outer blanks and repeated blanks."""
    return F.trim(F.regexp_replace(line, r"[ \t\r]+", " "))


def _key(line: Column) -> Column:
    """A line's key: its hash without case, outer blanks and repeated blanks."""
    return F.xxhash64(F.lower(_plain(line)))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per non-blank line, with its place in the text and its number of words."""
    text = F.col("text").cast("string")
    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.xxhash64(text).alias("body"), F.xxhash64(F.col(site)).alias("site"),
                        F.posexplode(F.split(text, "\n")).alias("at", "line"))
            .where(F.col("line").rlike(r"\S"))
            .select("doc", "body", "site", "at", _key(F.col("line")).alias("line"),
                    (F.length(_plain(F.col("line"))) - F.length(F.translate(_plain(F.col("line")), " ", "")) + 1).alias("words")))


def boilerplate(docs: DataFrame, least_sites: int = 3, site: str = "source",
                error: float = 0.1, passage_words: int | None = 50) -> DataFrame:
    """Lines on at least ``least_sites`` sites, with the document that keeps each.

    Lines of ``passage_words`` words or more count from the second document
    on; with ``None`` they are treated as all others.

    Returns line (its key) and owner, the smallest doc_id with the line. A null
    site counts as one site.
    """
    lines = _lines(docs, site)
    passage = F.lit(False) if passage_words is None else (F.max("words") >= passage_words) & (F.min("doc") < F.max("doc"))
    spread = lines.groupBy("line").agg(
        F.approx_count_distinct("site", error).alias("sites"), F.min("site").alias("low"),
        F.max("site").alias("high"), F.min("doc").alias("owner"),
        passage.alias("passage")).where("low <> high or passage")
    spread = spread.select("line", "sites", "owner", "passage").checkpoint()
    # Four standard errors and one site on either side of the threshold.
    sure = F.col("passage") | (F.col("sites") > least_sites * (1 + 4 * error) + 1)
    near = spread.where(~sure).select("line")
    exact = (lines.select("line", "site").join(near, "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= least_sites).select("line"))
    return (spread.where(sure).select("line", "owner")
            .union(spread.where(~sure).join(exact, "line", "left_semi").select("line", "owner")))


def remove_boilerplate(docs: DataFrame, least_sites: int = 3, site: str = "source",
                       passage_words: int | None = 50) -> DataFrame:
    """``docs`` with boilerplate lines and repeated passages taken out of ``text``, and n_removed_lines.

    All columns and rows stay; a text may end up empty, and a null one stays
    null. Within the document that keeps a line, only its first occurrence
    stays. Rows that share a doc_id count as one document.
    """
    checkpoint_root(docs.sparkSession)
    common = boilerplate(docs, least_sites, site, passage_words=passage_words).checkpoint()
    # Places of the lines to take out; one shuffle by document serves both steps.
    found = (_lines(docs, site).join(common, "line").repartition("doc", "body")
             .groupBy("doc", "body", "line", "owner").agg(F.collect_set("at").alias("places"), F.min("at").alias("first"))
             .select("doc", "body", F.when(F.col("doc") == F.col("owner"), F.array_except("places", F.array("first")))
                     .otherwise(F.col("places")).alias("places"))
             .groupBy("doc", "body").agg(F.flatten(F.collect_list("places")).alias("lost")).where("size(lost) > 0"))

    doc, body, lost, n = (free_name(docs, c) for c in ("doc", "body", "lost", "n_removed_lines"))
    text = F.col("text").cast("string")
    joined = docs.withColumns({
        doc: F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), body: F.xxhash64(text),
    }).join(found.toDF(doc, body, lost), [doc, body], "left")

    # The text is split once, and lines are taken by place, so time grows with their number.
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(lost)), lambda at: F.get(lines, at)))[0]
    changed = F.col(lost).isNotNull()
    return joined.select(
        *[F.when(changed, F.array_join(kept, "\n")).otherwise(text).alias(c) if c == "text" else F.col(f"`{c}`")
          for c in docs.columns],
        F.when(changed, F.size(lost)).otherwise(0).cast("long").alias(n))
