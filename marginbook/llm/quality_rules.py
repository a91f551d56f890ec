"""Quality rules: a table of thresholds compiled into one Spark projection.

Every figure and every verdict is a built-in expression over the text, so the
whole filter runs inside a scan, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the languages the corpus holds.
STOP_WORDS = (
    "the and of to in is that it for on with as was by this are "
    "der die und das von zu mit den ist auf für ein eine im nicht sich des dem "
    "de la le les et des en un une que est pour dans du au sur qui par pas avec ce il "
    "el los las y del se por con una para su al lo como más es no"
).split()


@dataclass(frozen=True)
class Rule:
    """Documents whose ``figure`` lies outside ``low`` to ``high`` fail the rule."""

    name: str
    figure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars / n_words", low=2.0, high=15.0),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop_words", "n_stop_words / n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``."""

    def covered(windows: Column) -> Column:
        def neighbours(ordered: Column) -> Column:
            same = lambda i: F.get(ordered, i)["h"]
            twice = F.filter(ordered, lambda w, i: w["h"].eqNullSafe(same(i - 1)) | w["h"].eqNullSafe(same(i + 1)))
            return F.size(F.array_distinct(F.flatten(
                F.transform(twice, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

        # Most texts repeat no window; they skip the sort.
        repeats = F.size(F.array_distinct(F.transform(windows, lambda w: w["h"]))) < F.size(windows)
        return F.when(repeats, _let(F.sort_array(windows), neighbours)).otherwise(0)

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    return _let(windows, covered)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 50,
          most_repeated: float = 0.5) -> DataFrame:
    """Figures and verdict of every document.

    Words are runs of characters other than ASCII white space. Returns doc_id,
    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found at least twice), base_failed (fewer than
    ``least_words`` words, or a share of repeated words above
    ``most_repeated``), kept and failed_rules. A null text counts as one
    without words, which fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    white = f"[{WHITE}]+"
    words = F.filter(F.split(text, white), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, WHITE, " ")) != "")
    figures = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    repeated = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = docs.select(
        F.col("doc_id"), figures.alias("w"), repeated.alias("l"),
        F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")

    failed = F.array_compact(F.array(*[F.when(_outside(rule), F.lit(rule.name)) for rule in rules]))
    base_failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"))


def _outside(rule: Rule) -> Column:
    """Whether a figure breaks its rule; a figure over nothing (0 / 0) breaks none."""
    figure = F.expr(rule.figure.replace("/ n_words", "/ nullif(n_words, 0)").replace("/ n_lines", "/ nullif(n_lines, 0)"))
    low = figure < rule.low if rule.low is not None else F.lit(False)
    high = figure > rule.high if rule.high is not None else F.lit(False)
    return F.coalesce(low | high, F.lit(False))
