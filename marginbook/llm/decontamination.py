"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question asked with
other values has the same template. Windows of template words are hash-joined
between documents and benchmark items; the values behind the placeholders must
then replace each other consistently. Windows of placeholders alone, as in lists
of numbers, say nothing about a question and match by value. Texts in another letter case have the
same words, but not the same names; so windows with names also take part with
the names as plain words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices
from marginbook.llm.word_hashes import split_words, windows

# Units that may follow a number, in singular, plural and short forms.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters g kg gram grams pound pounds "
    "ounce ounces ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day "
    "days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees").split()
UNIT_HASHES = np.sort(split_words(pa.array(UNITS)).hashes)
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
BY_VALUE = np.uint64(0x5BD1E995)  # keeps windows that match by value apart from all others
FILTER_BITS = 26  # a fixed 8 MB, whatever the size of the benchmark
SLICE = 1 << 20  # bytes of text per step; a step takes about 50 times as much memory

_CODES = np.arange(256)
DIGIT = (_CODES >= 48) & (_CODES <= 57)
UPPER = (_CODES >= 65) & (_CODES <= 90)
LETTER = UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES > 127)
MARK = np.isin(_CODES, [ord(c) for c in ".,:/"])
STOP = np.isin(_CODES, [ord(c) for c in ".!?:\n"])


def _folded(texts: pa.Array) -> pa.Array:
    """Texts without letter case in any alphabet; ASCII characters stay ASCII and others don't become marks."""
    return pa.array([None if t is None else t.decode("utf-8", "replace").casefold()
                     for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash of every word, the value hash behind it, its text's number and its own hash.

    Words are runs of letters and digits, with marks such as ``.`` and ``,``
    between digits. Those that begin with a digit are numbers, a list names
    the units, and a capitalised word inside a sentence is a name. For a plain
    word the value hash is 0. Hashes don't depend on letter case.
    """
    words = split_words(texts, LETTER | DIGIT, (MARK, DIGIT))
    hashes = words.hashes
    if not len(words.starts):
        return hashes, hashes, words.owner, hashes
    if (words.data > 127).any():  # folding keeps the number of words
        hashes = split_words(_folded(texts), LETTER | DIGIT, (MARK, DIGIT)).hashes
    first = words.data[words.starts]
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    stops = np.concatenate([[0], np.cumsum(STOP[words.data])])
    inside = np.append(False, (stops[words.starts[1:]] == stops[words.ends[:-1]])
                       & (words.owner[1:] == words.owner[:-1]))
    at = np.minimum(np.searchsorted(UNIT_HASHES, hashes), len(UNIT_HASHES) - 1)
    kind = np.where(inside & UPPER[first] & ~UPPER[second], NAME, np.uint64(0))
    kind[UNIT_HASHES[at] == hashes] = UNIT
    kind[DIGIT[first]] = NUMBER
    return (np.where(kind > 0, kind, hashes), np.where(kind > 0, hashes | np.uint64(1), np.uint64(0)),
            words.owner, hashes)


def _rows(part: pa.RecordBatch, width: int, key: str, keep: np.ndarray | None) -> pa.RecordBatch | None:
    template, value, owner, plain = templates(part.column("text"))
    name = template == NAME
    names = np.concatenate([[0], np.cumsum(name)])
    found, first = windows(template, owner, width)
    words = np.concatenate([[0], np.cumsum(template > NAME)])
    found = np.where(words[first + width] > words[first], found, windows(plain ^ BY_VALUE, owner, width)[0])
    blind, again = windows(np.where(name, plain, template), owner, width)
    named = names[again + width] > names[again] if len(again) else np.zeros(0, bool)
    found, first = np.concatenate([found, blind[named]]), np.concatenate([first, again[named]])
    is_blind = np.arange(len(found)) >= len(blind)
    if keep is not None:
        place = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        mine = (keep[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        found, first, is_blind = found[mine], first[mine], is_blind[mine]
    if not len(found):
        return None
    begins = np.searchsorted(owner, owner[first])
    at = first[:, None] + np.arange(width)
    values = np.where(is_blind[:, None] & name[at], np.uint64(0), value[at]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [part.column(key).take(pa.array(owner[first])), pa.array(found.view(np.int64)),
         pa.array((first - begins).astype(np.int64)),
         pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width, dtype=np.int32)), pa.array(values.ravel()))],
        [key, "template", "place", "slots"])


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_share: float = 0.5,
                 least_quote: int = 13) -> DataFrame:
    """Documents that contain benchmark items, perhaps with other numbers, names or units.

    Returns doc_id, item_id, share (of the item's windows found in the
    document), exact_share (of those found with the same values) for pairs
    with a share of ``least_share`` or more, and for those with ``least_quote``
    successive words of the item as they are, however long it is. Within one occurrence of an item,
    one value of it must always be replaced by the same value; of several
    occurrences in a document, the fullest counts. Letter case makes no
    difference. Items shorter than ``width`` words and null texts match nothing.
    """
    spark = docs.sparkSession
    schema = "{} long, template long, place long, slots array<long>"
    items = map_slices(
        benchmark.selectExpr("cast(item_id as bigint) item_id", "cast(text as string) text"),
        lambda part: _rows(part, width, "item_id", None), schema.format("item_id"), SLICE).checkpoint()

    # A filter of fixed size keeps nearly all windows of clean texts out of the join.
    place = F.shiftrightunsigned("template", 64 - FILTER_BITS)
    marks = items.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(template, {64 - FILTER_BITS}) & 7 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[marks["byte"].to_numpy()] = marks["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bits)
    found = map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"),
                       lambda part: _rows(part, width, "doc_id", shared.value), schema.format("doc_id"), SLICE)

    sizes = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    pairs = (found.withColumnRenamed("slots", "given").withColumnRenamed("place", "at").join(items, "template")
             .join(sizes, "item_id").withColumn("shift", F.col("at") - F.col("place")).checkpoint())
    # A document may hold an item several times, each time with other values. An
    # occurrence has one shift, or a few if replacements differ in length; every
    # range of up to half the item's words lies in one of two overlapping groups.
    # The whole document is a group as well, for items with text in between.
    half = F.expr(f"(windows + {width - 1}) div 2")
    group = F.floor(F.col("shift") / half)
    parts = (("whole", F.lit(0)), ("shift", F.col("shift")), ("range", group), ("range", group - 1))
    swaps = (pairs.withColumn("part", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number")) for kind, number in parts])))
        .select("doc_id", "item_id", "part", "windows", "place", "at", (F.col("slots") == F.col("given")).alias("same"),
                F.explode_outer(F.filter(F.arrays_zip("slots", "given"), lambda s: s["slots"] != 0)).alias("swap")))
    # Per group and item value: the replacement seen most; windows with another one don't count.
    usual = (swaps.where("swap is not null").groupBy("doc_id", "item_id", "part", "swap").count()
             .groupBy("doc_id", "item_id", "part", F.col("swap.slots").alias("value"))
             .agg(F.max_by("swap.given", F.struct("count", "swap.given")).alias("usual")))
    agreed = (swaps.withColumn("value", F.col("swap.slots")).join(usual, ["doc_id", "item_id", "part", "value"], "left")
              .groupBy("doc_id", "item_id", "part", "windows", "place", "at")
              .agg(F.min("same").alias("same"), F.min(F.coalesce(F.col("swap.given") == F.col("usual"), F.lit(True))).alias("fits"))
              .where("fits"))
    shares = (agreed.groupBy("doc_id", "item_id", "part", "windows", "place").agg(F.max("same").alias("same"))
              .groupBy("doc_id", "item_id", "part", "windows")
              .agg(F.count("*").alias("n"), F.sum(F.col("same").cast("int")).alias("exact")))
    # Successive equal windows have the same distance between place and rank.
    rank = F.row_number().over(Window.partitionBy("doc_id", "item_id", "shift").orderBy("place"))
    quotes = (pairs.where("slots = given").select("doc_id", "item_id", "windows", "shift", "place").distinct()
              .withColumn("run", F.col("place") - rank).groupBy("doc_id", "item_id", "windows", "shift", "run")
              .agg(F.count("*").alias("n")).where(F.col("n") > least_quote - width))
    return (shares.select("doc_id", "item_id", "windows", "n", "exact", F.lit(False).alias("quoted"))
            .union(quotes.select("doc_id", "item_id", "windows", "n", "n", F.lit(True)))
            .groupBy("doc_id", "item_id", "windows")
            .agg(F.max(F.struct("n", "exact")).alias("best"), F.max("quoted").alias("quoted"))
            .where(F.col("quoted") | (F.col("best.n") >= least_share * F.col("windows")))
            .select("doc_id", "item_id", (F.col("best.n") / F.col("windows")).alias("share"),
                    (F.col("best.exact") / F.col("windows")).alias("exact_share")))
