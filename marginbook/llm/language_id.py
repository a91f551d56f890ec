"""Language identification with interpolated Kneser-Ney character models.

One model per language gives every letter a probability after the letters
before it. The language whose model needs the fewest bits per letter wins;
texts that even the best model finds far stranger than real ones are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices, slices
from marginbook.llm.word_tables import WordTable, kept_for

LETTERS = re.compile(r"[^\W\d_]+")
ORDER = 5
DISCOUNT = 0.75
SLICE_BYTES = 2 << 20  # texts judged at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """Runs of letters, lower-cased; signs such as fractions and raised digits are none."""
    words = LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _grams(words: list[str], order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to ``order``-grams ending at each letter, of their contexts, and word numbers.

    Words are framed by spaces. A gram that would begin before its word gets
    the hash of the longest one that fits.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    letters = np.frombuffer((" " + "  ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    word = np.repeat(np.arange(len(words)), sizes)
    depth = np.arange(len(letters)) - starts[word]
    here = np.flatnonzero(depth > 0)
    grams, contexts = [], []
    context = np.zeros(len(here), np.uint64)
    for k in range(order):
        if k:
            older = letters[np.maximum(here - k, 0)]
            fits = depth[here] >= k
            context = np.where(fits, context + older * (MIX ** np.uint64(k + 1) | np.uint64(1)), context)
            context = np.where(fits, context ^ (context >> np.uint64(29)), context)
        contexts.append(context * MIX + np.uint64(k))
        grams.append((contexts[-1] ^ letters[here]) * MIX)
    return grams, contexts, word[here]


@dataclass
class LanguageModels:
    """Kneser-Ney tables of all languages in sorted hash arrays, one pair per order."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]     # hashes, discounted shares by language
    contexts: list[tuple[np.ndarray, np.ndarray]]  # hashes, weight of the lower order by language
    letters: int
    centre: float = 0.0  # usual cross-entropy of real texts
    limit: float = np.inf  # largest accepted excess over it, times the root of the letters

    def excess(self, bits: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """How far a cross-entropy lies above the usual one, in units of its spread.

        The spread shrinks with the root of a text's length up to 1000 letters.
        """
        return (bits - self.centre) * np.sqrt(np.minimum(letters, 1000))

    def bits(self, words: list[str]) -> np.ndarray:
        """Negative log2 probability of each word by language, then its letters."""
        grams, contexts, word = _grams(words, len(self.grams))
        p = np.full((len(word), len(self.languages)), 1 / self.letters, np.float32)
        for (keys, shares), (places, weights), gram, context in zip(self.grams, self.contexts, grams, contexts):
            at = np.minimum(np.searchsorted(places, context), len(places) - 1)
            known = places[at] == context
            p[known] *= weights[at[known]]
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            known = keys[at] == gram
            p[known] += shares[at[known]]
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        out[:, :-1] = np.add.reduceat(-np.log2(p), begins)
        out[:, -1] = np.bincount(word)
        return out


def train(words: list[str], languages: list[str], counts: list[int], order: int = ORDER) -> LanguageModels:
    """Fit the models on counted words: word i occurs ``counts[i]`` times in ``languages[i]``."""
    names = sorted(set(languages))
    grams, contexts, word = _grams(words, order)
    language = np.searchsorted(names, languages)[word]
    weight = np.asarray(counts, np.float64)[word]
    tables, places = [], []
    for k in range(order):
        # The highest order counts occurrences, lower ones the distinct letters before.
        g, c, at, n = grams[k], contexts[k], language, weight
        if k + 1 < order:
            once = np.unique((grams[k + 1] ^ language.astype(np.uint64)) * MIX, return_index=True)[1]
            g, c, at, n = g[once], c[once], at[once], np.ones(len(once))
        keys, g_at = np.unique(g, return_inverse=True)
        count = np.zeros((len(keys), len(names)))
        np.add.at(count, (g_at, at), n)
        context_of = np.zeros(len(keys), np.uint64)
        context_of[g_at] = c
        spots, c_at = np.unique(context_of, return_inverse=True)
        total, kinds = np.zeros((2, len(spots), len(names)))
        np.add.at(total, c_at, count)
        np.add.at(kinds, c_at, count > 0)
        safe = np.maximum(total, 1)
        tables.append((keys, (np.maximum(count - DISCOUNT, 0) / safe[c_at]).astype(np.float32)))
        places.append((spots, np.where(total > 0, DISCOUNT * kinds / safe, 1).astype(np.float32)))
    return LanguageModels(names, tables, places, letters=1 + len(tables[0][0]))


def _judged(texts: list[str | None], model: LanguageModels) -> tuple[np.ndarray, ...]:
    """For each text: has letters, best language, its share and bits, letters, rejected."""
    table = kept_for(model, lambda: WordTable(model.bits))
    found = [letter_runs(text or "") for text in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    sums = np.zeros((len(found), len(model.languages) + 1))
    some = np.flatnonzero(sizes)
    if len(some):
        begins = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
        sums[some] = np.add.reduceat(table([w for words in found for w in words]), begins, dtype=np.float64)
    letters = np.maximum(sums[:, -1:], 1)
    mean = sums[:, :-1] / letters
    best = mean.argmin(axis=1)
    least = mean[np.arange(len(mean)), best]
    share = 1 / np.exp2(-10 * (mean - least[:, None])).sum(axis=1)
    rejected = (sizes == 0) | (model.excess(least, letters[:, 0]) > model.limit)
    return sizes > 0, best, share, least, letters[:, 0].astype(np.int64), rejected


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Score every whole text; returns doc_id, lang_pred, score, bits, n_letters and rejected.

    ``score`` is the winner's share of the likelihood per ten letters, ``bits``
    its cross-entropy per letter. A text without letters, or null, is ``und``
    with score 0 and rejected. Ties go to the alphabetically first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        known, best, share, least, letters, rejected = _judged(part.column("text").to_pylist(), model)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"),
             pa.array([model.languages[b] if n else "und" for b, n in zip(best, known)], pa.string()),
             pa.array(np.where(known, share, 0)), pa.array(least), pa.array(letters), pa.array(rejected)],
            ["doc_id", "lang_pred", "score", "bits", "n_letters", "rejected"])

    return map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), score,
                      "doc_id long, lang_pred string, score double, bits double, n_letters long, rejected boolean",
                      SLICE_BYTES)


def accepted(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Rows of ``docs`` whose text is not rejected, all columns unchanged, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            *_, rejected = _judged(part.column(place).cast(pa.string()).to_pylist(), shared.value)
            if not rejected.all():
                yield part.filter(pa.array(~rejected))

    return docs.mapInArrow(keep, docs.schema)


def fit(docs: DataFrame, per_language: int = 1000, tolerance: float = 2.0) -> LanguageModels | None:
    """Fit and calibrate the models on documents with a text and a lang.

    About ``per_language`` documents of each language are used, chosen by a
    hash; half of them give the models and half the limit of rejection, which
    is ``tolerance`` times the largest excess that 99.9 % of real texts show.
    ``None`` if no document has both a text and a lang.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))]), F.col("lang"))
    sample = known.withColumn("draw", draw / share).where("draw < 1")

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        pairs = [(word, lang) for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist())
                 for word in letter_runs(text)]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["word", "lang"])

    def words(rows: DataFrame) -> list[tuple]:
        return (map_slices(rows.select("text", "lang"), count, "word string, lang string")
                .groupBy("lang", "word").count().select("word", "lang", "count").toArrow().to_pandas())

    counted = words(sample.where("draw < 0.5"))
    if not len(counted):  # very few documents: use them all
        counted = words(sample)
    if not len(counted):
        return None
    models = train(counted["word"].tolist(), counted["lang"].tolist(), counted["count"].tolist())

    def seen_in(rows: DataFrame) -> pd.DataFrame:
        return (identify(rows.select(F.lit(0).alias("doc_id"), "text"), models)
                .where("lang_pred <> 'und'").select("bits", "n_letters").toArrow().to_pandas())

    seen = seen_in(sample.where("draw >= 0.5"))
    if not len(seen):
        seen = seen_in(sample)
    if len(seen):
        models.centre = float(seen["bits"].median())
        excess = models.excess(seen["bits"], seen["n_letters"])
        models.limit = float(tolerance * max(excess.quantile(0.999), 1.0))
    return models
