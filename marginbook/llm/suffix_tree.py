"""Text scoring with a probabilistic suffix tree over bytes.

A context of up to a few bytes is kept only if what follows it differs enough
from what follows its own suffix. Each byte of a text is predicted by the
longest kept context before it. The tree is a table with one row per sequence of
bytes, so it grows with the corpus; texts meet the rows they need block by block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.llm.frames import slices

END = b"\n"  # can't occur within words, which white space separates
DEPTH = 5
TREE_SHARE = 0.8  # of the tree in the chance of a token; word frequencies have the rest
SPREAD = 1_000_003  # a prime, so that grams with the same last byte don't share a remainder


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def grams_of(documents: list[list[bytes]], depth: int = DEPTH) -> np.ndarray:
    """Every byte of all documents, in order, as a number with the ``depth`` bytes before it.

    Every word is followed by one space and the last one by an end. Before its
    first byte a document has ends only.
    """
    parts = [END * depth + b" ".join([*words, END]) for words in documents]
    begins = np.cumsum([0, *map(len, parts)])[:-1]
    data = np.frombuffer(b"".join(parts), np.uint8)
    inside = np.ones(len(data), bool)
    for i in range(depth):
        inside[begins + i] = False
    packed = data[:len(data) - depth].astype(np.int64)
    for i in range(1, depth + 1):
        packed <<= 8
        packed |= data[i:len(data) - depth + i]
    return packed[inside[depth:]]


def count_grams(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """How often (n) every byte comes after the ``depth`` bytes before it (gram); a gram may have several rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def packed() -> Iterable[pa.RecordBatch]:
            for i in range(0, len(keys), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + (1 << 17)]), pa.array(counts[i:i + (1 << 17)])], ["gram", "n"])

        for part in slices(batches, 8 << 20):
            new, n = np.unique(grams_of([words_of(t) for t in part.column("text").to_pylist()], depth), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
            if len(keys) > 4_000_000:
                yield from packed()
                keys, counts = keys[:0], counts[:0]
        yield from packed()

    return texts.selectExpr("cast(text as string) text").mapInArrow(count, "gram long, n long")


def tree_chances(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The tree's ``chance`` of the last byte of every ``gram`` after the bytes before it.

    Every gram has one row; ``n`` tells how often it came in training, and those
    to be predicted only have 0. A context stays if its divergence from its suffix, times its count,
    exceeds what its number of parameters is worth (half their log of all bytes
    counted). Distributions are smoothed towards the suffix's, the shortest one
    towards equal chances for all bytes.
    """
    worth = 0.5 * math.log(max(grams.agg(F.sum("n")).first()[0] or 0, 2))
    shorter = None
    for k in range(depth + 1):
        rows = grams if k == depth else (
            grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n")))
        if shorter is None:
            rows = rows.withColumn("parent", F.lit(1 / 256))
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * k) - 1)).join(
                shorter.select(F.col("gram").alias("suffix"), F.col("chance").alias("parent")), "suffix")
        context = Window.partitionBy(F.shiftright("gram", 8))  # up to 256 rows each
        seen = F.col("n") > 0
        rows = rows.withColumns({"size": F.sum("n").over(context), "kinds": F.count(F.when(seen, 1)).over(context)})
        rows = rows.withColumn("smooth", F.when(F.col("size") > 0, (F.col("n") + F.col("kinds") * F.col("parent"))
                                                / (F.col("size") + F.col("kinds"))))
        gain = F.sum(F.when(seen, F.col("n") * F.ln(F.col("smooth") / F.col("parent")))).over(context)
        stays = gain > worth * F.col("kinds") if k else F.lit(True)
        shorter = rows.withColumn("stays", stays).select(
            "gram", F.coalesce(F.when(F.col("stays"), F.col("smooth")), "parent").alias("chance"))
    return shorter


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = 16 << 20) -> DataFrame:
    """Score every whole text, learning from those where ``held_out`` is false.

    Tokens are the words and one end per text. Returns doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by word counts with one added to each) and score (log10
    probability by the model). The model mixes the tree's probability of a
    token's bytes, given the bytes before, with the token's own frequency; a
    token unseen in training has the tree's alone. A null text has only its end.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    grams = (count_grams(training).union(count_grams(docs.where("held_out")).select("gram", F.lit(0).cast("long")))
             .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                seen.update(words_of(text))
                seen[END] += 1
            if len(seen) > 1_000_000:
                yield packed(seen)
                seen.clear()
        if seen:
            yield packed(seen)

    def packed(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "c"])

    counts = (training.select("text").mapInArrow(count, "word binary, c long")
              .groupBy("word").agg(F.sum("c").alias("c")).checkpoint())
    sizes = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_train, rest = int(sizes["n"]), math.log10(sizes["n"] + sizes["v"] + 1)

    # Documents meet what was learnt block by block: a block is small enough for a
    # task, and a word or gram travels once per block, not once per document.
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(volume // block_bytes + 1)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks))).repartition(blocks, "block")

    # What was learnt is cut into as many shares as there are blocks. A block asks every
    # share for its words and grams at once, and gets the answers in the same order.
    def by_share(table: pa.Table) -> tuple[list[list[bytes]], list[np.ndarray]]:
        words, grams = {END}, np.zeros(0, np.int64)
        for part in slices(iter(table.select(["text"]).combine_chunks().to_batches()), 4 << 20):
            documents = [words_of(text) for text in part.column("text").to_pylist()]
            words.update(chain.from_iterable(documents))
            grams = pd.unique(np.concatenate([grams, pd.unique(grams_of(documents))]))
        dealt_words: list[list[bytes]] = [[] for _ in range(blocks)]
        for word in sorted(words):
            dealt_words[crc32(word) % blocks].append(word)
        grams.sort()
        share = grams % SPREAD % blocks
        return dealt_words, np.split(grams[np.argsort(share, kind="stable")], np.cumsum(np.bincount(share, minlength=blocks))[:-1])

    def ask(table: pa.Table) -> pa.Table:
        words, grams = by_share(table)
        return pa.table({"block": np.full(blocks, table["block"][0].as_py()), "share": np.arange(blocks),
                         "words": pa.array([b" ".join(w) for w in words], pa.binary()),
                         "grams": pa.array([g.tobytes() for g in grams], pa.binary())})

    def answer(asked: pa.Table, learnt: pa.Table) -> pa.Table:
        of_words = pc.is_valid(learnt["word"])
        counted, tree = learnt.filter(of_words), learnt.filter(pc.invert(of_words))
        times = dict(zip(counted["word"].to_pylist(), counted["c"].to_pylist()))
        place, logs = pd.Index(tree["gram"].to_numpy()), tree["log"].to_numpy()
        words = (w.as_py().split(b" ") if w.as_py() else [] for w in asked["words"])
        return pa.table({
            "block": asked["block"], "share": asked["share"],
            "counts": pa.array([np.fromiter(map(times.get, w, repeat(0)), np.int64).tobytes() for w in words], pa.binary()),
            "logs": pa.array([logs[place.get_indexer(np.frombuffer(g.as_py(), np.int64))].tobytes() for g in asked["grams"]], pa.binary())})

    learnt = counts.withColumn("share", F.crc32("word") % blocks).unionByName(
        tree_chances(grams).select("gram", F.log10("chance").cast("float").alias("log"), (F.col("gram") % SPREAD % blocks).alias("share")),
        allowMissingColumns=True)
    answers = (dealt.groupBy("block").applyInArrow(ask, "block long, share long, words binary, grams binary").groupBy("share")
               .cogroup(learnt.groupBy("share")).applyInArrow(answer, "block long, share long, counts binary, logs binary"))

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        (words, keys), answered = by_share(block), answered.sort_by("share")
        times = dict(zip(chain.from_iterable(words), np.frombuffer(b"".join(answered["counts"].to_pylist()), np.int64).tolist()))
        place, logs_of = pd.Index(np.concatenate(keys)), np.frombuffer(b"".join(answered["logs"].to_pylist()), np.float32)
        parts = []
        for part in slices(iter(block.combine_chunks().to_batches()), 4 << 20):
            documents = [words_of(text) for text in part.column("text").to_pylist()]
            n = np.fromiter(map(len, documents), np.int64, len(documents)) + 1
            tokens = chain.from_iterable(chain(words, (END,)) for words in documents)
            c = np.fromiter(map(times.__getitem__, tokens), np.float64, n.sum())
            first = np.cumsum(n) - n
            grams = grams_of(documents)
            stops = np.flatnonzero(np.isin(grams & 255, (32, END[0]))) + 1  # each word with the space after it, and the ends
            spelled = np.add.reduceat(logs_of[place.get_indexer(grams)].astype(np.float64), np.concatenate([[0], stops[:-1]]))
            mixed = TREE_SHARE * 10.0 ** spelled + (1 - TREE_SHARE) * c / max(n_train, 1)
            logs = np.where(c > 0, np.log10(np.maximum(mixed, 1e-300)), math.log10(TREE_SHARE) + spelled) if n_train else spelled
            parts.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": n,
                "n_known": np.add.reduceat((c > 0).astype(np.int64), first),
                "train_tokens": np.full(len(n), n_train),
                "base_score": np.add.reduceat(np.log10(c + 1), first) - n * rest,
                "score": np.add.reduceat(logs, first)}))
        return pa.concat_tables(parts)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
