"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A signature has CHUNKS * PER_CHUNK short minima. If at most MOST_ERRORS of them
differ between two documents, some chunk differs in one place at most
(pigeonhole), so the documents share a key made of that chunk without that
place. Keys lead to clusters of candidates; links are then confirmed on the
full shingle sets. Groups of any size are handled without listing their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices
from marginbook.llm.word_hashes import MULTIPLIER, mix, split_words, windows
from marginbook.operators.graph import connected_components

CHUNKS, PER_CHUNK = 8, 4
PLACES = CHUNKS * PER_CHUNK
MOST_ERRORS = 2 * CHUNKS - 1
BLOCK = 2048  # documents of a cluster that one task compares with as many others
SLICE = 1 << 20  # bytes of text described at once, in about 50 times as much memory
_SEEDS = mix(np.arange(1, PLACES + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
_NIBBLES = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; of all its words if they are fewer."""
    words = split_words(texts)
    found, first = windows(words.hashes, words.owner, width)
    cuts = np.searchsorted(words.owner[first], np.arange(len(texts) + 1))
    spans = np.searchsorted(words.owner, np.arange(len(texts) + 1))
    sets = []
    for i in range(len(texts)):
        if cuts[i] < cuts[i + 1]:
            sets.append(np.unique(found[cuts[i]:cuts[i + 1]]))
        elif spans[i] < spans[i + 1]:
            few = words.hashes[spans[i]:spans[i + 1]]
            sets.append(windows(few, np.zeros(len(few), int), len(few))[0] + np.uint64(len(few)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit name of a shingle set; equal sets have equal names."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of each set under PLACES hash functions, 16 bits each."""
    flat = np.concatenate(sets)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PLACES), np.uint64)
    for k, seed in enumerate(_SEEDS):
        mixed = flat * seed
        mixed ^= mixed >> np.uint64(32)
        mixed *= MULTIPLIER
        out[:, k] = np.minimum.reduceat(mixed, begins)
    return mix(out) >> np.uint64(48)


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk without one of its places."""
    keys = []
    for chunk in range(CHUNKS):
        for gap in range(PER_CHUNK):
            rest = [chunk * PER_CHUNK + i for i in range(PER_CHUNK) if i != gap]
            packed = np.full(len(signature), chunk * PER_CHUNK + gap, np.uint64)
            for place in rest:
                packed = (packed << np.uint64(16)) | signature[:, place]
            keys.append(mix(packed))
    return np.stack(keys, axis=1)


def _short(signature: np.ndarray) -> np.ndarray:
    """The low four bits of every place, in two 64-bit words."""
    low = signature & np.uint64(15)
    shifts = np.arange(16, dtype=np.uint64) * np.uint64(4)
    return np.stack([(low[:, i:i + 16] << shifts).sum(axis=1, dtype=np.uint64) for i in (0, 16)], axis=1)


def _differences(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Places in which short signatures differ; never more than the full ones do."""
    x = one ^ many
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    return np.bitwise_count(x & _NIBBLES).sum(axis=-1)


def _chains(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``near(i, others)`` connects among ``n`` items."""
    left, links = np.arange(n), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            i = front.pop()
            hit = near(i, left)
            new = left[hit]
            links += [(int(i), int(j)) for j in new]
            front += new.tolist()
            left = left[~hit]
    return links


def _by_group(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every ``key`` that has two or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ready(rows: list[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            if sum(part.num_rows for part in rows) > 1:
                out = work(pa.Table.from_batches(rows))
                if out is not None:
                    yield from out.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(key).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
            # Groups of one row in the middle of a batch have nothing to compare.
            some = np.flatnonzero((np.diff(cuts) > 1) | (cuts[:-1] == 0) | (cuts[1:] == len(values)))
            for a, b in zip(cuts[some].tolist(), cuts[some + 1].tolist()):
                if held and held[-1].column(key)[0].as_py() != values[a]:
                    yield from ready(held)
                    held = []
                held.append(batch.slice(a, b - a))
        yield from ready(held)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _candidates(rows: pa.Table) -> pa.Table | None:
    """Links among the documents of one key whose short signatures are close enough."""
    short = np.stack([rows["s0"].to_numpy(), rows["s1"].to_numpy()], axis=1).view(np.uint64)
    links = _chains(len(short), lambda i, others: _differences(short[i], short[others]) <= MOST_ERRORS)
    return _edges(rows["set"].to_numpy(), links)


def _edges(names: np.ndarray, links: list[tuple[int, int]]) -> pa.Table | None:
    if not links:
        return None
    one, other = np.array(links).T
    return pa.table({"a": names[one], "b": names[other]})


def _confirmer(width: int, percent: int) -> Callable[[pa.Table], pa.Table | None]:
    """Links among the texts of one cluster by the similarity of their full sets."""

    def confirm(rows: pa.Table) -> pa.Table | None:
        sets, names = shingle_sets(rows["text"].combine_chunks(), width), rows["set"].to_numpy()
        mine = [i for i, s in enumerate(sets) if len(s) and fingerprint(s) == names[i]]
        if len(mine) < 2:
            return None
        sizes = np.array([len(sets[i]) for i in mine])
        shingles, flat = np.unique(np.concatenate([sets[i] for i in mine]), return_inverse=True)
        begins = np.cumsum(sizes) - sizes

        def near(i: int, others: np.ndarray) -> np.ndarray:
            marked = np.zeros(len(shingles), np.int32)
            marked[flat[begins[i]:begins[i] + sizes[i]]] = 1
            common = np.add.reduceat(marked[flat], begins)[others]
            return 100 * common >= percent * (sizes[i] + sizes[others] - common)

        return _edges(names[mine], _chains(len(mine), near))

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Returns doc_id, text_hash (Spark's xxhash64 of the text), n_shingles,
    component_id (smallest doc_id reachable over such links) and kept (doc_id
    is component_id). Words are runs without ASCII white space, A-Z in lower
    case; a text with fewer words than ``width`` is one shingle. Texts that are
    null or without words are linked with nothing. Equal sets are handled once.
    Ids may repeat; rows without one take part and come last as smallest.
    """

    def describe(part: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(part.column("text"), width)
        some = [i for i, s in enumerate(sets) if len(s)]
        name, short = np.zeros(len(sets), np.int64), np.zeros((len(sets), 2), np.uint64)
        keys = np.zeros((len(sets), PLACES), np.uint64)
        if some:
            signature = signatures([sets[i] for i in some])
            name[some] = [fingerprint(sets[i]) for i in some]
            short[some], keys[some] = _short(signature), index_keys(signature)
        offsets = pa.array(np.arange(0, keys.size + 1, PLACES, dtype=np.int32))
        return pa.RecordBatch.from_arrays(
            [part.column("id"), part.column("text_hash"), pa.array(np.fromiter(map(len, sets), np.int64, len(sets))),
             pa.array(name), pa.array(short[:, 0].view(np.int64)), pa.array(short[:, 1].view(np.int64)),
             pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
            ["id", "text_hash", "n", "set", "s0", "s1", "keys"])

    last = (1 << 63) - 1
    text = F.col("text").cast("string").alias("text")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), text,
                       F.xxhash64(text).alias("text_hash"))
    described = map_slices(docs, describe, "id long, text_hash long, n long, set long, s0 long, s1 long, "
                                           "keys array<long>", SLICE).checkpoint()
    rows = described.select("id", "text_hash", "n", "set")
    sets = rows.where("n > 0").groupBy("set").agg(F.min("id").alias("id"))

    indexed = (described.where("n > 0").groupBy("set").agg(*[F.first(c).alias(c) for c in ("s0", "s1", "keys")])
               .select("set", "s0", "s1", F.explode("keys").alias("key")))
    clusters = connected_components(_by_group(indexed, "key", _candidates, "a long, b long"))

    # A large cluster is dealt out in blocks; every two blocks meet in one task.
    sizes = clusters.groupBy("component").agg((F.floor(F.count("*") / BLOCK) + 1).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    members = (clusters.join(sizes, "component").join(sets.withColumnRenamed("set", "node"), "node")
               .select("id", F.col("node").alias("set"), "component", own.alias("own"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select("id", "set", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    links = _by_group(members.join(docs.select("id", "text"), "id").select("task", "set", "text"), "task",
                      _confirmer(width, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "set")

    root = F.coalesce("component", "set")
    named = sets.join(groups, "set", "left").select("set", "id", root.alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    found = rows.join(named.join(least, "component").select("set", "least"), "set", "left").withColumn(
        "least", F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")))
    return found.select(F.when(F.col("id") < last, F.col("id")).alias("doc_id"), "text_hash", F.col("n").alias("n_shingles"),
                        F.when(F.col("least") < last, F.col("least")).alias("component_id"),
                        (F.col("id") == F.col("least")).alias("kept"))
