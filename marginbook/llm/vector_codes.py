"""Short codes for vectors: each quarter of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted to all vectors in integer arithmetic, so results do not
depend on how rows are spread. The search for the nearest entry keeps the
distance of every part to a few fixed pivots. By the triangle inequality, their
difference from the distance between pivot and entry is a lower bound; it puts
the entries in order and rules most of them out before a distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices, slices
from marginbook.session import checkpoint_root

PARTS = 4
SCALE = 1024


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer arrays."""
    return np.stack([np.square(a - row).sum(axis=1) for row in b], axis=1)


def choose_pivots(entries: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of ``entries`` that lie far apart, the first one included."""
    chosen = [0]
    near = _squares(entries, entries[:1])[:, 0]
    while len(chosen) < most and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _squares(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray,
            first: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; ties go to the lower index.

    The ``first`` entries by lower bound are evaluated for every part, and then
    those whose bound does not exceed the least distance found.
    """
    between = np.sqrt(_squares(entries, pivots))
    bounds = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - between[None, :, k]), out=bounds)
    bounds = np.square(np.maximum(bounds * (1 - 1e-9) - 1e-6, 0))  # never above the exact distance
    first = min(first, len(entries))
    head = np.argpartition(bounds, first - 1, axis=1)[:, :first]
    best = np.square(parts[:, None, :] - entries[head]).sum(axis=2).min(axis=1)
    row, entry = np.nonzero(bounds <= best[:, None])
    distance = np.square(parts[row] - entries[entry]).sum(axis=1)
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.minimum.reduceat(distance, begins)
    at = np.flatnonzero(distance == best[row])
    return entry[at[np.unique(row[at], return_index=True)[1]]], best


@dataclass
class Codebooks:
    """Entries of each part position, and the pivots that stay as they are."""

    entries: np.ndarray  # part, entry, component
    pivots: list[np.ndarray]

    def digest(self) -> str:
        """Checksum of all components by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _integers(vectors: pa.Array, size: int) -> np.ndarray:
    """Components times SCALE, rounded down and kept within what distances can hold, by row and part."""
    most = 1 << 24
    flat = np.asarray(vectors.flatten(), np.float64) * SCALE
    return np.clip(np.floor(flat), -most, most).astype(np.int64).reshape(-1, PARTS, size // PARTS)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector and label of the rows whose embedding has only finite components, one of them at least."""
    rows = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) vector", "label")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(finite & (F.size("vector") > 0))


def _codes(rows: DataFrame, books: Codebooks, schema: str, result) -> DataFrame:
    """Give ``result`` each slice of ``rows`` with its nearest entries and their distances."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def code(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        books = shared.value
        _, _, width = books.entries.shape
        parts = np.asarray(part.column("parts").flatten()).reshape(-1, PARTS, width)
        far = np.asarray(part.column("distances").flatten()).reshape(len(parts), -1)
        ends = np.cumsum([len(p) for p in books.pivots])
        found = [nearest(parts[:, k], far[:, end - len(books.pivots[k]):end], books.entries[k], books.pivots[k])
                 for k, end in enumerate(ends)]
        return parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    return rows.mapInArrow(lambda batches: result(((part, *code(part)) for part in slices(batches, 2 << 20))), schema)


def _sums(coded: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the parts of each entry, over all slices of a task."""
    total = None
    for _, parts, codes, _ in coded:
        if total is None:
            total = np.zeros((PARTS, 256, parts.shape[2] + 1), np.int64)
        for k in range(PARTS):
            np.add.at(total[k, :, 1:], codes[:, k], parts[:, k])
            total[k, :, 0] += np.bincount(codes[:, k], minlength=256)
    if total is not None:
        k, entry = np.nonzero(total[:, :, 0])
        place = np.arange(total.shape[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(k * 256 + entry, len(place)).astype(np.int32)),
             pa.array(np.tile(place, len(k)).astype(np.int32)), pa.array(total[k, entry].ravel())], ["entry", "place", "total"])


def _coded_rows(coded: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for part, _, codes, distances in coded:
        yield pa.RecordBatch.from_arrays(
            [part.column("vec_id"), pa.array([bytes(row).hex() for row in codes.astype(np.uint8)], pa.string()),
             pa.array(distances.sum(axis=1)), part.column("label")], ["vec_id", "code", "error", "label"])


def compress(vectors: DataFrame, entries: int = 256, rounds: int = 4, pivots: int = 8) -> tuple[DataFrame, Codebooks | None]:
    """Fit codebooks to all vectors and code them; returns the rows vec_id, code, error, label and the codebooks.

    Components become integers, floor(1024 x). The codebook of each quarter
    starts as that quarter of the ``entries`` (256 at most) lowest vec_ids.
    Each round assigns all parts and replaces every used entry by the mean of
    its parts, rounded down; at the end all parts are assigned once more.
    ``code`` has two hexadecimal digits for each quarter, ``error`` is the sum
    of the squared distances. Left out are vectors that are null or empty or
    hold a null, NaN or infinite component, and those whose length differs from
    that of the lowest vec_id whose length is a multiple of four. Components
    beyond 16384 count as that. Repeated rows stay apart. Without any usable
    vector there are no rows and no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors)
    lowest = rows.where(F.size("vector") % PARTS == 0).orderBy("vec_id", "vector").select(F.size("vector")).first()
    kind = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, code string, error long, label {kind}"
    if lowest is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    size = lowest[0]
    rows = rows.where(F.size("vector") == size)
    start = rows.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow().column("vector").combine_chunks()
    first = _integers(start, size).transpose(1, 0, 2)
    books = Codebooks(first, [choose_pivots(part, pivots) for part in first])

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        parts = _integers(part.column("vector"), size)
        far = np.concatenate([np.sqrt(_squares(parts[:, k], p)) for k, p in enumerate(books.pivots)], axis=1)
        lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x[0].size, np.int32), pa.array(x.ravel()))
                 for x in (parts.astype(np.int32), far)]
        return pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), *lists],
                                          ["vec_id", "label", "parts", "distances"])

    measured = map_slices(rows, measure, f"vec_id long, label {kind}, parts array<int>, distances array<double>",
                          2 << 20).checkpoint()
    for _ in range(rounds):
        sums = (_codes(measured, books, "entry int, place int, total long", _sums)
                .groupBy("entry", "place").agg(F.sum("total")).toArrow().to_pandas().to_numpy())
        table = np.zeros((PARTS * 256, size // PARTS + 1), np.int64)
        table[sums[:, 0], sums[:, 1]] = sums[:, 2]
        table = table.reshape(PARTS, 256, -1)[:, :len(start)]
        used = table[:, :, :1] > 0
        books = Codebooks(np.where(used, table[:, :, 1:] // np.maximum(table[:, :, :1], 1), books.entries), books.pivots)
    return _codes(measured, books, schema, _coded_rows), books
