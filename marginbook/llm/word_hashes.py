"""Word boundaries and word hashes of many texts at once, on their bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a column of texts: byte ranges, text numbers and hashes without A-Z case."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array, inside: np.ndarray | None = None,
                joins: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Cut texts into runs of bytes.

    ``inside`` says which byte values belong to words; by default all but
    ASCII white space. With ``joins``, a pair of such tables, a byte of the
    first kind also belongs to a word between two bytes of the second kind.
    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    member = (~WHITE if inside is None else inside)[data]
    if joins is not None and len(data) > 2:
        outer = joins[1][data]
        member[1:-1] |= joins[0][data[1:-1]] & outer[:-2] & outer[2:]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = member.copy()
    begins[1:] &= ~member[:-1] | edge[1:-1]
    finish = member.copy()
    finish[:-1] &= ~member[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finish) + 1
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(0, np.uint64))
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(starts, append=len(data)))
    place[~member] = 0
    powers = np.full(int((ends - starts).max()) + 1, MULTIPLIER)
    powers[0] = 1
    powers = np.cumprod(powers)
    terms = powers[place] * (LOWER[data].astype(np.uint64) + np.uint64(1))
    terms[~member] = 0
    owner = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, starts, ends, owner, mix(np.add.reduceat(terms, starts)))


def windows(hashes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every ``width``-word window that lies within one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * MULTIPLIER + hashes[k:k + n]
    first = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[first]), first
