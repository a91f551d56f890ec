"""Stretches of a text in which a sequence of words repeats, found exactly.

Two suffix trees, of the words and of their reversal, say in constant time how
far two places of a text agree to the right and to the left. Every run has a
period that is a Lyndon word in one of two orders of the words; extending the
longest such word at each place in both directions therefore finds all runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.frames import map_slices
from marginbook.llm.word_hashes import split_words, windows

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class SuffixTree:
    """Suffix tree of a sequence of symbols from 1 on, with constant-time common prefixes.

    Built online by Ukkonen's method. The leaves in order give the ranks of all
    suffixes. Between two leaves, the Euler tour of the tree turns at their
    lowest common ancestor; a sparse table over the depths of these turns
    answers for any two leaves.
    """

    def __init__(self, symbols: list[int]) -> None:
        text = [*symbols, 0]
        order, turns = self._tour(text, *self._build(text))
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        self.levels = [np.array(turns, np.int32)]
        while 1 << len(self.levels) < len(text):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _build(text: list[int]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
        """Edges by node and first symbol, where edges start and end, and the suffix of each leaf."""
        width, n = max(text) + 1, len(text)
        start, end, link, suffix = [0], [0], [0], [-1]
        edges: dict[int, int] = {}
        node = first = length = waiting = 0  # the active point: ``length`` symbols below ``node``
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    first = i
                key = node * width + text[first]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    above = node
                else:
                    begin = start[child]
                    span = min(end[child], i + 1) - begin
                    if length >= span:
                        node, first, length = child, first + span, length - span
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    above = edges[key] = len(start)
                    start.append(begin)
                    end.append(begin + length)
                    link.append(0)
                    suffix.append(-1)
                    start[child] = begin + length
                    edges[above * width + text[begin + length]] = child
                    edges[above * width + symbol] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                suffix.append(i - waiting + 1)
                if unlinked:
                    link[unlinked] = above
                unlinked = above if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    first = i - waiting + 1
        return edges, start, end, suffix

    @staticmethod
    def _tour(text: list[int], edges: dict[int, int], start: list[int], end: list[int],
              suffix: list[int]) -> tuple[list[int], list[int]]:
        """Suffixes in order, and the depth at which the tour turns between each and the next."""
        width = max(text) + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        by_key = np.argsort(-keys)  # the last child goes on the stack first
        children = np.fromiter(edges.values(), np.int64, len(edges))[by_key].tolist()
        bounds = np.searchsorted(-(keys[by_key] // width), -np.arange(len(start)), "left")
        stop = np.searchsorted(-(keys[by_key] // width), -np.arange(len(start)), "right").tolist()
        bounds = bounds.tolist()
        order, turns, stack, turned = [], [], [(0, 0)], False
        while stack:
            node, depth = stack.pop()
            if turned:
                turns.append(depth)
                turned = False
            if suffix[node] >= 0:
                order.append(suffix[node])
                turned = True
            else:
                depth += end[node] - start[node]
                stack.extend([(child, depth) for child in children[bounds[node]:stop[node]]])
        return order, turns

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and at ``b`` have in common; a differs from b."""
        a, b = self.rank[a], self.rank[b]
        low, span = np.minimum(a, b), np.abs(a - b)
        level = np.frexp(span)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.levels[k]
            found[at] = np.minimum(row[low[at]], row[low[at] + span[at] - (1 << int(k))])
        return found


def _next_beyond(rank: list[int]) -> list[int]:
    """For each place the next one of lower rank, or the end."""
    found, open_places = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def runs_of(symbols: list[int], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), by start, then period."""
    n = len(symbols)
    if n < max(least_length, 2):
        return []
    tree, found = SuffixTree(symbols), []
    rank = tree.rank[:n]
    place = np.arange(n)
    # The longest Lyndon word at a place ends before the next smaller suffix.
    ends = np.concatenate([_next_beyond(rank.tolist()), _next_beyond((-rank).tolist())])
    begins = np.concatenate([place, place])
    period = ends - begins
    some = (period * least_repeats <= n) & (ends < n)
    begins, ends, period = begins[some], ends[some], period[some]
    right = tree.common(begins, ends) if len(begins) else begins
    # The first such word of a run begins within its first period.
    some = right + 2 * period > np.maximum(least_length, least_repeats * period)
    begins, ends, period, right = begins[some], ends[some], period[some], right[some]
    if not len(begins):
        return []
    left = np.zeros(len(begins), np.int64)
    inner = begins > 0
    left[inner] = SuffixTree(symbols[::-1]).common(n - begins[inner], n - ends[inner])
    start, length = begins - left, left + period + right
    some = length >= np.maximum(least_length, least_repeats * period)
    found = np.unique(np.stack([start[some], period[some], length[some]]), axis=1)
    return [(s, size, p) for s, p, size in found.T.tolist()]


def _repeating_stretches(texts: pa.Array, width: int) -> dict[int, list[tuple[int, int]]]:
    """For each text, the stretches of words covered by ``width``-word windows that it holds twice.

    A run of at least ``width + period`` words lies within one of them.
    """
    words = split_words(texts)
    hashes, first = windows(words.hashes, words.owner, width)
    if not len(hashes):
        return {}
    keys = hashes ^ (words.owner[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words.owner) + 1, np.int64)
    np.add.at(steps, first[twice], 1)
    np.add.at(steps, first[twice] + width, -1)
    covered = np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]]).astype(np.int8)
    edge = np.flatnonzero(np.diff(words.owner)) + 1
    begins, ends = np.flatnonzero(np.diff(covered) > 0), np.flatnonzero(np.diff(covered) < 0)
    cuts = edge[covered[edge] & covered[edge + 1] == 1]
    begins, ends = np.union1d(begins, cuts), np.union1d(ends, cuts)
    text_start = np.searchsorted(words.owner, np.arange(len(texts)))
    found: dict[int, list[tuple[int, int]]] = {}
    for a, b, owner in zip(begins.tolist(), ends.tolist(), words.owner[begins].tolist()):
        found.setdefault(owner, []).append((a - int(text_start[owner]), b - int(text_start[owner])))
    return found


def find_runs(docs: DataFrame, least_length: int = 24, least_repeats: int = 3) -> DataFrame:
    """Find all runs of every whole text; returns doc_id, runs and collapsed.

    Words are separated by ASCII white space and compared exactly. A run is a
    stretch of words with smallest period p (words p apart are equal), at least
    ``least_length`` words and ``least_repeats`` (2 or more) periods long,
    which no neighbouring word extends. ``runs`` holds start, length and period
    in words, by start, then period. ``collapsed`` is the text without the
    words that a run contains after its first period, joined by single spaces.
    A null or empty text has no runs and collapses to ''. Every row of ``docs``
    gives one row; other columns are not read. Trees are built only over the
    stretches in which word windows repeat, outside of which no run can lie.
    """
    if least_repeats < 2:
        raise ValueError("a run has at least two periods")
    width = max(1, -(-least_length * (least_repeats - 1) // least_repeats))

    def find(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text")
        stretches = _repeating_stretches(texts, width)
        runs, collapsed = [], []
        for number, text in enumerate(texts.to_pylist()):
            words = (text or "").encode().split()
            found = []
            for a, b in stretches.get(number, ()):
                codes: dict[bytes, int] = {}
                symbols = [codes.setdefault(word, len(codes) + 1) for word in words[a:b]]
                found += [(a + s, size, p) for s, size, p in runs_of(symbols, least_length, least_repeats)]
            if found:
                steps = np.zeros(len(words) + 1, np.int64)
                for s, size, p in found:
                    steps[s + p] += 1
                    steps[s + size] -= 1
                words = [word for word, inside in zip(words, np.cumsum(steps).tolist()) if not inside]
            runs.append([{"start": s, "length": size, "period": p} for s, size, p in found])
            collapsed.append(b" ".join(words).decode())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                          ["doc_id", "runs", "collapsed"])

    return map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), find,
                      f"doc_id long, runs {RUNS}, collapsed string", most_bytes=4 << 20)
