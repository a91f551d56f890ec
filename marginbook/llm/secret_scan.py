"""Secret scanning: fixed patterns, and a small convolutional network beside them.

The patterns give sure findings. The network reads every other candidate, a
long run of credential characters, together with the text around it, and adds
those that look like the labelled findings it was trained on. Candidates longer
than its window are read in overlapping pieces.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices
from marginbook.llm.labelled_secrets import labelled

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # runs are maximal, so this equals filtering whole runs
KINDS = ("assign", "access", "hex", "learned")

# A candidate is a run of credential or address characters.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@:-]{12,}")
BEFORE, INSIDE, AFTER = 20, 40, 4
STEP = INSIDE // 2
WIDTH = BEFORE + INSIDE + AFTER

Span = tuple[int, int, int]  # start, place in KINDS, end


def known_spans(text: str) -> list[Span]:
    """The findings of the fixed patterns, in order."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs the network looks at."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def pieces(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping windows over a whole candidate and its surroundings, each of WIDTH bytes.

    Other characters than ASCII become ``~``.
    """
    found = []
    for at in range(start, max(start + 1, end - STEP), STEP):
        stop = min(end, at + INSIDE)
        parts = text[max(0, at - BEFORE):at].rjust(BEFORE, "\0"), text[at:stop].ljust(INSIDE, "\0"), text[stop:stop + AFTER]
        found.append("".join(parts).ljust(WIDTH, "\0").encode("ascii", "replace").replace(b"?", b"~"))
    return found


@dataclass
class CharacterNetwork:
    """Embedding, one convolution over five characters, maximum over places, logistic output."""

    embedding: np.ndarray  # 128 x e
    filters: np.ndarray  # 5 * e x f
    offsets: np.ndarray  # f
    output: np.ndarray  # f + 1, the constant last
    threshold: float = 0.5

    @classmethod
    def start(cls, seed: int = 1, e: int = 8, f: int = 24) -> "CharacterNetwork":
        dice = np.random.default_rng(seed)
        return cls(dice.normal(0, 0.5, (128, e)), dice.normal(0, (2 / (5 * e)) ** 0.5, (5 * e, f)),
                   np.zeros(f), dice.normal(0, 0.3, f + 1))

    def _forward(self, letters: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = self.embedding[letters]
        patches = np.concatenate([seen[:, i:WIDTH - 4 + i] for i in range(5)], axis=2)
        active = np.maximum(patches @ self.filters + self.offsets, 0)
        top = active.argmax(axis=1)
        pooled = np.take_along_axis(active, top[:, None], axis=1)[:, 0]
        return patches, top, pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -50, 50)))

    def probabilities(self, windows: list[bytes]) -> np.ndarray:
        letters = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
        return np.concatenate([self._forward(letters[i:i + 2000])[3] for i in range(0, len(letters), 2000)])

    def learn(self, letters: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of gradient descent."""
        patches, top, pooled, p = self._forward(letters)
        error = (p - labels) * weights / len(labels)
        d_pooled = error[:, None] * self.output[:-1] * (pooled > 0)
        self.output -= rate * np.append(pooled.T @ error, error.sum())
        chosen = np.take_along_axis(patches, top[:, :, None], axis=1)  # document x filter x patch
        d_patch = d_pooled[:, :, None] * self.filters.T
        self.filters -= rate * np.einsum("df,dfp->pf", d_pooled, chosen)
        self.offsets -= rate * d_pooled.sum(axis=0)
        e = self.embedding.shape[1]
        for i in range(5):
            np.add.at(self.embedding, letters[np.arange(len(letters))[:, None], top + i],
                      -rate * d_patch[:, :, i * e:(i + 1) * e])


def train(windows: list[bytes], labels: list[bool], recall: float = 0.98, rounds: int = 12) -> CharacterNetwork:
    """Fit the network; its threshold is the highest that keeps ``recall`` on a held-out fifth.

    Half of the windows lose the text before the candidate, so that the
    candidate itself has to count.
    """
    letters = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH).copy()
    y, dice, net = np.array(labels, float), np.random.default_rng(7), CharacterNetwork.start()
    order = dice.permutation(len(y))
    test, fitted = order[:len(y) // 5], order[len(y) // 5:]
    weights = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for turn in range(rounds):
        dice.shuffle(fitted)
        for i in range(0, len(fitted), 64):
            rows = fitted[i:i + 64]
            seen = letters[rows]
            seen[dice.random(len(rows)) < 0.5, :BEFORE] = 0
            net.learn(seen, y[rows], weights[rows], 0.3 * (1 - turn / rounds))
    found = np.sort(net._forward(letters[test[y[test] > 0]])[3])
    net.threshold = float(found[int((1 - recall) * len(found))])
    return net


def fit(docs: DataFrame, sample: int = 4000, examples: int = 3000) -> CharacterNetwork:
    """Train on the labelled ``examples`` and on at most ``sample`` windows of ``docs``, chosen by a hash.

    Of the latter, those that a fixed pattern covers are findings, and the
    others show what else the corpus holds; every fifth of these is also learnt
    in capitals, as whole texts may be written so.
    """

    def collect(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in part.column("text").to_pylist():
            known = known_spans(text) if text else []
            for a, b in candidates(text) if text else []:
                is_known = any(s < b and a < e for s, _, e in known)
                rows += [(piece, is_known) for piece in pieces(text, a, b)]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.bool_())], ["window", "found"])

    rows = map_slices(docs.selectExpr("cast(text as string) text"), collect, "window binary, found boolean")
    chosen = [(bytes(r["window"]), r["found"]) for r in rows.groupBy(F.xxhash64("window").alias("rank"), "window").agg(
        F.max("found").alias("found")).orderBy("rank", "window").limit(sample).collect()]
    chosen += [(window.upper(), False) for window, is_known in chosen[::5] if not is_known]
    chosen += [(piece, is_secret) for text, a, b, is_secret in labelled(examples) for piece in pieces(text, a, b)]
    return train([window for window, _ in chosen], [is_secret for _, is_secret in chosen])


def listed(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Findings in every whole text, in code points with an exclusive end.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    patterns' findings), spans (all findings) and n_learned. A null text has
    no findings. Without a network only the patterns count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        net, texts = shared.value, [text or "" for text in part.column("text").to_pylist()]
        known = [known_spans(text) for text in texts]
        added: list[list[Span]] = [[] for _ in texts]
        open_ = [(i, a, b) for i, text in enumerate(texts) for a, b in candidates(text)
                 if not any(s < b and a < e for s, _, e in known[i])]
        if net is not None and open_:
            read = [pieces(texts[i], a, b) for i, a, b in open_]
            begins = np.cumsum([0] + [len(r) for r in read[:-1]])
            chances = np.maximum.reduceat(net.probabilities([piece for r in read for piece in r]), begins)
            for (i, a, b), p in zip(open_, chances):
                if p >= net.threshold:
                    added[i].append((a, 3, b))
        count = lambda kind: pa.array([sum(s[1] == kind for s in spans) for spans in known], pa.int64())
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), count(0), count(1), count(2),
             pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in known]),
             pa.array([listed(spans + more) for spans, more in zip(known, added)], pa.string()),
             pa.array([len(more) for more in added], pa.int64())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned"])

    return map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), search,
                      "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                      "n_learned long")
