"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

One weight per word serves all thresholds between neighbouring grades. The
expected grade is the severity of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.frames import map_slices

# ASCII letters in lower case; other ASCII but digits becomes a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32
             for c in range(256))


def features_of(text: str | None) -> set[bytes]:
    """The distinct words of a text and their beginnings, in lower case, without punctuation.

    Beginnings of four and five bytes (marked by a dash) catch inflected and
    disguised forms of a word.
    """
    words = set((text or "").encode().translate(FOLD).split())
    return words.union([w[:4] + b"-" for w in words if len(w) > 4], [w[:5] + b"-" for w in words if len(w) > 5])


@dataclass
class SeverityModel:
    """P(grade > grades[k]) is the logistic function of the summed weights minus ``thresholds[k]``."""

    weights: dict[bytes, float]
    thresholds: np.ndarray
    grades: np.ndarray  # those learnt from, in order
    flag_at: float = 0.5  # chance of more than the lowest grade from which a text counts as toxic

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > grades[k]) for each score and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_weights(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 4e-4, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Sparse weights and ordered thresholds by accelerated proximal gradient steps.

    Feature ``columns[i]`` is present in document ``rows[i]``.
    """
    top, n = int(grades.max()), len(grades)
    shares = np.array([(grades > k).mean() for k in range(top)])
    cuts, w = np.log((1 - shares) / shares), np.zeros(width)
    ahead_w, ahead_cuts, t = w.copy(), cuts.copy(), 1.0
    # Each weight has its own step, within the bound that the words beside it set:
    # frequent words don't slow down rare ones. The thresholds count like as many
    # words as a text has on average, which lets them move as fast as the weights.
    beside = np.bincount(rows, minlength=n) + len(rows) / n
    step, cut_step = 3.0 * n / np.maximum(np.bincount(columns, beside[rows], width), 1), 1.5
    for _ in range(steps):
        score = np.bincount(rows, ahead_w[columns], n)
        # Edges of each grade's interval on the latent scale, and the density there.
        edge = np.concatenate([[-np.inf], ahead_cuts, [np.inf]])
        low, high = (1 / (1 + np.exp(np.clip(score - edge[grades + i], -50, 50))) for i in (0, 1))
        inside = np.maximum(high - low, 1e-9)
        d_low, d_high = low * (1 - low) / inside, high * (1 - high) / inside
        slope = (d_high - d_low) / n
        new_w = ahead_w - step * np.bincount(columns, slope[rows], width)
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - step * penalty, 0)
        pull = np.array([d_low[grades == k + 1].sum() - d_high[grades == k].sum() for k in range(top)]) / n
        new_cuts = np.maximum.accumulate(ahead_cuts - cut_step * pull)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead_w = new_w + (t - 1) / t_next * (new_w - w)
        ahead_cuts = new_cuts + (t - 1) / t_next * (new_cuts - cuts)
        ahead_cuts = np.maximum.accumulate(ahead_cuts)
        w, cuts, t = new_w, new_cuts, t_next
    return w, cuts


def fit(docs: DataFrame, grades: DataFrame, sample: int = 6000, least_documents: int = 8) -> SeverityModel | None:
    """Fit on about ``sample`` documents graded 0, 1, 2, ... in ``grades`` (doc_id, grade).

    Grades may have gaps. Words in fewer than ``least_documents`` of them are
    left out. A fifth of the sample sets the flagging threshold, amid those with the best balance of
    misses and false alarms. ``None`` if the sample doesn't hold at least two grades.
    """
    graded = grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    share = sample / max(graded.count(), 1)
    chosen = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * float(1 << 30))

    def collect(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("grade"), pa.array([sorted(features_of(t)) for t in part.column("text").to_pylist()],
                                            pa.list_(pa.binary()))], ["grade", "words"])

    rows = map_slices(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .selectExpr("cast(grade as int) grade", "text"), collect,
                      "grade int, words array<binary>").toArrow().combine_chunks()
    y = rows["grade"].to_numpy()
    if len(set(y)) < 2:
        return None
    listed = rows["words"].combine_chunks()
    coded = listed.flatten().dictionary_encode()
    names, columns = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    at = np.repeat(np.arange(len(y)), listed.value_lengths().to_numpy())
    spread = np.bincount(columns, minlength=len(names))
    common = spread >= least_documents
    place = np.cumsum(common) - 1
    at, columns = at[common[columns]], place[columns[common[columns]]]
    levels, y = np.unique(y, return_inverse=True)
    fitted = np.arange(len(y)) % 5 != 0
    mine = fitted[at]
    w, cuts = fit_weights((np.cumsum(fitted) - 1)[at[mine]], columns[mine], y[fitted], int(common.sum()))
    words = [name for name, ok in zip(names, common) if ok]
    model = SeverityModel({words[i]: float(w[i]) for i in np.flatnonzero(w)}, cuts, levels)
    toxic = model.above(np.bincount(at, w[columns], len(y)))[:, 0]
    limits = np.linspace(0.05, 0.95, 19)
    found = [2 * ((toxic > a) & (y > 0) & ~fitted).sum() / max(1, ((toxic > a) & ~fitted).sum() + ((y > 0) & ~fitted).sum())
             for a in limits]
    best = [a for a, f in zip(limits, found) if f >= max(found) - 0.005]
    model.flag_at = float(np.median(best))
    return model


def grade_texts(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every whole text: doc_id, severity, grade, toxic_probability and is_toxic.

    ``severity`` is the expected grade. ``grade`` is the lowest one for texts that
    don't count as toxic, and the likeliest of the others for those that do. A null
    or empty text has no words and gets the severity of such a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        weights = shared.value.weights
        sums = np.array([sum(weights[w] for w in sorted(weights.keys() & features_of(t)))
                         for t in part.column("text").to_pylist()], float)
        above, grades = shared.value.above(sums), shared.value.grades
        each = -np.diff(above, axis=1, prepend=1, append=0)
        toxic = above[:, 0] > shared.value.flag_at
        likeliest = np.where(toxic, 1 + each[:, 1:].argmax(axis=1), 0)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(grades[0] + above @ np.diff(grades)), pa.array(grades[likeliest].astype(np.int32)),
             pa.array(above[:, 0]), pa.array(toxic)],
            ["doc_id", "severity", "grade", "toxic_probability", "is_toxic"])

    return map_slices(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text"), score,
                      "doc_id long, severity double, grade int, toxic_probability double, is_toxic boolean")
