"""Quality grades of documents by ordinal regression on hashed text.

One weight vector scores a text; ordered thresholds cut the score into grades. Their
cumulative probabilities give the expected grade and the chance of reaching a grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.labelled import keep_rows, labelled_sample, texts_only
from stratum.llm.words import BLOCK, mix, slices, utf8, word_hashes

DIMENSION = 1 << 10   # hashed features; one more holds the share of repeated words
SAMPLE = 8000         # labelled documents a model is fitted on
LEAST = 0.5           # chance of the wanted grade from which a document is kept


def _codes() -> np.ndarray:
    """Letters, digits and other alphabets as one code each; white space and marks as they are."""
    codes = np.arange(256)
    codes[48:58], codes[65:91], codes[97:123], codes[128:] = 48, 65, 97, 128
    return codes.astype(np.uint64)


_CODES = _codes()


def text_features(column: pa.Array) -> np.ndarray:
    """A row for each text: root shares of its hashed words and runs of three character kinds,
    which share the features, and the share of words that repeat the word before."""
    data, at = utf8(column)
    n, size = len(at) - 1, np.diff(at)
    kinds = _CODES[data]
    runs = kinds.copy()
    runs[1:] += kinds[:-1] << np.uint64(8)
    runs[2:] += kinds[:-2] << np.uint64(16)
    row = np.repeat(np.arange(n), size)
    feature = (mix(runs) % np.uint64(DIMENSION)).astype(np.int64)
    x = np.bincount(row * (DIMENSION + 1) + feature, minlength=n * (DIMENSION + 1)).reshape(n, -1)
    words, first = word_hashes(column)
    row = np.repeat(np.arange(n), np.diff(first))
    feature = (words % np.uint64(DIMENSION)).astype(np.int64)
    y = np.bincount(row * (DIMENSION + 1) + feature, minlength=n * (DIMENSION + 1)).reshape(n, -1)
    x = np.sqrt(x / np.maximum(size, 1)[:, None] + y / np.maximum(np.diff(first), 1)[:, None])
    again = np.r_[False, words[1:] == words[:-1]]
    again[first[:-1][np.diff(first) > 0]] = False
    total = np.r_[0, np.cumsum(again)]
    x[:, DIMENSION] = np.sqrt((total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1))
    return x.astype(np.float32)


@dataclass
class GradeModel:
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, x: np.ndarray) -> np.ndarray:
        """Chance of reaching each grade but the lowest, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -40, 40)))


def fit_grades(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.05,
               decay: float = 1e-4) -> GradeModel:
    """Fit weights and ordered thresholds to the grades ``y`` by gradient steps on the
    likelihood. With fewer than two grades there is nothing to order: every text gets that one."""
    grades, level = np.unique(y, return_inverse=True)
    k = max(len(grades) - 1, 0)
    # Thresholds are a first one and positive steps, so they stay in order.
    p = np.zeros(x.shape[1] + k)
    if not k:
        return GradeModel(grades if len(grades) else np.zeros(1), p, np.zeros(0))
    share = np.clip([np.mean(level <= j) for j in range(k)], 1e-3, 1 - 1e-3)
    p[-k] = np.log(share[0] / (1 - share[0]))
    m, v, d = np.zeros_like(p), np.zeros_like(p), x.shape[1]
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        gaps = np.exp(p[d + 1:])
        cuts = p[d] + np.r_[0, np.cumsum(gaps)]
        score = x @ p[:d].astype(np.float32)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts, -40, 40)))
        edges = np.hstack([np.zeros((len(x), 1)), below, np.ones((len(x), 1))])
        slope = edges * (1 - edges)
        chance = np.maximum(edges[rows, level + 1] - edges[rows, level], 1e-9)
        upper, lower = slope[rows, level + 1] / chance, slope[rows, level] / chance
        to_cut = np.bincount(level, -upper, k + 1)[:k] + np.bincount(level, lower, k + 1)[1:]
        tail = np.cumsum(to_cut[::-1])[::-1]
        g = np.r_[x.T @ (upper - lower).astype(np.float32), tail[0], tail[1:] * gaps] / len(x)
        g[:d] += decay * p[:d]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return GradeModel(grades, p[:d], p[d] + np.r_[0, np.cumsum(np.exp(p[d + 1:]))])


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=BLOCK):
        x = text_features(batch.column("text")).astype(np.float16)
        yield pa.record_batch([batch.column("label"), pa.array([r.tobytes() for r in x], pa.binary())], ["label", "x"])


def fit_quality(docs: DataFrame, ratings: DataFrame, column: str = "quality", most: int = SAMPLE) -> GradeModel:
    """Fit a model on at most ``most`` rated documents; NULL ratings are ignored."""
    rows = labelled_sample(docs, ratings, column, most).mapInArrow(_vectors, "label int, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, DIMENSION + 1).astype(np.float32)
    return fit_grades(x, rows["label"].to_numpy())


def tail_probability(model: GradeModel, chance: np.ndarray, wanted: int) -> np.ndarray:
    """Chance of grade ``wanted`` or better, given that of each grade but the lowest."""
    full = np.hstack([np.ones((len(chance), 1)), chance, np.zeros((len(chance), 1))])
    return full[:, np.searchsorted(model.grades, wanted)]


def _score(model: GradeModel, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BLOCK):
            chance = model.at_least(text_features(batch.column("text")))
            grade = model.grades[0] + chance @ np.diff(model.grades)
            yield pa.record_batch([batch.column("doc_id"), pa.array(grade.astype(float)),
                                   pa.array(tail_probability(model, chance, wanted))],
                                  ["doc_id", "expected_grade", "tail_probability"])
    return run


def grade_documents(docs: DataFrame, model: GradeModel, wanted: int = 1, least: float = LEAST) -> DataFrame:
    """Grade every row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    expected_grade, tail_probability (of grade ``wanted`` or better) and keep (that chance is
    ``least`` or more). NULL counts as an empty text; both get the score of no evidence."""
    return (texts_only(docs).mapInArrow(_score(model, wanted), "doc_id long, expected_grade double, tail_probability double")
            .withColumn("keep", F.col("tail_probability") >= least))


def keep_good(docs: DataFrame, model: GradeModel, wanted: int = 1, least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` whose chance of grade ``wanted`` is ``least`` or more, unchanged."""
    return keep_rows(docs, lambda text: tail_probability(model, model.at_least(text_features(text)), wanted) >= least, BLOCK)
