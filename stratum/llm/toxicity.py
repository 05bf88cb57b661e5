"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The unlabelled texts hold toxic ones too, in the share of the class prior. Their risk as
clean texts is corrected by that share of the positives' risk and never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.labelled import keep_rows, labelled_sample, texts_only
from stratum.llm.words import MARKS, slices, word_hashes

DIMENSION = 1 << 18
SAMPLE = 12_000    # labelled documents a model is fitted on
SEEN = 3           # toxic examples that must hold a word for it to count
EXCESS = 4.0       # standard deviations by which it must be more frequent in them than in all texts
CUT = 0.3          # score from which a document is called toxic


def word_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the distinct hashed words of each text, of ``wanted`` features only."""
    words, first = word_hashes(column, MARKS)
    feature = (words % np.uint64(DIMENSION)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if wanted is not None:
        hit = wanted[feature]
        row, feature = row[hit], feature[hit]
    both = np.unique(row * DIMENSION + feature)
    return both // DIMENSION, both % DIMENSION


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        row, feature = word_features(column, self.weights != 0)
        total = np.bincount(row, self.weights[feature], len(column)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_toxicity(rows: list[np.ndarray], toxic: np.ndarray, prior: float | None = None,
                 steps: int = 500, rate: float = 0.05, decay: float = 2e-6) -> ToxicityModel:
    """Fit word weights. ``rows`` are the features of each text, ``toxic`` marks the confirmed
    ones; all rows together stand for unlabelled text. ``prior`` is the share of toxic texts
    among them, by default that of the confirmed ones. Without examples every score is low."""
    toxic = np.asarray(toxic, bool)
    prior = float(toxic.mean()) if prior is None and len(toxic) else prior or 0.0
    weights = np.zeros(DIMENSION)
    if not toxic.any():
        return ToxicityModel(weights, -4.0)
    counts = np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t]), minlength=DIMENSION)
    expected = np.bincount(np.concatenate(rows), minlength=DIMENSION) * toxic.mean()
    used = np.flatnonzero((counts >= min(SEEN, toxic.sum())) & (counts - expected >= EXCESS * np.sqrt(expected) * (1 - toxic.mean())))
    place = np.full(DIMENSION, -1)
    place[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = place[np.concatenate(rows)]
    row, feature = row[feature >= 0], feature[feature >= 0]
    n, positive = len(rows), toxic / toxic.sum()
    p, m, v = np.zeros(len(used) + 1), 0.0, 0.0
    p[-1] = np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))
    for step in range(1, steps + 1):
        score = np.bincount(row, p[feature], n) + p[-1]
        chance = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
        as_clean = np.logaddexp(0, score)
        clean_slope = chance / n - prior * positive * chance
        if as_clean.mean() - prior * (positive @ as_clean) >= 0:
            slope = prior * positive * (chance - 1) + clean_slope
        else:
            slope = -clean_slope
        g = np.r_[np.bincount(feature, slope[row], len(used)), slope.sum()]
        g[:-1] += decay * p[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    weights[used] = p[:-1]
    return ToxicityModel(weights.astype(np.float32), float(p[-1]))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, feature = word_features(batch.column("text"))
        cuts = np.searchsorted(row, np.arange(1, batch.num_rows))
        yield pa.record_batch([batch.column("label"), pa.array([f.astype(np.int32).tobytes() for f in np.split(feature, cuts)], pa.binary())],
                              ["label", "words"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxic", most: int = SAMPLE) -> ToxicityModel:
    """Fit a model on at most ``most`` labelled documents: those marked 1 are the confirmed
    examples, all of them together the unlabelled text. NULL labels are ignored."""
    rows = labelled_sample(docs, labels, column, most).mapInArrow(_sample, "label int, words binary").toPandas()
    return fit_toxicity([np.frombuffer(w, np.int32) for w in rows["words"]], rows["label"].to_numpy() == 1)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score(batch.column("text")).astype(float)
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, cut: float = CUT) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= ``cut``) of every row of ``docs``
    (doc_id, text; other columns are ignored). NULL and empty texts get the score of a text
    without any known word."""
    return (texts_only(docs).mapInArrow(_score(model), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def drop_toxic(docs: DataFrame, model: ToxicityModel, cut: float = CUT) -> DataFrame:
    """The rows of ``docs`` that score below ``cut``, unchanged."""
    return keep_rows(docs, lambda text: model.score(text) < cut)
