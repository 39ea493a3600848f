"""Toxicity scores from confirmed toxic examples and unlabelled text.

No text is taken as known to be clean.  A linear model is trained with the
non-negative positive-unlabelled risk: the unlabelled sample stands for a
mixture in which a known share, the class prior, is toxic.  That share of the
loss is taken off with the toxic sample, and the remainder, an estimate of the
loss on clean text, is never allowed below zero, which would be overfitting.

Features are the words of a text and their first letters, each counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts
from quarry.llm.training import adam, fold, sample, sigmoid

TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 4000
"""Most texts of either kind that a model is fitted on."""
FEATURES = 1024
EXCESS = 4
"""Standard errors by which a feature must be more common in toxic texts."""
PREFIXES = (4, 5, 6, 7, 8)
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
DEFAULT_PRIOR = 0.01


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the words of each text and of their first bytes, in the lengths of PREFIXES, A-Z as a-z."""
    data, offsets = bytetext.utf8(column)
    words = bytetext.Words(data, offsets, bytetext.ALNUM)
    rows, values = [words.row], [words.hash]
    for size in PREFIXES:
        long = words.end - words.start > size
        start = words.start[long]
        rows.append(words.row[long])
        values.append(words.letters(start, start + size) + np.uint64(size))
    return np.concatenate(rows), np.concatenate(values)


@dataclass
class ToxicityModel:
    """Weights of the chosen feature hashes, sorted by hash, and the bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._seen = np.zeros(1 << 20, bool)
        self._seen[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def matrix(self, column: pa.Array) -> np.ndarray:
        """1 where a text has a feature."""
        row, value = features(column)
        likely = self._seen[(value >> np.uint64(44)).astype(np.int64)]
        row, value = row[likely], value[likely]
        out = np.zeros((len(column), len(self.hashes)), np.float32)
        if len(value):
            at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            same = self.hashes[at] == value
            out[row[same], at[same]] = 1
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.matrix(column) @ self.weights + self.bias).astype(np.float64)


def _each(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature hashes, text by text."""
    for i in range(len(texts)):
        yield np.unique(features(texts.slice(i, 1))[1])


def _common(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes that stand in at least ``least`` texts, and in how many.

    Hashes are first counted by their top bits alone, so that the many rare ones are never held.
    """
    rough = np.zeros(1 << 22, np.int32)
    for found in _each(texts):
        np.add.at(rough, (found >> np.uint64(42)).astype(np.int64), 1)
    likely = [found[rough[(found >> np.uint64(42)).astype(np.int64)] >= least] for found in _each(texts)]
    hashes, count = np.unique(np.concatenate(likely), return_counts=True)
    return hashes[count >= least], count[count >= least]


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Train on two samples of texts; ``prior`` is the share of toxic texts among the unlabelled.

    Without toxic examples every text scores the prior.
    """
    prior = min(max(prior, 1e-4), 0.5)
    start = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), float(np.log(prior / (1 - prior))))
    if not len(toxic) or not len(unlabelled):
        return start
    hashes, with_it = _common(toxic, 3)
    if not len(hashes):
        return start
    usual = np.zeros(len(hashes))
    for found in _each(unlabelled):
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        usual[at[hashes[at] == found]] += 1
    # Features that toxic texts have more often than chance would give, by a standard score.
    share, base = with_it / len(toxic), (usual + 1) / (len(unlabelled) + 1)
    excess = (share - base) / np.sqrt(base / len(toxic) + base / len(unlabelled))
    best = np.argsort(-excess, kind="stable")[:FEATURES]
    model = ToxicityModel(np.sort(hashes[best[excess[best] > EXCESS]]), np.zeros(0, np.float32), start.bias)
    if not len(model.hashes):
        return start
    # Text by text, as hashing takes many times a text's memory.
    positive, mixed = (np.concatenate([model.matrix(texts.slice(i, 1)) for i in range(len(texts))]) for texts in (toxic, unlabelled))

    def gradient(w: dict, _: int) -> dict:
        p, u = sigmoid(positive @ w["w"] + w["b"]), sigmoid(mixed @ w["w"] + w["b"])
        # Logistic losses: -log(s) for "toxic", -log(1 - s) for "clean".
        clean = -np.log(np.maximum(1 - u, 1e-7)).mean() + prior * np.log(np.maximum(1 - p, 1e-7)).mean()
        if clean >= 0:
            dp, du = prior * (p - 1) - prior * p, u
        else:
            dp, du = prior * p, -u
        dp, du = (dp / len(dp)).astype(np.float32), (du / len(du)).astype(np.float32)
        return {"w": dp @ positive + du @ mixed + np.float32(decay) * w["w"], "b": dp.sum() + du.sum()}

    trained = adam({"w": np.zeros(len(model.hashes), np.float32), "b": np.float32(start.bias)}, gradient, steps, rate)
    return ToxicityModel(model.hashes, trained["w"].astype(np.float32), float(trained["b"]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on bounded samples of ``docs`` marked toxic in ``labels`` (doc_id, toxic), and of all ``docs``.

    The class prior is the share of toxic rows in ``labels``, or DEFAULT_PRIOR where
    only toxic rows are labelled.  Rows without doc_id, text or label are not
    learned from.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0]
    marked = sample(labels.where("toxic = 1").select("doc_id").distinct(), TOXIC_SAMPLE)
    toxic = docs.join(F.broadcast(marked), "doc_id", "left_semi").select("text").limit(TOXIC_SAMPLE)
    mixed = docs.join(F.broadcast(sample(docs.select("doc_id").distinct(), UNLABELLED_SAMPLE)), "doc_id", "left_semi")
    texts = [pa.array([r.text for r in rows.collect()], pa.large_string()) for rows in (toxic, mixed.select("text").limit(UNLABELLED_SAMPLE))]
    return fit(*texts, DEFAULT_PRIOR if prior in (None, 1.0) else prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``, with ``found.score`` from 0 to 1.  Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda column: [pa.array(shared.value.score(column))], "score double", keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return score_toxicity(docs, train(docs, labels)).where(F.col("found.score") < threshold).select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that has seen no label of the held-out third."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(docs.where(~held_out), corpus_table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model, ["doc_id"]).select("row.doc_id", "found.score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
