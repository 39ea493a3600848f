"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but junk may fill just a part of one.  A
text is cut into passages of PASSAGE_WORDS words.  Each is encoded by a small
network, a gated attention weighs the passages, and the weighted mean of their
encodings is scored.  Encoder, attention and score are learned together from
the document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts
from quarry.llm.training import adam, fold, sample, sigmoid

PASSAGE_WORDS = 50
LABELLED_SAMPLE = 6000
"""Most labelled documents that a model is fitted on."""
HIDDEN, GATE = 24, 12
THRESHOLD = 0.7
FOLDS, HELD_OUT = 4, 2

# Byte classes whose shares describe a passage: every ASCII sign by itself, and letters, digits and the rest by kind.
_CLASS = np.zeros(256, np.int64)
_SIGNS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASS[_SIGNS] = np.arange(len(_SIGNS)) + 6
_CLASS[0x30:0x3A], _CLASS[0x41:0x5B], _CLASS[0x61:0x7B] = 1, 2, 3
_CLASS[0x80:], _CLASS[0x0A], _CLASS[0x20] = 4, 5, 0
_CLASSES = len(_SIGNS) + 6
WIDTH = _CLASSES + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, first): a row per passage, and the first passage of each text, with one more entry than texts.

    A text without words has one passage of zeros.
    """
    data, offsets = bytetext.utf8(column)
    words = bytetext.Words(data, offsets, bytetext.NON_SPACE)
    counts = np.diff(words.first)
    each = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(each)])
    out = np.zeros((first[-1], WIDTH))
    if len(words.row):
        within = np.arange(len(words.row)) - words.first[words.row]
        passage = first[words.row] + within // PASSAGE_WORDS
        heads = np.flatnonzero(np.diff(passage, prepend=-1))
        of_byte = np.repeat(passage[heads], np.diff(np.append(words.start[heads], len(data))))
        kinds = np.bincount(of_byte * _CLASSES + _CLASS[data[words.start[0]:]], minlength=len(out) * _CLASSES)
        size = np.maximum(np.bincount(of_byte, minlength=len(out)), 1)
        out[:, :_CLASSES] = np.sqrt(kinds.reshape(-1, _CLASSES) / size[:, None])
        count = np.bincount(passage, minlength=len(out))
        many = np.maximum(count, 1)
        out[:, -4] = np.log1p(count)
        out[:, -3] = np.bincount(passage, words.end - words.start, len(out)) / many / 10
        # Words already met in the text, alone and with their successor.
        for k, values in ((2, words.hash), (1, words.hash + np.uint64(3) * np.append(words.hash[1:], np.uint64(0)))):
            key = bytetext.mix(values) ^ bytetext.mix(words.row.astype(np.uint64) + np.uint64(1))
            again = np.ones(len(key))
            again[np.unique(key, return_index=True)[1]] = 0
            out[:, -k] = np.bincount(passage, again, len(out)) / many
    return out, first


@dataclass
class QualityModel:
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh((x - w["mean"]) / w["spread"] @ w["encode"] + w["shift"])
        tone, gate = np.tanh(h @ w["tone"]), sigmoid(h @ w["gate"])
        energy = (tone * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[bag])
        attention = energy / np.add.reduceat(energy, first[:-1])[bag]
        pooled = np.add.reduceat(attention[:, None] * h, first[:-1], axis=0)
        return {"bag": bag, "h": h, "tone": tone, "gate": gate, "attention": attention, "pooled": pooled,
                "score": sigmoid(pooled @ w["judge"] + w["bias"])}

    def score(self, column: pa.Array) -> np.ndarray:
        return self.forward(*passages(column))["score"]


def fit(x: np.ndarray, first: np.ndarray, good: np.ndarray, steps: int = 800, batch: int = 128, rate: float = 0.01,
        decay: float = 1e-4) -> QualityModel:
    """Train on the passages of labelled documents; ``good`` is 0 or 1 per document.

    Without any document every text scores 0.5.
    """
    rng = np.random.default_rng(11)
    sizes = {"encode": (WIDTH, HIDDEN), "tone": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "judge": (HIDDEN,)}
    learned = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in sizes.items()} | {"shift": np.zeros(HIDDEN), "bias": np.zeros(())}
    fixed = {"mean": np.zeros(WIDTH), "spread": np.ones(WIDTH)}
    if not len(good):
        return QualityModel({k: np.zeros_like(v) for k, v in learned.items()} | fixed)
    fixed = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 0.05}

    def gradient(w: dict, _: int) -> dict:
        docs = rng.integers(0, len(good), batch)
        count = first[docs + 1] - first[docs]
        bounds = np.concatenate([[0], np.cumsum(count)])
        rows = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[docs], count)
        model = QualityModel(w | fixed)
        f = model.forward(x[rows], bounds)
        bag, h, tone, gate, attention = f["bag"], f["h"], f["tone"], f["gate"], f["attention"]
        d_score = (f["score"] - good[docs]) / batch
        d_pooled = d_score[:, None] * w["judge"]
        d_attention = (d_pooled[bag] * h).sum(axis=1)
        d_energy = attention * (d_attention - np.add.reduceat(attention * d_attention, bounds[:-1])[bag])
        d_mixed = d_energy[:, None] * w["attend"]
        d_tone, d_gate = d_mixed * gate * (1 - tone**2), d_mixed * tone * gate * (1 - gate)
        d_h = attention[:, None] * d_pooled[bag] + d_tone @ w["tone"].T + d_gate @ w["gate"].T
        d_in = d_h * (1 - h**2)
        out = {"encode": ((x[rows] - fixed["mean"]) / fixed["spread"]).T @ d_in, "shift": d_in.sum(axis=0), "tone": h.T @ d_tone,
               "gate": h.T @ d_gate, "attend": (tone * gate).T @ d_energy, "judge": f["pooled"].T @ d_score, "bias": d_score.sum()}
        return {k: g + decay * w[k] for k, g in out.items()}

    return QualityModel(adam(learned, gradient, steps, rate) | fixed)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of ``docs`` with a 0 or 1 in ``labels`` (doc_id, quality).

    Rows without doc_id or label are not learned from.
    """
    chosen = sample(labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)"),
                    LABELLED_SAMPLE)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").limit(LABELLED_SAMPLE)

    def vectors(column: pa.Array) -> list[pa.Array]:
        x, first = passages(column)
        return [pa.ListArray.from_arrays(pa.array(first * WIDTH, pa.int32()), pa.array(x.ravel().astype(np.float32)))]

    found = map_texts(rows, vectors, "x array<float>", ["quality"]).select("row.quality", "found.x").toPandas()
    bags = [np.asarray(v, float).reshape(-1, WIDTH) for v in found["x"]]
    return fit(np.concatenate(bags) if bags else np.zeros((0, WIDTH)), np.cumsum([0, *map(len, bags)]), found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``, with ``found.score`` from 0 to 1.  Null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda column: [pa.array(shared.value.score(column))], "score double", keep)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents by a model that has seen no label of the held-out quarter."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(docs.where(~held_out), corpus_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model, ["doc_id"]).select("row.doc_id", "found.score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
