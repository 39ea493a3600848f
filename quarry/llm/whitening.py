"""Whitening of embeddings by their leading principal components.

Sums and products over the vectors are Spark aggregates; only one matrix, of
the vectors' length squared, reaches the driver.  There the spectrum of the
covariance is sliced: the inertia of V - sI, read off an LDL' factorisation,
counts the eigenvalues above s.  Counts isolate each leading eigenvalue,
Rayleigh quotient iteration finds it with its vector, and two more counts just
above and below it prove its number.

A vector is left out if it is null, or holds a null or non-finite entry, or has
another length than most vectors.  Entries become the integers
floor(64 * c) + 1000000, so that sums are exact; entries beyond 2**31 in size
count as 2**31.  Directions in which the vectors do not vary have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import corpus_table

STEPS_PER_UNIT, OFFSET, LARGEST = 64, 1_000_000, 2.0**31
COMPONENTS = 32


def inertia(a: np.ndarray) -> int:
    """Number of positive eigenvalues of a symmetric matrix, from an LDL' factorisation with 1x1 and 2x2 pivots."""
    a, positive, k = a.copy(), 0, 0
    ratio = (1 + 17**0.5) / 8
    while k < len(a):
        rest = a[k:, k:]
        below = np.abs(rest[1:, 0])
        r = int(below.argmax()) + 1 if len(below) else 0
        size = 1
        if r and below[r - 1] > 0 and abs(rest[0, 0]) < ratio * below[r - 1]:
            other = np.abs(rest[r])
            other[r] = 0
            if abs(rest[0, 0]) * other.max() < ratio * below[r - 1] ** 2:
                size = 1 if abs(rest[r, r]) >= ratio * other.max() else 2
                to = 0 if size == 1 else 1
                rest[[to, r]] = rest[[r, to]]
                rest[:, [to, r]] = rest[:, [r, to]]
        pivot, column = rest[:size, :size].copy(), rest[size:, :size]
        if size == 1:
            positive += pivot[0, 0] > 0
            if pivot[0, 0]:
                rest[1:, 1:] -= np.outer(column[:, 0] / pivot[0, 0], column[:, 0])
        else:
            positive += 1  # a 2x2 pivot has one eigenvalue of each sign
            rest[2:, 2:] -= column @ np.linalg.solve(pivot, column.T)
        k += size
    return int(positive)


def leading_components(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are zero to double precision are left out.
    """
    width = len(v)
    scale = float(np.abs(v).sum(axis=1).max()) if width else 0.0
    if not scale:
        return np.zeros(0), np.zeros((width, 0))
    one, near = np.eye(width), 64 * width * np.finfo(float).eps * scale
    above = {scale + near: 0}

    def count_above(s: float) -> int:
        if s not in above:
            above[s] = inertia(v - s * one)
        return above[s]

    values, vectors = [], np.zeros((width, 0))
    rng = np.random.default_rng(5)
    for number in range(1, min(count, count_above(near)) + 1):
        high = min(s for s, n in above.items() if n < number)
        low = max(s for s, n in above.items() if n >= number)
        while True:
            alone = count_above(low) == number and count_above(high) == number - 1
            if alone or high - low <= near:
                value, vector = _rayleigh(v, one, (low + high) / 2, vectors, rng, alone)
                if low - near <= value <= high + near and np.abs(v @ vector - value * vector).max() <= near:
                    break
                if high - low <= near:
                    raise ArithmeticError(f"no vector found for eigenvalue {number} near {value}")
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(middle) >= number else (low, middle)
        if not count_above(value + 2 * near) < number <= count_above(value - 2 * near):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(v: np.ndarray, one: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator, alone: bool) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``; of equal eigenvalues the shift stays."""
    def unit(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found @ (found.T @ x)
            x = x / np.linalg.norm(x)
        return x

    x, start = unit(rng.normal(size=len(v))), shift
    for step in range(12):
        try:
            x = unit(np.linalg.solve(v - shift * one, x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = unit(np.linalg.solve(v - shift * (1 + 1e-15) * one, x))
        quotient = float(x @ v @ x)
        if step >= 3 and abs(quotient - shift) <= 1e-15 * abs(quotient):
            break
        shift = quotient if alone and step >= 2 else start
    return quotient, x


@dataclass
class Whitening:
    """What turns integer vectors into whitened ones."""

    rows: int
    sums: np.ndarray
    """Exact sum of the integer vectors per dimension."""
    values: np.ndarray
    """Leading eigenvalues of their covariance, falling."""
    vectors: np.ndarray
    explained: np.ndarray
    """Each component's share of the whole variance."""

    @property
    def centre(self) -> np.ndarray:
        """The mean, rounded, so that what is left of a vector after taking it off is still exact."""
        return (2 * self.sums + self.rows) // (2 * max(self.rows, 1))

    def apply(self, x: np.ndarray) -> np.ndarray:
        off = (self.sums - self.centre * self.rows) / max(self.rows, 1)
        return ((x - self.centre) - off) @ (self.vectors / np.sqrt(self.values))

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (rows * x - sums)**2 per vector; null where it exceeds 64 bits."""
        fits = (((x - self.centre).astype(float) * self.rows) ** 2).sum(axis=1) < 2.0**62
        apart = np.where(fits[:, None], (x - self.centre) * self.rows - (self.sums - self.centre * self.rows), 0)
        return pa.array((apart * apart).sum(axis=1), mask=~fits)


def integers(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors of a list column without nulls."""
    x = np.asarray(column.flatten(), float).reshape(-1, width)
    return np.floor(np.clip(STEPS_PER_UNIT * x, -LARGEST, LARGEST)).astype(np.int64) + OFFSET


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector can be used, and the length of these vectors: the commonest, the longer of equally common ones."""
    v = F.col(f"`{column}`").cast("array<double>")
    rows = vectors.where(v.isNotNull() & F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))))
    commonest = rows.groupBy(F.size(v).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = commonest["width"] if commonest else 0
    return rows.where(F.size(v) == width), width


def _gather(rows: DataFrame, column: str, width: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """Row count, and the sum over all rows of the matrix that ``terms`` returns for a batch of integer vectors.

    A task adds up its rows first, so each sends one matrix, line by line.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            if len(batch):
                part = terms(integers(batch.column(0), width))
                total, n = part if total is None else total + part, n + len(batch)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), pa.array(list(total))],
                                             ["line", "n", "cells"])

    parts = rows.select(F.col(f"`{column}`").cast("array<double>")).mapInArrow(add, f"line int, n long, cells array<{kind}>")
    columns = len(terms(np.zeros((1, width), np.int64))[0])
    lines = parts.groupBy("line").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("cells")[i]) for i in range(columns))).alias("cells"))
    found = sorted(lines.collect())
    return (found[0].n, np.array([r.cells for r in found])) if found else (0, np.zeros((0, columns)))


def fit(rows: DataFrame, column: str, width: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of usable vectors of length ``width``."""
    n, sums = _gather(rows, column, width, lambda x: x.sum(axis=0)[None, :], "long") if width else (0, [])
    if not n:
        return Whitening(0, np.zeros(width, np.int64), np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    model = Whitening(n, sums[0].astype(np.int64), np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    centre = model.centre

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(float)
        return x.T @ x

    off = (model.sums - centre * n) / n
    covariance = _gather(rows, column, width, products, "double")[1] / n - np.outer(off, off)
    model.values, model.vectors = leading_components((covariance + covariance.T) / 2, components)
    model.explained = model.values / max(np.trace(covariance), 1e-300)
    return model


def identity_error(rows: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    if not len(model.values):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([model.apply(x), np.ones(len(x))])
        return w.T @ w

    n, sums = _gather(rows, column, len(model.sums), products, "double")
    mean = sums[-1, :-1] / n
    return float(np.abs(sums[:-1, :-1] / n - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(rows: DataFrame, column: str, model: Whitening, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every usable row: ``found.deviation``, and ``found.whitened`` with one value per component.

    ``row`` is a struct of the columns in ``keep``, by default all.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    given = rows.select(F.struct(*(F.col(f"`{c}`") for c in keep or rows.columns)).alias("row"),
                        F.col(f"`{column}`").cast("array<double>").alias("vector"))
    schema = T.StructType([given.schema["row"], T.StructField("found", T._parse_datatype_string("deviation long, whitened array<double>"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            x = integers(batch.column("vector"), len(m.sums))
            flat = m.apply(x)
            ends = pa.array(np.arange(len(x) + 1) * flat.shape[1], pa.int32())
            found = pa.StructArray.from_arrays([m.deviation(x), pa.ListArray.from_arrays(ends, pa.array(flat.ravel()))], ["deviation", "whitened"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "found"])

    return given.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on up to 32 whitened components, one row per vector and component."""
    rows, width = usable(corpus_table(spark, data_dir, "embeddings"), "embedding")
    model = fit(rows, "embedding", width)
    error = identity_error(rows, "embedding", model)
    found = whiten(rows, "embedding", model, ["vec_id"])
    each = found.select("row.vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                       explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
