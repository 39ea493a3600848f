"""Document fingerprints by one-permutation MinHash.

All five-word shingles of a text are hashed once.  The top bits of a hash
choose one of BINS bins, and each bin keeps its smallest hash.  An empty bin
copies a filled one, in an order fixed per bin by its own random permutation
(optimal densification), so that two texts' bins still agree with a chance
equal to the Jaccard similarity of their shingle sets.  Only the low BITS bits
of each bin, mixed with its number, are stored; ``likeness`` takes off the
agreement that so few bits show by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts

SHINGLE_WORDS = 5
BINS = 256
BITS = 8

_EMPTY = np.uint64(2**64 - 1)
_BIN_KEYS = bytetext.mix(np.arange(1, BINS + 1, dtype=np.uint64))
_DONORS = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def fingerprint(column: pa.Array) -> np.ndarray:
    """(rows, BINS) low-order bin bytes.  Texts without words get zeros throughout."""
    parts = []
    for data, offsets in bytetext.texts(column):
        words = bytetext.Words(data, offsets, bytetext.NON_SPACE)
        row, value = words.shingles(SHINGLE_WORDS)
        bins = np.full(words.rows * BINS, _EMPTY)
        np.minimum.at(bins, row * BINS + (value >> np.uint64(56)).astype(np.int64), value << np.uint64(8))
        bins = bins.reshape(words.rows, BINS)
        filled = bins != _EMPTY
        some = filled.any(axis=1)
        at, empty = np.nonzero(~filled & some[:, None])
        for step in range(BINS):
            donor = _DONORS[empty, step]
            found = filled[at, donor]
            bins[at[found], empty[found]] = bins[at[found], donor[found]]
            at, empty = at[~found], empty[~found]
            if not len(at):
                break
        # Mixed with its bin, as all bins of a short text hold the same few hashes.
        low = (bytetext.mix(bins ^ _BIN_KEYS) & np.uint64(2**BITS - 1)).astype(np.uint8)
        low[~some] = 0
        parts.append(low)
    return np.concatenate(parts) if parts else np.zeros((0, BINS), np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, row by row, of two arrays of fingerprints.

    A text without words is wholly like another such text and unlike any other.
    """
    chance = 2.0 ** -BITS
    agree = ((a == b).mean(axis=1) - chance) / (1 - chance)
    agree = np.clip(agree, 0.0, 1.0)
    return np.where(a.any(axis=1) != b.any(axis=1), 0.0, agree)


def to_hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints]


def fingerprints(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``, with ``found.fingerprint`` as hex digits.

    Null texts, empty texts and texts without words get an all-zero fingerprint.
    """
    return map_texts(docs, lambda column: [pa.array(to_hex(fingerprint(column)), pa.string())], "fingerprint string", keep)


def _runs_with_successor(docs: DataFrame) -> DataFrame:
    """Texts as sorted runs of falling doc_id, each ended by the row that follows it.

    Runs are ranges of doc_id with about equal row counts, so the texts are
    shuffled once.  A ``guest`` row is the first row of the next run, shown to
    the run before it; the last run is followed by the first row of all.  Null
    ids come last, and equal ids are ordered by text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cuts = [i / (2 * parts) for i in range(1, 2 * parts)]
    edges = sorted({int(e) for e in rows.approxQuantile("doc_id", cuts, 0.1 / parts)})
    run = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e >= F.col("doc_id"))) if edges else F.lit(0)
    rows = rows.withColumn("run", F.when(F.col("doc_id").isNull(), len(edges) + 1).otherwise(run))
    # One row per run, so their number is bounded by the session's partition count.
    heads = sorted(tuple(r) for r in rows.groupBy("run").agg(F.max("doc_id")).collect())
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    before = spark.createDataFrame(before, "head long, earlier int")
    placed = rows.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("head")), "left").select(
        "doc_id", "text", F.explode(F.when(F.col("earlier").isNull(), F.array(F.struct("run", F.lit(False).alias("guest"))))
                                    .otherwise(F.array(F.struct("run", F.lit(False).alias("guest")),
                                                       F.struct(F.col("earlier").alias("run"), F.lit(True).alias("guest"))))).alias("at"))
    return (placed.select("at.run", "at.guest", "doc_id", "text").repartition(parts, "run")
            .sortWithinPartitions("run", "guest", F.desc_nulls_last("doc_id"), "text"))


def edit_with_successor(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a half-replaced edit of it, and how alike they are.

    The edit replaces the last half of a text's characters (rounded down) by as
    many from the start of the next document in falling doc_id order; the last
    is followed by the first.  ``near_edited`` compares a text with its edit and
    ``near_next`` with the next document.  It shows how fingerprints respond to a
    change of known size on the corpus at hand.  One row per row of ``docs``;
    null texts count as empty.
    """
    def compare(rows: pa.Table, prints: np.ndarray) -> pa.RecordBatch:
        text = rows["text"].to_pylist()
        edits, kept = [], np.flatnonzero(~rows["guest"].to_numpy()[:-1])
        for i in kept:
            half = len(text[i]) // 2
            edits.append(text[i][:len(text[i]) - half] + text[i + 1][:half])
        edited = fingerprint(pa.array(edits, pa.large_string()))
        return pa.RecordBatch.from_arrays([
            rows["doc_id"].combine_chunks().take(pa.array(kept)),
            pa.array([len(text[i]) for i in kept], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edits], pa.string()),
            pa.array(to_hex(prints[kept]), pa.string()), pa.array(to_hex(edited), pa.string()),
            pa.array(likeness(prints[kept], edited)), pa.array(likeness(prints[kept], prints[kept + 1])),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_print = None, np.zeros((0, BINS), np.uint8)
        for batch in batches:
            _, offsets = bytetext.utf8(batch.column("text"))
            for first, end in bytetext.groups(offsets):
                part = pa.Table.from_batches([batch.slice(first, end - first)])
                prints = np.concatenate([last_print, fingerprint(part["text"])])
                rows = pa.concat_tables([last, part]) if last else part
                if len(rows) > 1:
                    yield compare(rows, prints)
                # copied, so that a whole batch is not held for one row
                last, last_print = rows.slice(len(rows) - 1).take([0]), prints[-1:].copy()

    return _runs_with_successor(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced edits."""
    return edit_with_successor(corpus_table(spark, data_dir, "documents"))
