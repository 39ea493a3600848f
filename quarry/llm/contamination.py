"""Finding benchmark passages in documents by winnowing.

A leak is a run of WINDOW_WORDS consecutive words of a benchmark item that also
stands in a document; an item of fewer words leaks only as a whole.  Both sides
are cut into k-word grams, and of the grams in each window only the one with
the smallest hash is kept.  A shared window has the same smallest gram on both
sides, so matching the kept grams misses none.  Each match is then extended to
the windows around it, and only windows that agree in every word count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts
from quarry.session import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
"""Benchmark text that one pass over the documents looks for; its index takes a few times as much memory."""


def winnow(words: bytetext.Words, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(position, hash) of the kept grams of all windows of ``length`` words, and the gram size."""
    size = (length + 1) // 2
    spans = bytetext.SpanHash(words.hash)
    n = len(words.hash)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), size
    at = np.arange(n - size + 1)
    gram = spans(at, at + size)
    windows = n - length + 1
    best, where = gram[:windows].copy(), at[:windows].copy()
    for step in range(1, length - size + 1):
        other = gram[step:step + windows]
        lower = other <= best
        best[lower] = other[lower]
        where[lower] = at[step:step + windows][lower]
    whole = words.row[:windows] == words.row[length - 1:]
    kept = np.zeros(n, bool)
    kept[where[whole]] = True
    kept = np.flatnonzero(kept)
    return kept, gram[kept], size


def _lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


class LeakIndex:
    """Kept grams and windows of a block of benchmark items, by window length."""

    def __init__(self, ids: list[str], texts: list[str | None]):
        self.ids = np.array(sorted(set(ids)), object)
        code = {item: i for i, item in enumerate(self.ids)}
        data, offsets = bytetext.utf8(pa.array(texts, pa.large_string()))
        words = bytetext.Words(data, offsets, bytetext.ALNUM)
        counts = np.diff(words.first)
        item = np.array([code[i] for i in ids], np.int64)
        length = np.minimum(counts, WINDOW_WORDS)
        spans = bytetext.SpanHash(words.hash)
        self.by_length = {}
        for size in sorted(set(length[length > 0].tolist())):
            start = np.flatnonzero((length[words.row] == size) & (np.arange(len(words.row)) + size <= words.first[words.row + 1]))
            pairs = np.unique(np.stack([spans(start, start + size), item[words.row[start]].astype(np.uint64)]), axis=1)
            windows, first = np.unique(pairs[0], return_index=True)
            kept, gram, _ = winnow(words, size)
            grams = np.unique(gram[length[words.row[kept]] == size])
            self.by_length[size] = grams, windows, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)

    def find(self, column: pa.Array) -> list[pa.Array]:
        """Per text: word count, positions of words inside leaked windows, and the items they come from."""
        data, offsets = bytetext.utf8(column)
        words = bytetext.Words(data, offsets, bytetext.ALNUM)
        spans = bytetext.SpanHash(words.hash)
        edge = np.zeros(len(words.row) + 1, np.int64)
        leaks = []
        for length, (grams, windows, first, items) in self.by_length.items():
            kept, gram, size = winnow(words, length)
            kept = kept[_lookup(grams, gram) >= 0]
            start = np.unique((kept[:, None] - np.arange(length - size + 1)).ravel())
            start = start[(start >= 0) & (start + length <= len(words.row))]
            start = start[words.row[start] == words.row[start + length - 1]]
            window = _lookup(windows, spans(start, start + length))
            start, window = start[window >= 0], window[window >= 0]
            edge[start] += 1
            edge[start + length] -= 1
            row, window = np.unique(np.stack([words.row[start], window]), axis=1)
            count = first[window + 1] - first[window]
            at = np.repeat(first[window + 1] - np.cumsum(count), count) + np.arange(count.sum())
            leaks.append(np.stack([np.repeat(row, count), items[at]]))
        hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        leaks = np.unique(np.concatenate(leaks, axis=1), axis=1) if leaks else np.zeros((2, 0), np.int64)
        rows = np.arange(words.rows + 1)
        position = hit - words.first[words.row[hit]]
        return [pa.array(np.diff(words.first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(words.row[hit], rows), pa.int32()), pa.array(position, pa.int32())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(leaks[0], rows), pa.int32()),
                                         pa.array(self.ids[leaks[1]], pa.string()))]


def find_leaks(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, found) for every row of ``docs``; ``found`` is (n_words, hit_words, items).

    ``hit_words`` are positions of words inside leaked windows and ``items`` the
    sorted ids of the items they come from.  Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z taken as a-z.  Null and empty texts
    have no words, on either side; a null item id is listed as "null".

    Benchmarks above ``block_bytes`` are looked for block by block, and the
    results are merged per document, so memory does not grow with the benchmark.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    if blocks > 1:
        # The row number must be the same in each pass, so it is stored.
        keep = docs.columns if keep is None else keep
        docs = materialize(docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), "text")
                           .withColumn("number", F.monotonically_increasing_id()))

    def one_pass(block: int, columns: list[str] | None) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(LeakIndex([r.item_id for r in rows], [r.text for r in rows]))
        return map_texts(docs, lambda column: index.value.find(column),
                         "n_words long, hit_words array<int>, items array<string>", columns)

    if blocks == 1:
        return one_pass(0, keep)
    found = one_pass(0, ["row", "number"])
    for block in range(1, blocks):
        found = found.unionByName(one_pass(block, ["row", "number"]))
    merged = found.groupBy("row.number").agg(
        F.first("row.row").alias("row"), F.first("found.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"))
    return merged.select("row", F.struct("n_words", "hit_words", "items").alias("found"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    return find_leaks(docs, items).where(F.size("found.hit_words") == 0).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items leaked."""
    found = find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"), ["doc_id"])
    hits = F.size("found.hit_words").cast("long")
    return found.select("row.doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
