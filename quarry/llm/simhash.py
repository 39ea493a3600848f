"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Fingerprints that differ in few bits are linked, and linked
documents form a group.

Equal fingerprints are merged first.  The 64 bits are then cut into pieces, more
than may differ, so that two linked fingerprints agree in all but RADIUS of
the pieces; every choice of agreeing pieces is one way to bucket fingerprints.
Inside a bucket fingerprints are stored as bit planes: word w of plane b holds
bit b of 64 fingerprints.  One exclusive-or per plane then compares a
fingerprint with 64 others, and their distances are counted together in
carry-save counters.  A block of 64 is abandoned as soon as all its distances
exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts
from quarry.operators.graph import connected_components
from quarry.operators.skew import join_grouped
from quarry.session import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 2048
"""Fingerprints per side of a comparison task; larger buckets are compared tile by tile."""

_ONE = np.uint64(1)
_ALL = np.uint64(2**64 - 1)


def simhash(column: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint per text: a bit is set where over half of the shingle hashes have it.

    Shingles are runs of ``size`` white-space separated words with A-Z as a-z,
    joined by single spaces and hashed by XXH64 (seed 42).  Repeats count.  A
    shorter text is one shingle; a text without words has fingerprint zero.
    """
    prints = []
    for text in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist():
        words = text.lower().split() if text else []
        if not words:
            prints.append(0)
            continue
        joined = b" ".join(words)
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        first = np.concatenate([[0], last[:-1] + 1])
        n = max(1, len(words) - size + 1)
        ends = last[-n:].tolist()
        digest = xxhash.xxh64_intdigest
        values = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first[:n].tolist(), ends)), np.uint64, n)
        votes = np.zeros(64, np.int64)
        for at in range(0, n, 1 << 16):
            votes += np.unpackbits(values[at:at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        prints.append(int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0]))
    return np.array(prints, np.uint64)


def simhashes(docs: DataFrame, keep: list[str] | None = None, size: int = SHINGLE_WORDS) -> DataFrame:
    """(row, found) for every row of ``docs``, with ``found.fingerprint`` as a signed 64-bit integer."""
    return map_texts(docs, lambda column: [pa.array(simhash(column, size).view(np.int64))], "fingerprint long", keep)


def close_pairs(prints: np.ndarray, first: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, j) positions of fingerprints within ``radius`` bits, i comparing itself with first[i] <= j < last[i].

    Pairs come in batches of distinct i, so that a dense bucket is never listed at once.
    """
    n = len(prints)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    spans = np.where(last > first, (last - 1) // 64 - first // 64 + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(spans)])
    at = 0
    while at < n:
        # As many rows as give about a million blocks to look at.
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 20), "right")) - 1)
        row = np.repeat(np.arange(at, stop), spans[at:stop])
        block = np.arange(len(row)) - np.repeat(bounds[at:stop] - bounds[at], spans[at:stop]) + first[row] // 64
        counters = [np.zeros(len(row), np.uint64) for _ in range(max(1, radius.bit_length()))]
        # Starting the counters so that they overflow just beyond the radius.
        spare = (1 << len(counters)) - 1 - radius
        for k in range(len(counters)):
            if spare >> k & 1:
                counters[k] += _ALL
        beyond = np.zeros(len(row), np.uint64)
        for bit in range(64):
            carry = planes[bit][block] ^ (np.uint64(0) - (prints[row] >> np.uint64(bit) & _ONE))
            for counter in counters:
                both = counter & carry
                counter ^= carry
                carry = both
            beyond |= carry
            if bit % 8 == 7:
                near = np.flatnonzero(beyond != _ALL)
                if len(near) < 0.8 * len(row):
                    row, block, beyond = row[near], block[near], beyond[near]
                    counters = [counter[near] for counter in counters]
        for lane in range(64):
            j = block * 64 + lane
            hit = (beyond >> np.uint64(lane) & _ONE == 0) & (j >= first[row]) & (j < last[row])
            if hit.any():
                yield row[hit], j[hit]
        at = stop


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label, the smaller, until all links hold."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label[label], label):
            label[:] = label[label]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each bucket, at most one per fingerprint.

    Rows are sorted by bucket; whole buckets are compared together.
    """
    def compare(bucket: np.ndarray, side: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
        count = np.diff(np.append(edge, len(bucket)))
        last = np.repeat(edge + count, count)
        # Two tiles are compared with each other only; each with itself elsewhere.
        other = np.repeat(edge + np.add.reduceat(side == 1, edge), count)
        first = np.where(side == 1, other, np.arange(len(bucket)) + 1)
        first = np.where(side == 2, last, first)
        label = np.arange(len(bucket))
        for i, j in close_pairs(prints, first, last, radius):
            join_labels(label, i, j)
        linked = np.flatnonzero(label != np.arange(len(bucket)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)), pa.array(prints[label[linked]].view(np.int64))], ["a", "b"])

    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append([batch.column("bucket").to_numpy(), batch.column("side").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)])
        rows += len(batch)
        if rows < 1 << 16:
            continue
        bucket, side, prints = map(np.concatenate, zip(*held))
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut:
            yield compare(bucket[:cut], side[:cut], prints[:cut])
        held, rows = [[bucket[cut:], side[cut:], prints[cut:]]], rows - cut
    if rows:
        yield compare(*map(np.concatenate, zip(*held)))


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Bit masks, one per way to bucket, for about ``count`` distinct fingerprints.

    With p pieces, any p - radius of them agree in full for some choice.  More
    pieces make longer keys and smaller buckets, but more ways to bucket.
    """
    for pieces in range(radius + 1, 65):
        cuts = [round(i * 64 / pieces) for i in range(pieces + 1)]
        piece = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
        masks = [sum(c) for c in combinations(piece, pieces - radius)]
        if count >> min(m.bit_count() for m in masks) <= TILE:
            return masks
    raise ValueError(f"a radius of {radius} bits is too wide for {count} fingerprints")


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) links that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    A bucket of over TILE fingerprints is split into tiles, and every pair of
    tiles is compared in a group of its own, so no task takes a whole hot bucket.
    """
    masks = _bucket_masks(prints.count(), radius)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))) for m in masks))).alias("way", "key")).select(
        "fingerprint", F.xxhash64("way", "key").alias("key"))
    tiles = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).where("tiles > 1")
    keyed = keyed.join(tiles, "key", "left")
    # Tile t meets tile u in group (min, max); within it, side 1 is the smaller tile and side 2 the larger.
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    groups = F.when(F.col("tiles").isNull(), F.array(F.struct(F.col("key").alias("bucket"), F.lit(0).alias("side")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda u: F.struct(
            F.xxhash64("key", F.least(u, tile), F.greatest(u, tile)).alias("bucket"),
            F.when(u == tile, 0).when(tile < u, 1).otherwise(2).alias("side"))))
    dealt = keyed.select("fingerprint", F.explode(groups).alias("at")).select("at.bucket", "at.side", "fingerprint")
    return (dealt.repartition("bucket").sortWithinPartitions("bucket", "side")
            .mapInArrow(lambda batches: _links(batches, radius), "a long, b long"))


def _grouped(docs: DataFrame, keep: list[str], size: int, radius: int) -> DataFrame:
    """(*keep, fingerprint, component, component_id) for every row; ``component`` is a fingerprint that stands for the group."""
    rows = materialize(simhashes(docs, keep, size).select(*(f"row.{c}" for c in keep), "found.fingerprint"))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(groups, "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = join_grouped(linked, smallest, "component").select("fingerprint", "component", "component_id")
    alone = distinct.join(linked, "fingerprint", "left_anti").select(
        "fingerprint", F.col("fingerprint").alias("component"), F.col("doc_id").alias("component_id"))
    return rows.join(linked.unionByName(alone), "fingerprint")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    differing bits reach, the row's own included.  Texts without words share
    fingerprint zero.  Rows without doc_id belong to their group but cannot name
    it; it is null for a group without any doc_id.
    """
    return _grouped(docs, ["doc_id"], size, radius).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, with all its columns.

    Rows without doc_id stay only where their group has no other.  Rows that
    repeat both doc_id and text are one document.
    """
    key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.xxhash64("text"), F.length("text"))
    keyed = docs.select("doc_id", "text", key.alias("key"))
    best = _grouped(keyed, ["doc_id", "key"], size, radius).groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("best"))
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    # Joined and reduced on one key, so the texts are shuffled once.
    return rows.join(best.select("best.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
