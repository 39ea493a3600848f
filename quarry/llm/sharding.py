"""Sharding by fixed virtual slots.

Records hash into SLOTS slots that never change.  A small map says which shard
holds each slot.  It is built from the bytes per slot so that shards are near
equal in size, stored under a version number, and edited rather than rebuilt
when sizes or the number of shards change, so that few slots move.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quarry.llm.tables import corpus_table
from quarry.session import materialize, shared_dir

SLOTS = 4096
SHARDS = 16
SLACK = 0.01
"""How far above the mean a shard may stay when a map is edited."""


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a record key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, rows) of records with ``virtual_slot`` and ``size``; at most one row per slot."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def slot_map(sizes: DataFrame, shards: int = SHARDS, previous: DataFrame | None = None, slack: float = SLACK) -> DataFrame:
    """(version, virtual_slot, shard): a map under which shards are near equal in bytes.

    Slots are placed from the largest to the smallest, each into the shard with
    the fewest bytes so far.  With a ``previous`` map the result is its next
    version, and a slot stays where it was unless its shard would go over the
    mean by more than ``slack``.  The slots are bounded in number, so they are
    placed in one row.
    """
    if previous is None:
        known = sizes.select("virtual_slot", "bytes", F.lit(None).cast("int").alias("was"), F.lit(0).alias("version"))
    else:
        known = previous.select("virtual_slot", F.col("shard").alias("was"), "version").join(sizes, "virtual_slot", "full").select(
            "virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"), "was", F.coalesce("version", F.lit(0)).alias("version"))
    one = known.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "was")), asc=False).alias("slots"),
                    F.sum("bytes").alias("total"), (F.max("version") + 1).alias("version"))
    limit = F.col("total") / shards * (1 + slack)

    def place(state: Column, slot: Column) -> Column:
        load = state["load"]
        stays = (slot["was"] < shards) & (F.get(load, slot["was"]) + slot["bytes"] <= limit)
        least = (F.array_position(load, F.array_min(load)) - 1).cast("int")
        chosen = F.when(stays, slot["was"]).otherwise(least)
        return F.struct(F.transform(load, lambda x, i: x + F.when(i == chosen, slot["bytes"]).otherwise(0)).alias("load"),
                        F.concat(state["shards"], F.array(chosen)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("load"), F.array().cast("array<int>").alias("shards"))
    placed = one.select("version", "slots", F.aggregate("slots", start, place, lambda state: state["shards"]).alias("shards"))
    return placed.select("version", F.explode(F.arrays_zip("slots", "shards")).alias("x")).select(
        "version", F.col("x.slots.virtual_slot").alias("virtual_slot"), F.col("x.shards").alias("shard"))


def save_map(slots: DataFrame, path: str) -> DataFrame:
    """Append a map version to the table at ``path`` and return that version as stored."""
    slots = materialize(slots)
    slots.write.mode("append").partitionBy("version").parquet(path)
    return slots


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored map version, the latest by default."""
    stored = spark.read.parquet(path)
    version = version or stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def place_records(records: DataFrame, slots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    A shard lists its virtual slots in order and each slot's records by doc_id,
    so only one slot's records are ever sorted together.
    """
    first = sizes.join(slots, "virtual_slot").select("virtual_slot", "shard", (F.sum("rows").over(
        W.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")).alias("first"))
    inside = F.row_number().over(W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    # At most SLOTS rows.
    return records.join(F.broadcast(first), "virtual_slot").withColumn("slot", F.col("first") + inside - 1).drop("first")


def shard_records(docs: DataFrame, map_path: str, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus one for a separator; a null text
    has none.  The slot comes from doc_id, or from the text where that is null.
    The map is stored at ``map_path``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = materialize(docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.coalesce(F.col("doc_id").cast("string"), text)).alias("virtual_slot")))
    sizes = materialize(slot_sizes(records))
    return place_records(records, save_map(slot_map(sizes, shards, previous), map_path), sizes)


def document_shards(spark: SparkSession, data_dir: str, map_path: str | None = None) -> DataFrame:
    """All documents in SHARDS shards of near equal bytes."""
    map_path = map_path or f"{shared_dir(spark)}/slot_map-{uuid.uuid4().hex}"
    placed = shard_records(corpus_table(spark, data_dir, "documents"), map_path)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
