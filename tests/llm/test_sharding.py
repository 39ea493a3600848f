import zlib

from pyspark.sql import functions as F

from quarry.llm.sharding import document_shards, load_map, save_map, shard_records, slot_map
from tests.conftest import data_root
from tests.llm.rows import documents


def test_shards_are_near_equal_and_gapless(spark, scratch_dir):
    path = f"{data_root()}/sf0.01"
    out = document_shards(spark, path, f"{scratch_dir}/map").collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in out} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}
    load = [0] * 16
    places = {}
    for r in out:
        load[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert max(load) - min(load) < 0.01 * sum(load) / 16
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    stored = load_map(spark, f"{scratch_dir}/map")
    assert {r.virtual_slot: r.shard for r in stored.collect()} == {r.virtual_slot: r.shard for r in out}


def test_editing_a_map_moves_few_slots(spark, scratch_dir):
    sizes = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 37 * 10 + 5).alias("bytes"))
    old = save_map(slot_map(sizes, 8), scratch_dir + "/m")
    new = save_map(slot_map(sizes, 9, old), scratch_dir + "/m")
    assert new.first().version == 2 and load_map(spark, scratch_dir + "/m", 1).count() == 1000
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (old, new))
    weight = {r.virtual_slot: r.bytes for r in sizes.collect()}
    moved = sum(weight[s] for s in weight if before[s] != after[s])
    load = [sum(weight[s] for s in weight if after[s] == k) for k in range(9)]
    assert moved < 1.2 * sum(load) / 9
    assert max(load) < 1.03 * sum(load) / 9


def test_odd_rows(spark, scratch_dir):
    docs = documents(spark, [None, "", "a", "é" * 50000]).withColumn("slot", F.lit("taken"))
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    out = shard_records(docs, scratch_dir + "/m").collect()
    assert len(out) == 12 and {r.size for r in out} == {1, 2, 100001}
    assert shard_records(docs.limit(0), scratch_dir + "/n").collect() == []
