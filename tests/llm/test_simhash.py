import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from tests.llm.rows import documents


def slow_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius):
    """Smallest position reachable from each, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def clustered(rng, centres, around, flips):
    """Fingerprints in dense clusters, chains and alone."""
    out = []
    for _ in range(centres):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, around)):
            for _ in range(rng.randrange(flips)):
                at ^= 1 << rng.randrange(64)
            out.append(at)
    return out


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "One two", "é Ü ü", "x " * 4000]
    base = [f"w{rng.randrange(50)}" for _ in range(300)]
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(300)] = f"new{i}"
        texts += [" ".join(copy), " ".join(f"v{rng.randrange(9)}" for _ in range(rng.randrange(1, 30)))]
    texts += texts[:20]
    docs = documents(spark, texts).withColumn("component_id", F.lit("taken"))
    out = sorted(simhash.near_duplicate_groups(docs).collect(), key=lambda r: r.doc_id)
    prints = [slow_simhash(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in out] == prints
    assert [r.component_id for r in out] == slow_groups(prints, 3)
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, [None, "alone here now", base, base + " end", "", "ALONE here  now", "other words altogether"])
    docs = docs.withColumn("key", F.lit("taken"))
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash.keep_one_per_group(docs.repartition(3))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6]
    assert kept.columns == docs.columns
    assert simhash.keep_one_per_group(docs.where("doc_id is null")).count() == 4
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_hot_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(6)
    for radius in (1, 3, 5):
        prints = clustered(rng, 12, 60, radius + 3)
        table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)], "fingerprint long, i long")
        links = simhash.link_fingerprints(table.select("fingerprint").distinct(), radius).collect()
        group = {p: p for p in prints}
        for a, b in ((r.a % 2**64, r.b % 2**64) for r in links):
            assert a != b
            old, new = group[a], group[b]
            group = {k: new if v == old else v for k, v in group.items()}
        want = slow_groups(prints, radius)
        got = [group[p] for p in prints]
        assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_close_pairs_are_exact():
    rng = random.Random(7)
    prints = np.array(clustered(rng, 40, 12, 6), np.uint64)
    n = len(prints)
    for radius in (0, 2, 3, 7):
        found = set()
        for i, j in simhash.close_pairs(prints, np.arange(n) + 1, np.full(n, n), radius):
            found |= set(zip(i.tolist(), j.tolist()))
        assert found == {(i, j) for i in range(n) for j in range(i + 1, n) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
