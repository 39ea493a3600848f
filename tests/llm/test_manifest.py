import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest
from tests.conftest import data_root
from tests.llm.rows import DOCS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if row[f] is None else str(row[f]) for f in FIELDS]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """(root, proof of each leaf): plain pairing, level by level."""
    nodes = [(n, [i]) for i, n in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("", run[1][0]) if k == 0 and len(run) == 2 else (run[0][0], "") if k else ("", ""))
            above.append((h(*(n for n, _ in run)), [x for _, below in run for x in below]))
        nodes = above
    return nodes[0][0], proofs


def fold(node, proof):
    for before, after in proof:
        node = h(before, node, after)
    return node


def expected(rows):
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))):
        trees[r["lang"]].append(r)
    langs = sorted(trees, key=lambda t: b"" if t is None else b"=" + t.encode())
    subroots = {t: tree([leaf_of(r) for r in trees[t]]) for t in langs}
    root, tops = tree([subroots[t][0] for t in langs]) if langs else (None, [])
    out = []
    for t, top in zip(langs, tops):
        for r, proof in zip(trees[t], subroots[t][1]):
            whole = proof + top
            changed = dict(r)
            if r["n_chars"] is not None and r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0:
                changed["n_chars"] += 1
            folded = fold(leaf_of(changed), whole)
            out.append((r["doc_id"], leaf_of(r), subroots[t][0], root, h(*(a + b for a, b in whole)), folded, folded == root))
    return out


def check(spark, path, rows):
    got = [tuple(r) for r in manifest.document_manifest(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


@pytest.mark.parametrize("digits", [2, 10])
def test_equals_plain_trees(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    path = f"{data_root()}/odd"
    check(spark, path, [r.asDict() for r in spark.read.parquet(f"{path}/documents.parquet").collect()])


@pytest.mark.parametrize("langs", [[], ["en"], ["en"] * 4 + ["de"], [None, "", "é", "z", "en", None, "en"] * 3])
def test_small_and_odd_tables(spark, scratch_dir, monkeypatch, langs):
    monkeypatch.setattr(manifest, "DIGITS", 1)
    rows = [(None if i == 5 else i // 2 if i > 8 else i, None if i == 3 else "é\n" * i, lang, None, None if i == 2 else i) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("node", F.lit("taken"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    check(spark, scratch_dir, [r.asDict() for r in docs.collect()])
