import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.fingerprints import _DONORS, BINS, edit_with_successor, fingerprint, fingerprints, likeness
from tests.llm.rows import documents

ODD = [None, "", " \n ", "one", "One", "a b c d e f g", "é ü ñ 漢字 😀 x y", "a b c d e f g", "w " * 5000]


def jaccard(a, b):
    def shingles(t):
        w = t.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_estimates_jaccard():
    rng = random.Random(1)
    for size in (12, 60, 900):
        gaps = []
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(20):
                a = [f"w{rng.randrange(10**6)}" for _ in range(size)]
                cut = int(size * share)
                b = a[:cut] + [f"w{rng.randrange(10**6)}" for _ in range(size - cut)]
                a, b = " ".join(a), " ".join(b)
                p = fingerprint(pa.array([a, b]))
                gaps.append(likeness(p[:1], p[1:])[0] - jaccard(a, b))
        assert abs(np.mean(gaps)) < 0.02
        assert np.sqrt(np.mean(np.square(gaps))) < (0.12 if size < 20 else 0.05)


def plain_fingerprint(shingles):
    """Bins filled one by one from the hashes of a text's shingles."""
    bins = {}
    for h in shingles:
        bins[h >> 56] = min(bins.get(h >> 56, 1 << 64), h << 8 & (1 << 64) - 1)

    def stored(b):
        value = bins[next(d for d in [b, *_DONORS[b].tolist()] if d in bins)]
        return int(bytetext.mix(np.array([value], np.uint64) ^ bytetext.mix(np.array([b + 1], np.uint64)))[0]) & 255
    return [stored(b) if bins else 0 for b in range(BINS)]


def test_bins_equal_plain_ones():
    texts = [*ODD, *(" ".join(f"w{i * n}" for i in range(n)) for n in (1, 2, 6, 40, 900))]
    data, offsets = bytetext.utf8(pa.array(texts))
    row, value = bytetext.Words(data, offsets, bytetext.NON_SPACE).shingles(5)
    assert [p.tolist() for p in fingerprint(pa.array(texts))] == [plain_fingerprint(value[row == i].tolist()) for i in range(len(texts))]


def test_short_texts_are_told_apart():
    prints = fingerprint(pa.array([None, *(f"word{i}" for i in range(5000))]))
    assert len(np.unique(prints, axis=0)) == 5001 and prints[1:].any(axis=1).all()
    assert likeness(prints[1:-1], prints[2:]).max() < 0.1


def test_shingles_match_word_windows():
    data, offsets = bytetext.utf8(pa.array(ODD))
    row, value = bytetext.Words(data, offsets, bytetext.NON_SPACE).shingles(5)
    seen = {}
    want = [(i, tuple(w[j:j + 5])) for i, t in enumerate(ODD) if t and (w := t.lower().split()) for j in range(max(1, len(w) - 4))]
    assert [r for r, _ in want] == row.tolist()
    for (_, words), v in zip(want, value.tolist()):
        assert seen.setdefault(words, v) == v
    assert len(set(seen.values())) == len(seen)


def test_odd_texts(spark):
    docs = documents(spark, ODD).withColumn("fingerprint", F.lit("taken"))
    out = {r.row.doc_id: r.found.fingerprint for r in fingerprints(docs).collect()}
    assert len(out) == len(ODD)
    assert out[0] == out[1] == out[2] == "00" * 256
    assert out[3] == out[4] != out[5] == out[7]
    assert fingerprints(docs.limit(0)).collect() == []


def check_edits(spark, texts, docs):
    rows = sorted(edit_with_successor(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r in rows:
        own, after = texts[r.doc_id] or "", texts[r.doc_id - 1] or ""
        half = len(own) // 2
        assert r.n_chars == len(own)
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_edits_take_the_next_document(spark):
    check_edits(spark, ODD, documents(spark, ODD))
    check_edits(spark, ["only one"], documents(spark, ["only one"]))
    texts = [f"text {i} " * (i % 7) for i in range(500)]
    check_edits(spark, texts, documents(spark, texts).repartition(7))


def test_edits_of_repeated_and_null_ids(spark):
    docs = documents(spark, ["a b", "c d"]).unionByName(documents(spark, ["a b", "c d"])).unionByName(
        documents(spark, ["x", "y"]).withColumn("doc_id", F.lit(None).cast("long")))
    assert edit_with_successor(docs).count() == 6
    assert edit_with_successor(docs.limit(0)).count() == 0
