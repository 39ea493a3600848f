"""All credentials in these texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quarry.llm.secrets import find_secrets, secret_spans
from tests.conftest import data_root
from tests.llm.rows import documents

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
STRONG = {"assign": (ASSIGN, 2, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}


def strong(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(STRONG.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_strong_spans_match_the_patterns(spark):
    rng = random.Random(4)
    bits = ["token", "=", ": ", "secret", "SeCrEt", "api_key", "apikey", '"', "'", " ", "abc", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é😀",
            "short", "longervalue12", "\n", "AKIAAKIA", "passwd=", "ſecret=abcdefghijklmnop"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400)] + [None, "", "token=secret: abcdefghijklmnop", "a" * 200000]
    out = find_secrets(documents(spark, texts).withColumn("spans", F.lit("taken"))).collect()
    assert len(out) == len(texts)
    for r in out:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in STRONG] == strong(texts[r.doc_id])


def test_weak_parts_need_a_complement(spark):
    gap = "x " * 150
    texts = ["password: hunter2", "user: maria and password: hunter2", f"user: maria {gap} password: hunter2",
             "see https://db.example.org/x", "https://db.example.org/x passwd=abcd", "user: maria https://db.example.org/"]
    out = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert out == {0: [], 1: ["account", "password"], 2: [], 3: [], 4: ["endpoint", "password"], 5: []}


def test_long_parts_reach_from_their_end(spark):
    url = "https://db.example.org/"
    texts = [f"{url}{'x/' * n} {gap}passwd=abcd" for n in (90, 200, 350, 1500) for gap in ("", "y " * 20, "y " * 150)]
    texts += [f"passwd=abcd {url}{'x/' * 1500}", f"{url}{'x/' * 1500}?token=abcd"]
    out = {r.doc_id: [s.kind for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    both = ["endpoint", "password"]
    assert out == dict(enumerate([both, both, []] * 4 + [both[::-1], both]))


def test_all_documents_are_scanned(spark):
    for part in ("sf0.01", "odd"):
        path = f"{data_root()}/{part}"
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
        out = secret_spans(spark, path).collect()
        assert len(out) == len(texts)
        for r in out:
            want = strong(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert r.n_assign + r.n_access + r.n_hex == len(want)
