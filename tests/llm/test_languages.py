from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import languages
from quarry.llm.languages import ORDER, LanguageModel, detect_languages, document_languages, runs, train
from quarry.llm.bytetext import utf8
from tests.conftest import data_root
from tests.llm.rows import documents

ENGLISH = ["the cat sat on the mat", "the dog ate the hat and the cat", "that is what they said"]
GERMAN = ["der Hund und die Katze", "das ist ein schöner Tag für dich", "die Straße ist für den Hund"]


def plain(text):
    """A-Z as a-z, other ASCII signs as spaces, with spaces before the start."""
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())
    return b" " * ORDER + bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in lower)


def bits(text, learned):
    """Code length by a context tree of plain dictionaries."""
    followed = defaultdict(Counter)
    for t in map(plain, learned):
        for i in range(ORDER, len(t)):
            for order in range(ORDER + 1):
                followed[t[i - order:i]][t[i]] += 1
    total, t = 0.0, plain(text)
    for i in range(ORDER, len(t)):
        ruled_out = set()
        for order in reversed(range(ORDER + 1)):
            left = {b: n for b, n in followed.get(t[i - order:i], {}).items() if b not in ruled_out}
            whole = sum(left.values()) + len(left)
            if t[i] in left:
                total += log2(whole / left[t[i]])
                break
            if left:
                total += log2(whole / len(left))
            ruled_out |= set(left)
        else:
            total += log2(155 - len(ruled_out))
    return total


def learned(texts):
    found = np.concatenate([run for _, run in runs(*utf8(pa.array(texts)))])
    keys, counts = np.unique(found, return_counts=True)
    return keys, counts.astype(float)


def test_code_lengths_equal_a_plain_context_tree(monkeypatch):
    texts = ["the hat", "", None, "für die Katze!", "xyzzy 12345 ñandú", "t", "Привет", "the cat sat on the mat" * 5]
    want = [[bits(t or "", GERMAN), bits(t or "", ENGLISH)] for t in texts]
    model = LanguageModel({"en": learned(ENGLISH), "de": learned(GERMAN)})
    assert np.allclose(model.code_lengths(pa.array(texts)), want)
    monkeypatch.setattr(languages.bytetext, "CHUNK_BYTES", 3)
    assert np.allclose(model.code_lengths(pa.array(texts)), want), "cutting long texts changes nothing"


def test_odd_tables(spark):
    docs = documents(spark, [*ENGLISH, None, "", "12345 !?", "é", "the cat " * 100_000]).withColumn("found", F.lit("taken"))
    docs = docs.union(documents(spark, GERMAN, 20).withColumn("lang", F.lit("de")).withColumn("found", F.lit(None)))
    docs = docs.union(docs.where("doc_id = 1")).union(documents(spark, ["der Hund"]).selectExpr("null", "text", "null", "source", "n_chars", "'x'"))
    found = [(r.row.text, r.found.lang_pred, r.found.score) for r in detect_languages(docs, train(docs)).collect()]
    assert len(found) == 13 and all(0 <= score <= 1 for *_, score in found)
    assert all(lang == "und" and score == 0 for text, lang, score in found if text in (None, "", "12345 !?"))
    assert all(lang == ("de" if text in [*GERMAN, "der Hund"] else "en") for text, lang, _ in found if text in [*GERMAN, *ENGLISH, "der Hund"])
    unlabelled = docs.withColumn("lang", F.lit(None))
    assert {r.found.lang_pred for r in detect_languages(docs, train(unlabelled)).collect()} == {"und"}
    assert detect_languages(docs.limit(0), train(docs)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    path = f"{data_root()}/{scale}"
    scored = document_languages(spark, path).where("held_out").join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id")
    rows = scored.where("lang is not null and text rlike '[a-z]'").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
