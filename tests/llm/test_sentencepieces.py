import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from quarry.llm.sentencepieces import PieceTransducer, document_pieces, encode_and_decode, read_model
from tests.conftest import data_root
from tests.llm.rows import documents

ODD = ["  Hello  world\n\tx é 😀\x00 ▁a", "aaaa aaaaa aaaaaaa", "      x", "\n\n\n", "ﬁ   x ", " ", "100000", "======>>>", "漢字かな", "x" * 3000]


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_equals_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ours = PieceTransducer.compile(model)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("abetinor s .=-\nTHé0▁", k=rng.randrange(60))) for _ in range(2000)]
    for text in texts:
        ids = ours.encode(text)
        assert ids.tolist() == library.encode(text)
        assert ours.decode(ids, np.array([0, len(ids)])) == [text.replace("▁", " ")]


def test_odd_rows(spark, model):
    docs = documents(spark, [None, "", *ODD]).withColumn("token_ids", F.lit("taken"))
    out = {r.row.doc_id: r.found for r in encode_and_decode(docs, model).collect()}
    assert out[0] == out[1] and out[0].token_ids == [] and out[0].decoded == ""
    assert [out[i + 2].decoded for i in range(len(ODD))] == [t.replace("▁", " ") for t in ODD]
    assert encode_and_decode(docs.limit(0), model).collect() == []


def test_all_documents_round_trip(spark, model):
    path = f"{data_root()}/sf0.01"
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    out = document_pieces(spark, path).collect()
    assert {r.doc_id: r.decoded for r in out} == texts
    assert all(r.token_ids == library.encode(texts[r.doc_id]) for r in out)
