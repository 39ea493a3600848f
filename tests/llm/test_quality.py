import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.quality import fit, passages, quality_scores, score_quality, train
from tests.conftest import data_root
from tests.llm.rows import documents


def test_passages_cover_whole_texts():
    texts = [None, "", " \n", "one", "a b " * 60, "é " * 51]
    x, first = passages(pa.array(texts))
    assert np.diff(first).tolist() == [1, 1, 1, 1, 3, 2]
    assert not x[:3].any() and x[3:].any(axis=1).all()
    alone, _ = passages(pa.array(texts[4:5]))
    assert np.allclose(alone, x[first[4]:first[5]])


def test_one_bad_passage_is_noticed():
    good = "The quick brown fox jumps over the lazy dog near the river bank today. "
    bad = "@@## $$%% ^^&& @@## $$%% ^^&& "
    texts = [good * n for n in range(4, 44)] * 3 + [good * n + bad * 8 + good * (44 - n) for n in range(4, 44)] * 3
    model = fit(*passages(pa.array(texts)), np.repeat([1.0, 0.0], 120))
    assert model.score(pa.array([good * 50]))[0] > 0.7
    assert model.score(pa.array([good * 30 + bad * 8 + good * 20]))[0] < 0.3


def test_odd_tables(spark):
    docs = documents(spark, ["a b", None, ""]).withColumn("found", F.lit("taken"))
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.found.score for r in score_quality(docs, train(docs, empty)).collect()] == [0.5] * 3
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 0), (1, None), (2, 0), (1, 0)], "doc_id long, quality int")
    assert all(0 <= r.found.score <= 1 for r in score_quality(docs, train(docs, labels)).collect())
    assert score_quality(docs.limit(0), train(docs.limit(0), labels)).collect() == []


def test_held_out_accuracy(spark):
    path = f"{data_root()}/sf0.01"
    scored = quality_scores(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
