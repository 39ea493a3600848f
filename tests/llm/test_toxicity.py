"""The insults in these texts are made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.toxicity import drop_toxic, fit, toxicity_scores
from tests.conftest import data_root
from tests.llm.rows import documents


def texts(rng, count, toxic):
    out = []
    for _ in range(count):
        words = [f"word{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["blorgh", "Snarfing", "snarfer"])
        out.append(" ".join(words))
    return out


def test_learns_from_mixed_text(spark):
    rng = random.Random(2)
    mixed = texts(rng, 500, False) + texts(rng, 60, True)
    model = fit(pa.array(texts(rng, 150, True)), pa.array(mixed), 60 / 560)
    assert (model.score(pa.array(texts(rng, 200, True))) >= 0.7).mean() > 0.95
    assert (model.score(pa.array(texts(rng, 200, False))) >= 0.7).mean() < 0.02
    assert model.score(pa.array([None, ""])).max() < 0.7


def test_without_examples_nothing_is_dropped(spark):
    docs = documents(spark, ["a b", None, "", "x " * 50000]).withColumn("score", F.lit("taken"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 4
    assert drop_toxic(docs.limit(0), labels).count() == 0
    assert drop_toxic(docs, spark.createDataFrame([(None, 1), (0, None), (1, 1), (0, 1)], "doc_id long, toxic int")).count() == 4


def test_held_out_accuracy(spark):
    path = f"{data_root()}/sf0.1"
    scored = toxicity_scores(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in scored)
    assert hits / sum(r.predicted for r in scored) > 0.8
    assert hits / sum(r.toxic for r in scored) > 0.85
