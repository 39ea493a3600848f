import random

import corpus_pipeline
from tests.llm.rows import documents


def write(spark, folder, docs, labels, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, scratch_dir):
    """Insults and addresses are made up for this test."""
    rng = random.Random(3)

    def text(*extra):
        words = [f"word{rng.randrange(5000)}" for _ in range(80)] + list(extra)
        rng.shuffle(words)
        return " ".join(words)

    passage = " ".join(f"item{i}" for i in range(20))
    clean = [text() for _ in range(300)]
    toxic = [text("blorgh", "blorgh") for _ in range(60)]
    others = [clean[0], clean[1] + " .", f"before {passage} after", "Write to ines@mail.example.org please now", None]
    docs = documents(spark, clean + toxic + others)
    labels = [(i, 1, int(300 <= i < 340)) for i in range(0, 340)]
    write(spark, scratch_dir, docs, labels, [(1, passage)])
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert len([i for i in out if i < 300]) >= 297
    assert not [i for i in out if 300 <= i < 363]
    assert out[363].text == "Write to [EMAIL] please now" and out[363].token_ids
    assert 364 in out


def test_empty_and_odd_documents(spark, scratch_dir):
    docs = documents(spark, [None, "", "a", "a"])
    write(spark, f"{scratch_dir}/some", docs.unionByName(docs), [], [])
    assert corpus_pipeline.run(spark, f"{scratch_dir}/some").count() == 2
    write(spark, f"{scratch_dir}/none", docs.limit(0), [], [])
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
