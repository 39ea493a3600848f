import random
import re

from pyspark.sql import functions as F

from quarry.llm.contamination import benchmark_contamination, drop_leaks, find_leaks
from tests.conftest import data_root
from tests.llm.rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(texts, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add("null" if item is None else str(item))
    sizes = {len(k) for k in windows}
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((len(w), sorted(hit), sorted(found)))
    return out


def compare(spark, texts, items, **more):
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumn("found", F.lit(1))
    found = find_leaks(docs, table, **more).orderBy("row.doc_id").collect()
    assert [(r.found.n_words, r.found.hit_words, r.found.items) for r in found] == brute_force(texts, items)


def test_against_brute_force(spark):
    rng = random.Random(3)
    # Few different words, so that runs repeat, overlap and tie.
    item_texts = [" ".join(rng.choices("ab", k=rng.choice([1, 4, 9, 10, 11, 30]))) for _ in range(8)]
    item_texts += ["É1, Straße-x y z 漢字 one two three four five six", None, "", "!?", item_texts[0]]
    items = list(enumerate(item_texts[:-1])) + [(None, item_texts[-1]), (3, "q r s t")]
    texts = [" ".join(rng.choices("abc", weights=[5, 5, 1], k=rng.randrange(80))) for _ in range(60)]
    texts += [None, "", "...", "x é1 STRASSE É1 straße X Y z 漢字 ONE\ntwo three; four five six!", "Q-R-S-T", "a " * 3000]
    compare(spark, texts, items)
    compare(spark, texts, items, block_bytes=60)
    compare(spark, texts, [])


def test_only_leaking_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [f"start {passage[9:80]} end", "clean text", None, " ".join(passage.split()[:9])]
    kept = drop_leaks(documents(spark, texts), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert kept.columns == documents(spark, texts).columns


def test_all_documents_are_reported(spark):
    path = f"{data_root()}/sf0.01"
    out = benchmark_contamination(spark, path).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{path}/benchmark.parquet").collect()]
    want = dict(zip(docs, brute_force(docs.values(), items)))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in out} == {k: (n, len(h), len(i)) for k, (n, h, i) in want.items()}
    assert any(r.contaminated for r in out)
