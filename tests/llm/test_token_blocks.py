import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from quarry.llm import token_blocks
from quarry.llm.token_blocks import BLOCK, TOKENIZER_FILE, WordTokenizer, pack, read_tokens, stored_tokens, unpack, write_tokens
from tests.conftest import data_root
from tests.llm.rows import documents

ODD = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline \n end", "it's <|endoftext|> fine", "é漢字😀 x y z", "\0x \0 y", "a b " * 20000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_ids_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1023, 1024, 1025, 30000, BLOCK + BLOCK // 2 + 3):
        for ids in (rng.integers(0, 65535, size), rng.integers(0, 3, size), np.zeros(size, np.int64), np.full(size, 65534),
                    np.minimum(rng.zipf(1.3, size), 50256)):
            assert np.array_equal(unpack(pack(ids)), ids)


def test_repeats_take_little_room_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(2).integers(0, 50000, 100), 200)
    data = pack(ids)
    assert len(data) < len(ids) / 4
    with pytest.raises(ValueError):
        unpack(data[:-3] + bytes([data[-3] ^ 1]) + data[-2:])
    with pytest.raises(ValueError):
        pack(np.array([65535]))


def test_words_can_be_encoded_apart(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        ours = WordTokenizer(file.read())
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(3)
    texts = [t for t in ODD if t is not None] + ["".join(rng.choices(["a", "B", "'s", "'", " ", " ", "\n", "1", ".", "é", "\x1c", "\x85", "　", "\0", "<|endoftext|>"], k=rng.randrange(25))) for _ in range(4000)]
    for text, ids in zip(texts, ours.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_found_again_after_others_were_dropped(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_blocks, "KEPT_WORDS", 12)
    with open(tokenizer_file, encoding="utf-8") as file:
        ours = WordTokenizer(file.read())
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(4)
    for _ in range(50):
        texts = [" ".join(rng.choices(["one", "two", "three", "vier", "fünf", "seis,", "", "sept.", "eight", "\n"], k=rng.randrange(9))) for _ in range(3)]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in ours.encode(pa.array(texts))] == [
            library.encode(text, add_special_tokens=False).ids for text in texts]


def test_the_memory_of_a_model_is_small_enough_for_a_cache():
    model = token_blocks._Model(1)
    assert model.after_pair.nbytes + model.after_one.nbytes < 3 << 19


def test_special_tokens_in_texts_keep_their_ids(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    (ids,) = WordTokenizer(content).encode(pa.array(["one <|endoftext|> two"]))
    assert np.frombuffer(ids, "<u2").tolist() == [505, 220, 50256, 734]
    library = Tokenizer.from_str(content)
    library.add_special_tokens([AddedToken("<gap>", lstrip=True, rstrip=True), AddedToken("<two words>")])
    texts = ["one <gap> two", "one <two words> two"]
    for text, ids in zip(texts, WordTokenizer(library.to_str()).encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark, scratch_dir, tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    docs = documents(spark, ODD).withColumn("part", F.lit("taken"))
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    write_tokens(docs, content, scratch_dir + "/a")
    out = sorted(read_tokens(spark, scratch_dir + "/a").collect(), key=lambda r: r.start)
    assert len(out) == 3 * len(ODD)
    assert [r.start for r in out] == np.cumsum([0] + [len(r.ids) // 4 for r in out])[:-1].tolist()
    write_tokens(docs.limit(0), content, scratch_dir + "/b")
    assert read_tokens(spark, scratch_dir + "/b").collect() == []


def test_all_documents_are_stored(spark, tokenizer_file):
    path = f"{data_root()}/sf0.01"
    library = Tokenizer.from_file(tokenizer_file)
    start, want = 0, {}
    for r in spark.read.parquet(f"{path}/documents.parquet").orderBy("doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [0]
        want[r.doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in stored_tokens(spark, path).collect()} == want
