"""All addresses and numbers in these texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quarry.llm.private_data import KINDS, find_private_data, fit, mask, mask_private_data, passes_luhn, pattern_spans, private_data_spans, train
from tests.conftest import data_root
from tests.llm.rows import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and passes_luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), order, kind, m.end()))
    return sorted(found)


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(8)
    bits = ["a", "b.c", "@", "@", "x_1", ".", "-", "+", " ", "(", ")", "1", "25", "300", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", "٣", "10.0.0.1", "_d@e.fg"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(6000)]
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    for text in texts:
        assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "+" * 10**6, "1." * 10**5, "+1 " * 10**5):
        pattern_spans(text)


def example(rng):
    number = f"{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"
    name = f"{rng.choice(['maria', 'jo', 'ines'])}.{rng.randrange(100, 999)}"
    return f"call +1 (555) {number} now or write {name}@mail.example.org about version {rng.randrange(9)}.0 and {rng.randrange(10, 99)} others"


def test_repeated_tokens_are_found_too():
    rng = random.Random(9)
    field = fit([example(rng) for _ in range(300)])
    text = "call +1 (555) 321-7654 today. " + "plain words go on here " * 40 + "again 321-7654 works; user maria.77 as in maria.77@mail.example.org, version 3.0 of 12"
    found = field.spans([text])[0]
    words = [text[start:end] for start, _, _, end in found]
    assert words == ["+1 (555) 321-7654", "321-7654", "maria.77", "maria.77@mail.example.org"]
    assert field.spans(["version 4.0 and 25 others", None, ""]) == [[], [], []]


def test_names_and_numbers_are_found_in_other_forms():
    rng = random.Random(9)
    field = fit([example(rng) for _ in range(300)])
    plain = " plain words go on here" * 40

    def words(text):
        return [text[start:end] for start, _, _, end in field.spans([text])[0]]

    address, number = "maria.lopez@mail.example.org", "+1-555-321-7654"
    assert words(f"write {address}.{plain} ask maria.lopez, or login:Maria.Lopez") == [address, "maria.lopez", "Maria.Lopez"]
    assert words(f"{plain} maria.lopez" * 20 + f" is {address}") == ["maria.lopez"] * 20 + [address]
    assert words(f"call {number} today.{plain} again 555-321-7654 works, or 321-7654 3 times") == [number, "555-321-7654", "321-7654"]
    assert words("support@mail.example.org gives support; maria.lopez does not") == ["support@mail.example.org"]


def test_ordinary_words_and_numbers_are_left_alone(spark):
    field = train(spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet"))
    texts = {
        "Write to billing@shop.example.org. Our billing team answers billing questions": "Write to [EMAIL]. Our billing team answers billing questions",
        "The server is 10.0.0.1 and the town has 10001 people": "The server is [IP] and the town has 10001 people",
        "Call +1-555-321-7654. Order number 3217654 is late": "Call [PHONE]. Order number 3217654 is late",
    }
    assert [mask(text, spans) for text, spans in zip(texts, field.spans(list(texts)))] == list(texts.values())


def test_masking():
    assert mask("ab cd ef", [(0, 0, "email", 2), (3, 1, "ip", 6), (4, 2, "card", 8)]) == "[EMAIL] [IP]"


def test_odd_rows(spark):
    texts = [None, "", "no data", "me@example.org and me@example.org", "7 " * 50000]
    docs = documents(spark, texts).withColumn("spans", F.lit("taken"))
    field = train(docs)
    out = {r.row.doc_id: r.found for r in find_private_data(docs, field).collect()}
    assert [out[i].base for i in range(3)] == ["", "", ""] and out[3].base == "email:0:14,email:19:33"
    masked = {r.doc_id: r for r in mask_private_data(docs, field).collect()}
    assert masked[0].text is None and masked[3].text == "[EMAIL] and [EMAIL]" and masked[3].n_chars == 19
    assert masked[2].text == "no data" and masked[2].spans == "taken"
    assert find_private_data(docs.limit(0), train(docs.limit(0))).collect() == []


def test_all_documents_are_searched(spark):
    path = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    out = private_data_spans(spark, path).collect()
    assert len(out) == len(texts)
    for r in out:
        want = plain_spans(texts[r.doc_id])
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [sum(w[2] == k for w in want) for k in KINDS]
        assert set(listed) <= set(r.spans.split(","))
