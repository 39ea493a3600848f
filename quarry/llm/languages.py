"""The language of texts, by prediction by partial matching (PPM).

A language's statistics say how often each byte followed each run of up to
ORDER bytes.  The code length of a text is what an arithmetic coder would spend
on it with these statistics, never updated: each byte is coded after the longest
known run before it, and one that never followed that run costs an escape to
the next shorter run, where the bytes ruled out by the escape no longer count.
The language with the shortest code wins.

A-Z count as a-z, and every other ASCII sign as a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table, map_texts
from quarry.llm.training import fold

ORDER = 4
TEXTS_PER_LANGUAGE = 400
"""Most documents that a language is learned from."""
TEXTS = 100_000
"""Most documents learned from in all; with very many languages, each gets fewer."""
RUNS_PER_LANGUAGE = 300_000
"""Most runs of ORDER + 1 bytes that a language keeps, the commonest first."""
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2

_PLAIN = bytetext.LOWER.copy()
_PLAIN[:0x80][~bytetext.ALNUM[:0x80]] = 0x20
_PLAIN[0x30:0x3A] = 0x20
_ALPHABET = len(np.unique(_PLAIN))


def runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, run) of every byte, about a megabyte at a time: the byte and the ORDER bytes before it as one integer.

    Spaces stand before the start of a text.
    """
    for low in range(0, len(data), bytetext.CHUNK_BYTES):
        high = min(low + bytetext.CHUNK_BYTES, len(data))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, high)))
        within = np.arange(low, high) - offsets[row]
        before = max(low - ORDER, 0)
        plain = np.concatenate([np.full(ORDER - (low - before), 0x20, np.uint8), _PLAIN[data[before:high]]])
        run = np.zeros(high - low, np.int64)
        for back in range(ORDER + 1):
            byte = plain[ORDER - back:len(plain) - back]
            run |= np.where(within >= back, byte, 0x20).astype(np.int64) << 8 * back
        yield row, run


class _Statistics:
    """One language's counts, and the code lengths that follow from them."""

    def __init__(self, run: np.ndarray, count: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            grams, place = np.unique(run & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(place, count, len(grams))
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            level = {"grams": grams, "counts": counts, "contexts": contexts, "seen": np.bincount(of, counts), "kinds": np.bincount(of).astype(float)}
            if order:
                # What is left one order below once the bytes that followed here are ruled out.
                below = self.levels[-1]
                shorter = np.searchsorted(below["contexts"], contexts & ((1 << 8 * (order - 1)) - 1))
                known = below["counts"][np.searchsorted(below["grams"], grams & ((1 << 8 * order) - 1))]
                level["seen_below"] = below["seen"][shorter] - np.bincount(of, known)
                level["kinds_below"] = below["kinds"][shorter] - level["kinds"]
            self.levels.append(level)

    def bits(self, run: np.ndarray) -> np.ndarray:
        """Exact code length of the last byte of each run after the bytes before it."""
        out = np.zeros(len(run))
        todo = np.arange(len(run))
        seen, kinds = np.full(len(run), -1.0), np.zeros(len(run))
        for order in reversed(range(ORDER + 1)):
            level, key = self.levels[order], run[todo] & ((1 << 8 * (order + 1)) - 1)
            context, known = _find(level["contexts"], key >> 8)
            top = known & (seen < 0)
            seen, kinds = np.where(top, level["seen"][context], seen), np.where(top, level["kinds"][context], kinds)
            gram, hit = _find(level["grams"], key)
            out[todo[hit]] += np.log2((seen + kinds)[hit] / level["counts"][gram[hit]])
            escaped = known & ~hit & (kinds > 0)
            out[todo[escaped]] += np.log2((seen + kinds)[escaped] / kinds[escaped])
            if order:
                seen = np.where(known, level["seen_below"][context], seen)
                kinds = np.where(known, level["kinds_below"][context], kinds)
            todo, seen, kinds = todo[~hit], seen[~hit], kinds[~hit]
        out[todo] += np.log2(_ALPHABET - len(self.levels[0]["grams"]) if len(todo) else 1)
        return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


class LanguageModel:
    """Statistics of several languages; ``counts`` maps a language to its runs and how often each occurs."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.names = sorted(counts)
        self._languages = [_Statistics(*counts[name]) for name in self.names]
        self._common = np.unique(np.concatenate([counts[n][0] for n in self.names])) if counts else np.zeros(0, np.int64)
        self._bits = self._lengths(self._common)

    def _lengths(self, run: np.ndarray) -> np.ndarray:
        return np.array([s.bits(run) for s in self._languages]).reshape(len(self.names), len(run))

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits for each text in each language."""
        data, offsets = bytetext.utf8(column)
        out = np.zeros((len(column), len(self.names)))
        if self.names:
            for row, run in runs(data, offsets):
                keys, place = np.unique(run, return_inverse=True)
                at, known = _find(self._common, keys)
                bits = self._bits[:, at]
                bits[:, ~known] = self._lengths(keys[~known])
                for k, each in enumerate(bits):
                    out[:, k] += np.bincount(row, each[place], len(column))
        return out

    def detect(self, column: pa.Array) -> list[pa.Array]:
        """The language of each text, and its share of the likelihood of all languages."""
        if not self.names:
            return [pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        letters = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        bits = self.code_lengths(column)
        best = bits.argmin(axis=1)
        likely = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        names = np.where(letters, np.array(self.names, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.where(letters, likely, 0.0))]


def _text_runs(column: pa.Array) -> list[pa.Array]:
    """Each text's distinct runs and their counts."""
    found, counts = [], []
    for text in range(len(column)):
        parts = [np.unique(run, return_counts=True) for _, run in runs(*bytetext.utf8(column.slice(text, 1)))]
        found.append(np.concatenate([p[0] for p in parts] or [np.zeros(0, np.int64)]))
        counts.append(np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)]))
    return [pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))]


def train(docs: DataFrame) -> LanguageModel:
    """Learn every language in ``lang`` from up to TEXTS_PER_LANGUAGE of its documents, chosen by the hash of their id.

    Documents without id, language or text are not learned from.
    """
    named = docs.select("doc_id", F.col("lang").cast("string").alias("lang")).where("doc_id is not null and lang is not null")
    # A common language is thinned out in many parts before its documents meet.
    for keys in (["lang", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 64], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        named = named.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    chosen = named.orderBy("place", "lang").limit(TEXTS).select("doc_id", "lang").distinct()
    texts = docs.select("doc_id", "lang", "text").where("text is not null").join(F.broadcast(chosen), ["doc_id", "lang"])
    found = map_texts(texts, _text_runs, "run array<long>, count array<long>", ["lang"])
    each = found.select("row.lang", F.explode(F.arrays_zip("found.run", "found.count")).alias("one"))
    counts = each.groupBy("lang", F.col("one.run").alias("run")).agg(F.sum("one.count").alias("n"))
    common = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
    kept = counts.withColumn("place", common).where(F.col("place") <= RUNS_PER_LANGUAGE).select("lang", "run", "n").toPandas()
    return LanguageModel({lang: (of["run"].to_numpy(), of["n"].to_numpy(float)) for lang, of in kept.groupby("lang")})


def detect_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``, with ``found.lang_pred`` and ``found.score``.

    Texts that are null or have no letter, and all texts if nothing was learned,
    get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda column: shared.value.detect(column), "lang_pred string, score double", keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents by a model that has seen nothing of the held-out quarter."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    found = detect_languages(docs, train(docs.where(~held_out)), ["doc_id"])
    return found.select("row.doc_id", "found.*").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
