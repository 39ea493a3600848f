"""Compressed storage of token ids.

Ids are coded by a range coder in blocks of about BLOCK ids.  A block can be
read alone: its model starts afresh, and a CRC-32 guards its bytes.  Before each
id the model predicts from three contexts:

* order 2: the id that last followed the two ids before;
* order 1: the id that last followed the id before;
* order 0: how common each range of ids is.

The coder is told which prediction is right, or else the id's range and then its
place in it.  Three adaptive tables give the chances of these outcomes: by how
often the order-2 prediction has held in its context, by the same for order 1,
and over all contexts.  Each weighs as much as its own chances for what came
lately were good.  All of this is integer arithmetic, so that every machine
reads what any other wrote.

A block is cut into lanes of consecutive ids, each with a range coder of its own
but with the same model.  Python takes one numpy step for an id of every lane.
Blocks are stored as rows of a Parquet table, each with whole documents; that
works on any store and survives lost executors.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bytetext
from quarry.llm.tables import corpus_table
from quarry.session import shared_dir

BLOCK = 1 << 21
LANES = 4096
LEAST_STEPS = 512
"""Fewest ids of a lane in a block that has more than one."""
MOST_IDS = (1 << 16) - 1
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 600_000
"""Most words whose ids a Python worker keeps; beyond that it keeps those of the texts at hand."""
WORDS_AT_ONCE = 50
"""New words that are tokenized as one text; the tokenizer takes longer for a word of a longer text."""
TEXT_BYTES = 2 << 20
"""Texts are tokenized in groups of about this many bytes, so that a word is looked up once for many uses."""

# White space but for the space itself, which only marks a text's first word.
_WHITE = r"[\t-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LOOSE = f"^ ?$|^ ?{_WHITE}|{_WHITE}$"
_SPACE = "Ġ"
"""How byte-level vocabularies write a space."""
_SURE = 3
_PAIR_BITS = 18
_CHANCE_BITS = 12
_REFRESH = 8
_31, _32, _CHANCE = np.uint64(31), np.uint64(32), np.uint64(_CHANCE_BITS)
_LOW31, _LOW32 = np.uint64(2**31 - 1), np.uint64(2**32 - 1)
_WHOLE = np.uint64(2**63 - 1)

# Outcomes 0 and 1 say that the order-2 or order-1 prediction is right.  The others are ranges of ids: four of equal
# length between neighbouring powers of two.
_sizes = [1 << max(0, power - 2) for power in range(16) for _ in range(min(4, 1 << power))]
_OUTCOMES = len(_sizes) + 2
_FIRST = np.array([0, 0, *np.cumsum([0, *_sizes[:-1]])])
_BITS = np.array([0, 0, *(size.bit_length() - 1 for size in _sizes)], np.uint64)
_RANGE = np.repeat(np.arange(2, _OUTCOMES), _sizes)


class _Model:
    """The adaptive state of a block."""

    def __init__(self, lanes: int):
        # Per context the id that came last, times four, plus how often it has held, up to _SURE.
        self.after_pair, self.after_one = np.zeros(1 << _PAIR_BITS, np.int32), np.zeros(1 << 16, np.int32)
        self.last = self.second = np.zeros(lanes, np.int64)
        self.counts = np.ones((_SURE + 1, _SURE + 1, _OUTCOMES), np.int64)
        self.recent: list[np.ndarray] = []
        self.chances: list[np.ndarray] = []
        self.mix()

    def mix(self) -> None:
        """Set the share of the coder's span that each outcome gets in each context."""
        merits = [1, 1, 1]
        if self.recent:
            seen = np.bincount(np.concatenate(self.recent), minlength=self.counts.size).reshape(self.counts.shape)
            merits = [int((seen * chance).sum()) ** 4 for chance in self.chances]
            self.counts += seen
            self.recent.clear()
        tables = [self.counts.sum(axis, keepdims=True) for axis in (1, 0, (0, 1))]
        self.chances = [(table << 16) // table.sum(2, keepdims=True) + 1 for table in tables]
        mixed = sum(chance * (merit * 256 // sum(merits)) for chance, merit in zip(self.chances, merits))
        sums = mixed.cumsum(2).reshape(-1, _OUTCOMES)
        # Every outcome gets one unit at least.
        ends = sums * ((1 << _CHANCE_BITS) - _OUTCOMES) // sums[:, -1:] + np.arange(1, _OUTCOMES + 1)
        widths = np.diff(ends, prepend=0)
        self.below, self.width = (ends - widths).ravel().astype(np.uint64), widths.ravel().astype(np.uint64)
        self.widths = widths.ravel()

    def predict(self) -> None:
        """Look up the order-2 and order-1 ids, and the context's first cell in the tables of shares."""
        self.slot = ((self.second << 16 | self.last) * 0x1E3779B1 >> 24) & (1 << _PAIR_BITS) - 1
        self.known = by_pair, by_one = self.after_pair.take(self.slot), self.after_one.take(self.last)
        self.guessed = by_pair >> 2, by_one >> 2
        self.context = (by_pair & _SURE) * (_SURE + 1) + (by_one & _SURE)

    def learn(self, ids: np.ndarray, cell: np.ndarray) -> bool:
        """Take in what came; True if the shares have changed."""
        new = (ids << 2).astype(np.int32)
        surest = new | _SURE
        for memory, slot, known in zip((self.after_pair, self.after_one), (self.slot, self.last), self.known):
            memory[slot] = np.where(known | _SURE == surest, np.minimum(known + 1, surest), new)
        self.last, self.second = ids, self.last
        self.recent.append(cell)
        if len(self.recent) < _REFRESH:
            return False
        self.mix()
        return True


def encode_lanes(ids: np.ndarray) -> list[np.ndarray]:
    """Code a (lanes, steps) array of ids; returns the 32-bit words of each lane."""
    lanes, steps = ids.shape
    model = _Model(lanes)
    words = np.zeros((lanes, steps + 2), np.uint64)
    start = np.arange(lanes) * words.shape[1]
    flat, used = words.reshape(-1), start.copy()
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, _WHOLE)
    for now in np.ascontiguousarray(ids.T):
        model.predict()
        outcome = _RANGE.take(now)
        for right in (1, 0):
            np.putmask(outcome, model.guessed[right] == now, right)
        cell = model.context * _OUTCOMES + outcome
        unit = span >> _CHANCE
        low += unit * model.below.take(cell)
        span = unit * model.width.take(cell) >> _BITS.take(outcome)
        low += span * ((now - _FIRST.take(outcome)) * (outcome > 1)).view(np.uint64)
        # Write the words that are certain, but for a carry; at most one per lane.
        done = np.flatnonzero(span <= _LOW31)
        lows, at = low.take(done), used.take(done)
        flat[at] = lows >> _31
        used[done] = at + 1
        low[done] = (lows & _LOW31) << _32
        span[done] = span.take(done) << _32
        model.learn(now, cell)
    # One more word is enough to name a number within the span that is left.
    flat[used] = low + _LOW31 >> _31
    while (carry := words >> _32).any():
        words &= _LOW32
        words[:, :-1] += carry[:, 1:]
    return [row[:n].astype("<u4") for row, n in zip(words, (used + 1 - start).tolist())]


def decode_lanes(coded: list[np.ndarray], steps: int) -> np.ndarray:
    """The (lanes, steps) array of ids that ``encode_lanes`` coded."""
    lanes = len(coded)
    model = _Model(lanes)
    words = np.zeros((lanes, max(map(len, coded)) + 4), np.uint64)
    for row, lane in zip(words, coded):
        row[1:len(lane) + 1] = lane
    # The coder looks at 63 bits, so the words it takes in begin one bit early.
    words = (words[:, :-1] << _31 | words[:, 1:] >> np.uint64(1)) & _LOW32
    flat, at = words.reshape(-1), np.arange(lanes) * words.shape[1] + 2
    code, span = words[:, 0] << _32 | words[:, 1], np.full(lanes, _WHOLE)
    out = np.zeros((steps, lanes), np.int64)
    cells = np.arange(model.widths.size)
    cell_at = np.repeat(cells, model.widths)
    for step in range(steps):
        model.predict()
        unit = span >> _CHANCE
        cell = cell_at.take((model.context << _CHANCE_BITS) + (code // unit).view(np.int64))
        outcome = cell - model.context * _OUTCOMES
        code -= unit * model.below.take(cell)
        span = unit * model.width.take(cell) >> _BITS.take(outcome)
        place = code // span
        code -= span * place
        done = np.flatnonzero(span <= _LOW31)
        places = at.take(done)
        code[done] = code.take(done) << _32 | flat.take(places)
        at[done] = places + 1
        span[done] = span.take(done) << _32
        now = np.where(outcome > 1, _FIRST.take(outcome) + place.view(np.int64), np.where(outcome == 0, *model.guessed))
        out[step] = now
        if model.learn(now, cell):
            cell_at = np.repeat(cells, model.widths)
    return out.T


def _shape(count: int) -> tuple[int, int, int]:
    """Blocks, lanes a block, and ids a lane for so many ids."""
    blocks = max(1, round(count / BLOCK))
    size = -(-count // blocks)
    lanes = min(LANES, max(1, size // LEAST_STEPS))
    return blocks, lanes, -(-size // lanes)


def pack(ids: np.ndarray) -> bytes:
    """Code ids in blocks of equal length: their count, then per block its checksum, its lanes' sizes in words, and the words.

    Numbers are little-endian, of four bytes but for the count's eight.  The last block is filled up with zeros.
    """
    if len(ids) and ids.max() >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    out = [np.array([len(ids)], "<u8").tobytes()]
    if len(ids):
        blocks, lanes, steps = _shape(len(ids))
        table = np.zeros(blocks * lanes * steps, np.int64)
        table[:len(ids)] = ids
        for block in table.reshape(blocks, lanes, steps):
            coded = encode_lanes(block)
            data = np.concatenate([np.array([*map(len, coded)], "<u4"), *coded]).tobytes()
            out += [np.array([zlib.crc32(data)], "<u4").tobytes(), data]
    return b"".join(out)


def unpack(data: bytes) -> np.ndarray:
    """The ids of ``pack``; a damaged block raises ValueError."""
    count = int(np.frombuffer(data, "<u8", 1)[0])
    if not count:
        return np.zeros(0, np.int64)
    blocks, lanes, steps = _shape(count)
    words, at, parts = np.frombuffer(data[8:len(data) // 4 * 4], "<u4"), 0, []
    for _ in range(blocks):
        checksum, sizes = words[at:at + 1], words[at + 1:at + 1 + lanes]
        end = at + 1 + lanes + int(sizes.sum())
        if end > len(words) or zlib.crc32(words[at + 1:end].tobytes()) != checksum[0]:
            raise ValueError("a block of token ids is damaged")
        parts.append(decode_lanes(np.split(words[at + 1 + lanes:end], np.cumsum(sizes)[:-1]), steps).ravel())
        at = end
    return np.concatenate(parts)[:count]


class WordTokenizer:
    """A byte-level tokenizer that keeps the ids of words it has met.

    Such a tokenizer never joins across a single space between two other
    characters, so the parts of a text between them can be encoded apart.  Only
    added tokens that hold or take in spaces do; with those, texts stay whole.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.joins = any(" " in t.content or t.lstrip or t.rstrip for t in self.tokenizer.get_added_tokens_decoder().values())
        self.begins_word = np.zeros(MOST_IDS, bool)
        self.begins_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece[0] == _SPACE and i < MOST_IDS]] = True
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [ids.astype("<u2").tobytes() if (ids := np.array(e.ids, np.uint32)).max(initial=0) < MOST_IDS else self._too_large()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        """The ids of each word with a space in front, from texts of many words each: ids that begin with a space begin a word."""
        ends = pa.array(np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words)), pa.int64())
        texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, words), pa.scalar(" ", words.type))
        data = b"".join(self._encode([" " + text for text in texts.to_pylist()]))
        starts = np.flatnonzero(self.begins_word.take(np.frombuffer(data, "<u2"))) * 2
        if len(starts) != len(words):
            raise ValueError("this tokenizer does not keep words apart")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])

    @staticmethod
    def _too_large() -> bytes:
        raise ValueError(f"ids must be below {MOST_IDS}")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 16-bit integers."""
        if self.joins:
            return self._encode(texts.to_pylist())
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        places = coded.indices.to_numpy().astype(np.int64)
        # The first word of a text has no space in front, so a space marks it among the others.
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        firsts = pc.binary_join_element_wise(nothing, coded.dictionary.take(pa.array(places[bounds[:-1]])), space).dictionary_encode()
        places[bounds[:-1]] = len(coded.dictionary) + firsts.indices.to_numpy().astype(np.int64)
        words = pa.concat_arrays([coded.dictionary, firsts.dictionary])
        at = self._look_up(words)
        found = self.ids.take(pa.array(at[places]))
        _, ends, data = found.buffers()
        data = data.to_pybytes() if data else b""
        ends = np.frombuffer(ends, np.int64)[bounds].tolist()
        lacking = np.logical_or.reduceat(found.is_null().to_numpy(zero_copy_only=False), bounds[:-1]) if len(texts) else np.zeros(0, bool)
        out = [data[a:b] for a, b in zip(ends, ends[1:])]
        whole = np.flatnonzero(lacking)
        for i, ids in zip(whole.tolist(), self._encode(texts.take(pa.array(whole)).to_pylist())):
            out[i] = ids
        return out

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each word among the kept ones, after those not met before are added."""
        # The kept words are looked up among those at hand, as a hash table of these is far smaller.
        found = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        kept = np.flatnonzero(found >= 0)
        at = np.full(len(words), -1)
        at[found[kept]] = kept
        new = np.flatnonzero(at < 0)
        if len(self.words) + len(new) > KEPT_WORDS:
            used = np.unique(at[at >= 0])
            self.words, self.ids = self.words.take(pa.array(used)), self.ids.take(pa.array(used))
            at = np.where(at < 0, -1, np.searchsorted(used, at))
        fresh = words.take(pa.array(new))
        # A word that is empty or has white space at an end may belong with a space beside it.
        odd, first = (m.to_numpy(zero_copy_only=False) for m in (pc.match_substring_regex(fresh, _LOOSE), pc.starts_with(fresh, " ")))
        kinds = [np.flatnonzero(kind) for kind in (~odd & ~first, ~odd & first, odd)]
        apart, firsts, loose = (fresh.take(pa.array(kind)) for kind in kinds)
        at[new[np.concatenate(kinds)]] = np.arange(len(self.words), len(self.words) + len(fresh))
        self.words = pa.concat_arrays([self.words, apart, firsts, loose])
        self.ids = pa.concat_arrays([self.ids, self._encode_apart(apart), pa.array(self._encode([w[1:] for w in firsts.to_pylist()]), pa.large_binary()),
                                     pa.nulls(len(loose), pa.large_binary())])
        return at


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(content: str) -> WordTokenizer:
    if content not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[content] = WordTokenizer(content)
    return _tokenizers[content]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize every row of ``docs`` and store the ids at ``path`` in ascending order of doc_id.

    ``tokenizer`` is the content of a tokenizer file.  ``end_id`` closes each
    document.  Null texts count as empty; null ids come first.  Table rows are
    (part, first, doc_ids, sizes, ids): parts follow each other, and ``first``
    counts the ids of a part before the row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u2").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def row() -> pa.RecordBatch:
            nonlocal first
            sizes = [len(b) // 2 for b in held]
            out = pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([list(doc_ids)], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int64())), pa.array([pack(np.frombuffer(b"".join(held), "<u2").astype(np.int64))], pa.binary()),
            ], names=["part", "first", "doc_ids", "sizes", "ids"])
            first += sum(sizes)
            doc_ids.clear()
            held.clear()
            return out

        size = 0
        for batch in batches:
            _, offsets = bytetext.utf8(batch.column("text"))
            for a, b in bytetext.groups(offsets, TEXT_BYTES):
                coded = _tokenizer(shared.value).encode(batch.column("text").slice(a, b - a))
                held += [c + end for c in coded]
                doc_ids += batch.column("doc_id").slice(a, b - a).to_pylist()
                size += sum(map(len, coded)) // 2
                if size >= BLOCK:
                    yield row()
                    size = 0
        if held:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "part int, first long, doc_ids array<long>, sizes array<long>, ids binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every stored document; ``ids`` is binary, as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.parquet(path)
    # One row per part, so a single ordering of them stays small.
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    parts = parts.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["offset"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())], names=["doc_id", "start", "ids"])

    return stored.join(F.broadcast(parts), "part").mapInArrow(run, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and report each document's place, size and checksum."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = path or f"{shared_dir(spark)}/token_ids-{uuid.uuid4().hex}"
    write_tokens(corpus_table(spark, data_dir, "documents"), tokenizer, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
