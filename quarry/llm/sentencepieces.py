"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The tokenizer's rules are compiled into one transducer over characters:

* the normaliser writes a space as the visible mark and may put one in front;
* an arc per piece reads the piece's characters and writes its id;
* a character without a piece is written as the ids of its UTF-8 bytes.

The vocabulary was built by merging, so two pieces may only follow each other
if merging would not have joined across their border.  The transducer's states
remember the last piece, and arcs that break this rule do not exist.  Composing
it with a text gives a small graph over (position, last piece).  Forbidden
borders weigh infinitely much in the tropical semiring, where weights add along
a path and the minimum wins, so its shortest path is the encoding.

No piece reads a mark after another character, so each path passes through
the border state in front of every word.  Words are composed one by one and kept.
"""

from __future__ import annotations

import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, map_texts
from quarry.llm.words import join_words, split_words

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 500_000
"""Most words whose encodings a Python worker keeps; beyond that it starts afresh."""
LONGEST_KEPT = 64

_NO_RANK = 1 << 60
_NOWHERE: dict[str, dict] = {}
"""Target of the arcs that do not exist."""


class PieceTransducer:
    """A compiled merge vocabulary with byte fallback.

    ``pieces`` maps a piece to (id, rank); merges of lower rank come first.
    ``byte_ids`` has an id per byte value.
    """

    def __init__(self, pieces: dict[str, tuple[int, int]], byte_ids: list[int], text_of: dict[int, bytes], prefix: bool = True):
        self.byte_ids, self.prefix = byte_ids, prefix
        self.bytes_of = pa.array([text_of.get(i, b"") for i in range(max(text_of, default=0) + 1)], pa.large_binary())
        self.rank = {p: r for p, (_, r) in pieces.items()}
        self.id = {p: i for p, (i, _) in pieces.items()}
        automaton = ahocorasick.Automaton()
        for piece in pieces:
            automaton.add_word(piece, (len(piece) - 1, piece))
        automaton.make_automaton()
        self.found_in = automaton.iter
        self.inner_mark = any(MARK in p.lstrip(MARK) for p in pieces)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self._after: dict[str, dict[str, dict]] = {"": {}}
        self._words: dict[str, bytes] = {}

    @classmethod
    def load(cls, model_file: str) -> PieceTransducer:
        """Compile the vocabulary of a SentencePiece model of the merge type."""
        with open(model_file, "rb") as file:
            return cls.compile(file.read())

    @classmethod
    def compile(cls, model: bytes) -> PieceTransducer:
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        if spm.encode("ﬁ   x", out_type=str) != spm.encode("ﬁ   x ", out_type=str)[:-1]:
            raise ValueError("only models that keep characters and white space as they are can be compiled")
        pieces, bytes_, text_of = {}, [0] * 256, {}
        for i in range(spm.get_piece_size()):
            piece = spm.id_to_piece(i)
            if spm.is_byte(i):
                bytes_[int(piece[3:5], 16)] = i
                text_of[i] = bytes([int(piece[3:5], 16)])
            elif not (spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)):
                pieces[piece] = (i, -round(spm.get_score(i)))
                text_of[i] = piece.replace(MARK, " ").encode()
        return cls(pieces, bytes_, text_of, spm.encode("x", out_type=str)[0].startswith(MARK))

    def _made_of(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a character.

        They are the last border that is left when the piece's own characters
        are joined by rank: the split whose parts may stand side by side as
        long as the piece itself is not there.
        """
        if piece not in self.halves:
            found = None
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                if a in self.rank and b in self.rank and self._reachable(a) and self._reachable(b) and self._border_holds(a, b, piece):
                    found = a, b
                    break
            self.halves[piece] = found
        return self.halves[piece]

    def _reachable(self, piece: str) -> bool:
        return len(piece) == 1 or self._made_of(piece) is not None

    def _border_holds(self, a: str, b: str, until: str | None = None) -> bool:
        """Whether merging by rank leaves a border between ``a`` and ``b`` (while ``until`` is not formed).

        Walks back through the merges that built both sides.  At each moment one
        part of each side touches the border.  A merge of these two would have
        happened if it came before the next merge that either takes part in.
        """
        left, right = a, b
        left_end = right_end = _NO_RANK
        while True:
            joined = self.rank.get(left + right)
            if joined is not None and left + right != until:
                # Of equal merges the leftmost goes first.
                if joined < left_end and joined <= right_end:
                    return False
            inner_left = self.rank[left] if len(left) > 1 else -1
            inner_right = self.rank[right] if len(right) > 1 else -1
            if inner_left < 0 and inner_right < 0:
                return True
            # Undo the later of the two merges; of equal ones, the right one.
            if inner_left > inner_right:
                left_end, left = inner_left, self._made_of(left)[1]
            else:
                right_end, right = inner_right, self._made_of(right)[0]

    def shortest_path(self, text: str) -> list[int]:
        """Compose the transducer with normalised text and return the ids on its shortest path.

        Merging splits the start of a text, up to any position, in one way only.
        So one path reaches each position, and the sweep keeps its last arc.
        """
        arc: list[str | None] = [None] * (len(text) + 1)
        # The state at each position: which pieces may follow there.  After bytes any may.
        states = [self._after[""]] * (len(text) + 1)
        # Longer pieces come first at each position.
        for end, (before_end, piece) in self.found_in(text):
            if arc[end + 1] is None:
                state = states[end - before_end]
                target = state.get(piece)
                if target is None:
                    last = arc[end - before_end]
                    may = self._reachable(piece) and (not last or self._border_holds(last, piece))
                    target = state[piece] = self._after.setdefault(piece, {}) if may else _NOWHERE
                if target is not _NOWHERE:
                    arc[end + 1], states[end + 1] = piece, target
        ids: list[int] = []
        at = len(text)
        while at:
            if last := arc[at]:
                ids.append(self.id[last])
                at -= len(last)
            else:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(text[at].encode())]
        ids.reverse()
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of a mark and ``word``, as 32-bit integers."""
        known = self._words.get(word)
        if known is None:
            known = array("i", self.shortest_path(MARK + word)).tobytes()
            # A word with a mark at its end, or without characters, belongs with a mark that follows.
            if word and len(word) <= LONGEST_KEPT and not word.endswith(MARK):
                if len(self._words) >= KEPT_WORDS:
                    self._words.clear()
                    self._after = {"": {}}
                self._words[word] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        marked = (MARK if self.prefix else "") + text.replace(" ", MARK)
        if self.inner_mark or marked[0] != MARK:
            return np.array(self.shortest_path(marked), np.int32)
        words = (text if self.prefix else text[1:]).split(" ")
        try:
            return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)
        except KeyError:
            return np.frombuffer(b"".join([self._word(unit[1:]) for unit in _UNIT.findall(marked)]), np.int32)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text as 32-bit integers; no text may be null."""
        if self.inner_mark or not self.prefix:
            return [self.encode(text).tobytes() for text in texts.to_pylist()]
        words, places, bounds = split_words(texts)
        # Words that hold a mark, or have one beside them for lack of characters, are left to ``encode``.
        found = [self._words.get(word) or (self._word(word) if word and MARK not in word else None) for word in words]
        out = join_words(found, places, bounds)
        for i in [i for i, ids in enumerate(out) if ids is None]:
            out[i] = self.encode(texts[i].as_py()).tobytes()
        return out

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts that ids stand for, text i from ids bounds[i] to bounds[i + 1].  Bytes that are not UTF-8 become U+FFFD."""
        pieces = self.bytes_of.take(pa.array(ids))
        data = pieces.buffers()[2]
        data = data.to_pybytes() if data else b""
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[bounds].tolist() if len(ids) else [0] * len(bounds)
        return [data[a + (self.prefix and data[a:a + 1] == b" " and a < b):b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


# Marks and the characters up to the next mark.
_UNIT = re.compile(f"{MARK}+[^{MARK}]*")

_compiled: dict[bytes, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept with its words for as long as the Python worker lives."""
    if model not in _compiled:
        _compiled.clear()
        _compiled[model] = PieceTransducer.compile(model)
    return _compiled[model]


def read_model(model_file: str | None = None) -> bytes:
    """A model file's content; by default MODEL_FILE in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``; ``found`` is (token_ids, decoded).

    Null and empty texts have no ids and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> list[pa.Array]:
        transducer = _transducer(shared.value)
        coded = transducer.encode_all(column.fill_null(""))
        bounds = np.cumsum([0, *map(len, coded)]) // 4
        ids = np.frombuffer(b"".join(coded), np.int32)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(transducer.decode(ids, bounds), pa.string())]

    return map_texts(docs, run, "token_ids array<int>, decoded string", keep)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of all documents, and the texts that they decode to."""
    found = encode_and_decode(corpus_table(spark, data_dir, "documents"), read_model(model_file), ["doc_id"])
    return found.select("row.doc_id", F.size("found.token_ids").cast("long").alias("n_tokens"), "found.token_ids", "found.decoded")
