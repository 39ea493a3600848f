"""Encoding texts word by word: a batch's distinct words are looked up once each, and Arrow puts the texts together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts at every space: the distinct words, the place there of each word, and where each text's words begin and end.

    Every text has at least one word, which may be empty.  No text may be null.
    """
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    bounds = split.offsets.to_numpy().astype(np.int64)
    # By way of numpy, which makes strings many times faster than to_pylist.
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64), bounds - bounds[0]


def join_words(found: list[bytes | None], places: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """Each text as the bytes found for its words; None if there are none for one of them."""
    if not len(places):
        return []
    joined = pa.array(found, pa.large_binary()).take(pa.array(places))
    _, ends, data = joined.buffers()
    data = data.to_pybytes() if data else b""
    ends = np.frombuffer(ends, np.int64)[bounds].tolist()
    lacking = np.add.reduceat(np.array([f is None for f in found], np.int64)[places], bounds[:-1]).tolist()
    return [None if n else data[a:b] for n, a, b in zip(lacking, ends, ends[1:])]
