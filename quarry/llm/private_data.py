"""Finding personal data with patterns and a skip-chain conditional random field.

Four patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual forms.  The same data often stands elsewhere in the
document in a form that no pattern accepts: a phone number without its country
code, or the name part of an address alone.  A conditional random field
labels every token that has a digit or an @, and every word that is the name
part of an address in the same document.  Potentials join a token with its
neighbour, as in a chain, and also with distant tokens that repeat it, so that
evidence spreads through the document.  Such a graph has loops; marginals come
from loopy message passing.

The field is trained on the patterns' own findings in a bounded sample.  The
features of some tokens are hidden while training, so that the weights of the
links are learned and not only those of the features.  Tokens that repeat a
finding in a form that no pattern accepts are left out of training, as the
patterns cannot label them.  For the same reason their features tell nothing
about them later, and only their links do; what the patterns find is certain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, map_texts
from quarry.llm.training import adam, sample

KINDS = ["email", "ip", "card", "phone"]
TRAINING_TEXTS = 1000
"""Most texts that the field is trained on, each of at most TRAINING_CHARS characters."""
TRAINING_CHARS = 50_000
SURE = 0.8
"""Marginal probability from which a token counts as personal data."""
CERTAIN = 30.0
"""Log potential of a label that a pattern gives."""
FEATURES = 4096
ROUNDS = 30

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_WORD = re.compile(r"\S+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_COMPOUND = re.compile(r"[0-9._]")
_LETTER = re.compile(r"[^\W\d_]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+")
_EDGE = " \t\n\r.,;:!?\"'()[]{}<>*%&$#|"

LEAST_SHARED = 5
"""Fewest characters of a name or digits of a number that link tokens; shorter ones are often the same by chance."""
TAIL = 7
"""Numbers count as the same by this many last digits, as a country or area code may be left out."""
BARE = 9
"""Fewest digits of a number without any separator that may repeat another: shorter ones are mostly counts and order numbers."""

Span = tuple[int, int, str, int]
"""(start, order of the kind, kind, end)"""


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Going from one @ to the next takes linear time, however long a run of letters is."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", at + 1)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, ordered by start, then kind."""
    if not _TELLING.search(text):
        return []
    found = [(a, 0, "email", b) for a, b in _emails(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    found += [(m.start(), 3, "phone", m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _shape(token: str) -> str:
    """The token with digit runs as 1, 4, 6 or 9 by length and letter runs as a."""
    return _RUNS.sub(lambda m: "a" if not m[0][0].isdecimal() else "1" if len(m[0]) < 4 else "4" if len(m[0]) == 4 else "6" if len(m[0]) < 9 else "9", token)


def _features(token: str) -> list[int]:
    shape = _shape(token)
    parts = ("w" + shape[:40], "b" + shape[:3], "e" + shape[-3:], "@" if "@" in token else "-", f"n{min(20, sum(map(str.isdecimal, token)))}")
    return [zlib.crc32(p.encode()) % FEATURES for p in parts]


def _names(text: str) -> list[str]:
    """The name parts of the addresses in a text."""
    return [text[a:b].partition("@")[0].strip(_EDGE).lower() for a, b in _emails(text)]


def _is_login(name: str) -> bool:
    """Whether a name part is made up of several, and not a word that texts use anyway, like billing."""
    return len(name) >= LEAST_SHARED and bool(_COMPOUND.search(name))


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Words with a digit or an @, and the name parts of the text's addresses where they stand alone, also within a word."""
    names = set(filter(_is_login, _names(text)))
    if not names:
        yield from (m.span() for m in _TOKEN.finditer(text))
        return
    for word in _WORD.finditer(text):
        free, end = word.span()
        if "@" not in word[0] or not _emails(word[0]):
            for m in _NAME.finditer(text, free, end):
                if m[0].strip(_EDGE).lower() in names:
                    if _TELLING.search(text, free, m.start()):
                        yield free, m.start()
                    yield m.span()
                    free = m.end()
        if _TELLING.search(text, free, end):
            yield free, end


def _shared(token: str, digits: str) -> list[str]:
    """What repeated or similar tokens share: an address's name part, or the last digits of a number in groups.

    ``digits`` are the token's own after those of the numbers right before it; none if it has letters.
    """
    kept = token.strip(_EDGE)
    if not digits:
        return list(filter(_is_login, _names(token) or [kept.partition("@")[0].strip(_EDGE).lower()]))
    if _IP.fullmatch(kept):
        return [kept]
    own = _NOT_DIGIT.sub("", token)
    if kept.isdecimal() and len(digits) == len(own) < BARE:
        return []
    return [own[-TAIL:]] * (len(own) >= LEAST_SHARED and not kept.isdecimal() or len(own) >= BARE) + [digits[-TAIL:]] * (len(digits) >= TAIL)


@dataclass
class TokenGraph:
    """Tokens of a group of texts, and the links between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    beside: np.ndarray
    """Pairs of tokens with only white space between them."""
    alike: np.ndarray
    """Each token with those before it in the same text that last had the same name or last digits."""

    @classmethod
    def of(cls, texts: list[str | None]) -> TokenGraph:
        rows, features, beside, alike = [], [], [], []
        for i, text in enumerate(texts):
            if not text or not _TELLING.search(text):
                continue
            latest: dict[str, int] = {}
            free, digits = -1, ""
            for first, last in _tokens(text):
                n, token = len(rows), text[first:last]
                lead = len(token) - len(token.lstrip(_EDGE))
                kept = token.strip(_EDGE)
                if free >= 0 and text[free:first].isspace() and first - free < 4:
                    beside.append((n - 1, n))
                else:
                    digits = ""
                free = last
                digits = "" if "@" in token or _LETTER.search(token) else digits[-TAIL:] + _NOT_DIGIT.sub("", token)
                forms = _shared(token, digits)
                alike += [(k, n) for k in sorted({latest[f] for f in forms if f in latest})]
                latest.update(dict.fromkeys(forms, n))
                rows.append((i, first + lead, first + lead + len(kept)))
                features.append(_features(kept))
        table = np.array(rows, np.int64).reshape(-1, 3)
        return cls(*table.T, np.array(features, np.int64).reshape(-1, 5), np.array(beside, np.int64).reshape(-1, 2), np.array(alike, np.int64).reshape(-1, 2))


def _known(graph: TokenGraph, found: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """The label that the patterns' spans give each token, and for every other the labelled one that it repeats, or -1."""
    truth = np.zeros(len(graph.text), np.int64)
    bounds = np.searchsorted(graph.text, np.arange(len(found) + 1)).tolist()
    for spans, a, b in zip(found, bounds, bounds[1:]):
        if spans and b > a:
            firsts = np.searchsorted(graph.end[a:b], [s[0] for s in spans], "right") + a
            lasts = np.searchsorted(graph.start[a:b], [s[3] for s in spans]) + a
            for (_, order, _, _), first, last in zip(reversed(spans), firsts[::-1].tolist(), lasts[::-1].tolist()):
                truth[first:last] = order + 1
    origin = np.where(truth > 0, np.arange(len(truth)), -1).tolist()
    links = graph.alike.tolist() if truth.any() else []
    for a, b in [*links, *reversed(links)]:
        if origin[a] < 0:
            origin[a] = origin[b]
        elif origin[b] < 0:
            origin[b] = origin[a]
    return truth, np.where(truth > 0, -1, np.array(origin, np.int64))


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=-1, keepdims=True)
    return top + np.log(np.exp(x - top).sum(axis=-1, keepdims=True))


@dataclass
class SkipChainField:
    """Log potentials: per feature and label, and per pair of labels on either kind of link."""

    unary: np.ndarray
    beside: np.ndarray
    alike: np.ndarray

    def marginals(self, graph: TokenGraph, found: list[list[Span]]) -> np.ndarray:
        """Label probabilities per token by damped loopy message passing, given what the patterns found."""
        own = self.unary[graph.features].sum(axis=1)
        truth, origin = _known(graph, found)
        repeats = np.flatnonzero(origin >= 0)
        own[repeats] = 0
        own[truth > 0] = CERTAIN * np.eye(own.shape[1])[truth[truth > 0]]
        # A repeat is linked with what it repeats, however many stand between, and not with its neighbours.
        beside = graph.beside[(origin[graph.beside] < 0).all(axis=1)]
        alike = np.concatenate([graph.alike, np.stack([origin[repeats], repeats], axis=1)])
        links = np.concatenate([beside, alike])
        if not len(links):
            return np.exp(own - _log_sum(own))
        pair = np.concatenate([np.broadcast_to(self.beside, (len(beside), *self.beside.shape)),
                               np.broadcast_to((self.alike + self.alike.T) / 2, (len(alike), *self.alike.shape))])
        # Every link carries a message each way; message e goes from source[e] to target[e], and back[e] is its opposite.
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            fresh = _log_sum(((belief[source] - message[back])[:, :, None] + pair).transpose(0, 2, 1))[..., 0]
            fresh -= _log_sum(fresh)
            change = np.abs(fresh - message).max()
            message = 0.5 * (message + fresh)
            if change < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, message)
        return np.exp(belief - _log_sum(belief))

    def spans(self, texts: list[str | None]) -> list[list[Span]]:
        """Per text the patterns' spans, and what the field adds outside them."""
        found = [pattern_spans(text or "") for text in texts]
        graph = TokenGraph.of(texts)
        if not len(graph.text):
            return found
        chance = self.marginals(graph, found)
        label = np.where(chance.max(axis=1) >= SURE, chance.argmax(axis=1), 0)
        joined = set(graph.beside[:, 1].tolist())
        added: dict[int, list[Span]] = {}
        before = -2
        for n in np.flatnonzero(label).tolist():
            i, start, end, kind = int(graph.text[n]), int(graph.start[n]), int(graph.end[n]), int(label[n]) - 1
            mine = added.setdefault(i, [])
            if before == n - 1 and n in joined and label[before] == label[n]:
                start = mine.pop()[0]
            mine.append((start, kind, KINDS[kind], end))
            before = n
        for i, spans in added.items():
            base, at = found[i], 0
            reach = np.maximum.accumulate([s[3] for s in base]) if base else []
            kept = []
            for span in spans:
                while at < len(base) and base[at][0] < span[3]:
                    at += 1
                if span[0] < span[3] and (not at or reach[at - 1] <= span[0]):
                    kept.append(span)
            found[i] = sorted(base + kept)
        return found


def fit(texts: list[str], steps: int = 300, rate: float = 0.05, decay: float = 1e-4, hidden: float = 0.3) -> SkipChainField:
    """Train by pseudo-likelihood on what the patterns find: each token given its neighbours' labels.

    Each text is read twice over, so that every token has a repeat to learn from.
    """
    texts = [f"{text} \n {text}" for text in texts]
    graph, labels = TokenGraph.of(texts), len(KINDS) + 1
    weights = {"unary": np.zeros((FEATURES, labels)), "beside": np.zeros((labels, labels)), "alike": np.zeros((labels, labels))}
    truth, origin = _known(graph, [pattern_spans(text) for text in texts])
    if not truth.any():
        # Nothing to learn from, so nothing is added.
        weights["unary"][:, 0] = 5
        return SkipChainField(**weights)
    known = origin < 0
    links = {"beside": graph.beside[known[graph.beside].all(axis=1)], "alike": graph.alike[known[graph.alike].all(axis=1)]}
    rng = np.random.default_rng(5)
    target = np.eye(labels)[truth]

    def gradient(w: dict, _: int) -> dict:
        shown = rng.random(len(truth)) >= hidden
        logits = w["unary"][graph.features].sum(axis=1) * shown[:, None]
        for name, pairs in links.items():
            np.add.at(logits, pairs[:, 1], w[name][truth[pairs[:, 0]]])
            np.add.at(logits, pairs[:, 0], w[name].T[truth[pairs[:, 1]]])
        d = (np.exp(logits - _log_sum(logits)) - target) * known[:, None] / len(truth)
        out = {k: decay * v for k, v in w.items()}
        np.add.at(out["unary"], graph.features[shown], d[shown, None, :])
        for name, pairs in links.items():
            np.add.at(out[name], truth[pairs[:, 0]], d[pairs[:, 1]])
            np.add.at(out[name].T, truth[pairs[:, 1]], d[pairs[:, 0]])
        return out

    return SkipChainField(**adam(weights, gradient, steps, rate))


def train(docs: DataFrame) -> SkipChainField:
    """Fit on a bounded sample of the texts that have a digit or an @."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(
        (F.length("text") <= TRAINING_CHARS) & F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull())
    chosen = sample(docs.select("doc_id"), TRAINING_TEXTS).distinct()
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(TRAINING_TEXTS).collect()
    return fit(sorted(r.text for r in rows))


def find_private_data(docs: DataFrame, field: SkipChainField, keep: list[str] | None = None) -> DataFrame:
    """(row, found) for every row of ``docs``; ``found`` is (base, spans), lists of kind:start:end joined by commas.

    ``base`` has what the patterns find and ``spans`` also what the field adds.
    Places are in characters.  Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()

        def listed(found: list[list[Span]]) -> pa.Array:
            return pa.array([",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans) for spans in found], pa.string())
        return [listed([pattern_spans(text or "") for text in texts]), listed(shared.value.spans(texts))]

    return map_texts(docs, run, "base string, spans string", keep)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    out, free = [], 0
    for start, _, kind, end in spans:
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join(out) + text[free:]


def mask_private_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars`` to match where there is such a column.  Null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        return [pa.array([t and mask(t, s) for t, s in zip(texts, shared.value.spans(texts))], pa.string())]

    masked = map_texts(docs, run, "text string")
    new = {"text": F.col("found.text"), "n_chars": F.length("found.text").cast("long")}
    return masked.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and digest of what the patterns find, and all spans."""
    docs = corpus_table(spark, data_dir, "documents")
    found = find_private_data(docs, train(docs), ["doc_id"])
    kinds = F.split("found.base", ",")
    return found.select("row.doc_id", *(F.size(F.filter(kinds, lambda s: s.startswith(f"{k}:"))).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
