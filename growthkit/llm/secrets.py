"""Finding secrets in text by patterns and by a linear-chain conditional random field."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.sampling import labelled_sample

# Kind, pattern, group whose length counts, and least length. In this order spans that start together are listed.
BASE = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16)]
LEARNT = "tagged"
OUTSIDE, BEGIN, INSIDE = range(3)
_PIECE = re.compile(r"[A-Za-z0-9]+|[^\x00-\x7f\s]+|\s+|[^\sA-Za-z0-9]")
_NAMES = re.compile(r"pass|secret|token|key|auth|credential", re.I)
# Shapes of tokens by number: letters and digits by kind and length, then each ASCII mark, other scripts, and no token.
MARKS, OTHER, NONE, SHAPES = 176, 304, 305, 306
# A tag can only continue a secret that has begun.
_ALLOWED = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])
CORE, EDGE = 96, 16  # tokens that a chain tags, and that it looks at on either side of them
FEATURES = 14 * SHAPES + 4
BLOCK = 300_000  # tokens that are tagged together


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the matches of the fixed patterns, in order."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(BASE)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _shape(token: str) -> int:
    if not token.isascii():
        return OTHER
    if not token.isalnum():
        return MARKS + ord(token)
    kinds = [not token.isalpha(), token != token.upper(), token != token.lower(), not token.strip("0123456789abcdef")]  # digits, small, capital, hex
    return 11 * sum(1 << n for n, kind in enumerate(kinds) if kind) + min(len(token), 40) // 4


class _Codes(dict):
    """What matters about a token as one number: shape, whether it names a secret, whether it is long. -1 for white space."""

    def __missing__(self, piece: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[piece] = -1 if piece.isspace() else 4 * _shape(piece) + 2 * bool(_NAMES.search(piece)) + (len(piece) >= 12)
        return self[piece]


@dataclass
class Tokens:
    """The tokens of a text: where they start and end, and the numbers of each one's features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, text: str, codes: _Codes) -> Tokens:
        pieces = _PIECE.findall(text)
        code = np.fromiter(map(codes.__getitem__, pieces), np.int32, len(pieces))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        starts, real = np.append(0, ends)[:-1], code >= 0
        code = code[real]
        named = np.convolve(code >> 1 & 1, [0, 1, 1, 1, 1])[:len(code)] > 0 if len(code) else code  # one of the four tokens before is a name
        shape, name = np.pad(code >> 2, (2, 1), constant_values=NONE), np.pad(code >> 1 & 1, (1, 0))
        own, before = shape[2:-1], shape[1:-2]
        file = 2 * int(name.any()) + int(50 * np.count_nonzero(own == MARKS + ord("=")) > len(code))
        features = [own, before + SHAPES, shape[:-3] + 2 * SHAPES, shape[3:] + 3 * SHAPES, own + (4 + 2 * name[1:] + name[:-1]) * SHAPES,
                    before + (8 + (code & 1)) * SHAPES, own + (10 + file) * SHAPES, 14 * SHAPES + 2 * named + (code & 1)]
        return cls(starts[real], ends[real], np.stack(features).astype(np.int16))


def chains(lengths: np.ndarray) -> np.ndarray:
    """The tokens of each chain, for texts of these numbers of tokens that follow each other; -1 beyond a text's ends.

    Every token is in the middle part of one chain. Chains overlap, so that it also has tokens around it.
    """
    first, own = np.append(0, np.cumsum(lengths)), -(-lengths // CORE)
    text = np.repeat(np.arange(len(lengths)), own)
    number = np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own)
    at = (first[text] + number * CORE)[:, None] + np.arange(-EDGE, CORE + EDGE)
    return np.where((at >= first[text][:, None]) & (at < first[text + 1][:, None]), at, -1)


@dataclass
class TagModel:
    """Weights of features by tag, and of a tag by the one before it."""

    emit: np.ndarray
    move: np.ndarray

    def scores(self, features: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each chain's scores by place and tag. What lies beyond a text is outside."""
        scores = np.zeros((features.shape[1] + 1, 3))
        for row in features:
            scores[:-1] += self.emit[row]
        scores[-1] = 0, -1e4, -1e4
        return scores[at]

    def tags(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of all chains at once, by the Viterbi algorithm."""
        move, (n, length, _) = self.move + _ALLOWED, scores.shape
        best, links = (scores[:, 0] + _ALLOWED[OUTSIDE]).T, np.zeros((length, 3, n), np.int8)
        for t in range(1, length):
            step = np.empty_like(best)
            for to in range(3):
                a, b, c = (best[k] + move[k, to] for k in range(3))
                top = np.maximum(a, b)
                links[t, to] = np.where(c > top, 2, b > a)
                step[to] = np.maximum(top, c) + scores[:, t, to]
            best = step
        tags, every = np.zeros((length, n), np.int8), np.arange(n)
        tags[-1] = best.argmax(0)
        for t in range(length - 1, 0, -1):
            tags[t - 1] = links[t, tags[t], every]
        return tags.T


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _fit(features: np.ndarray, at: np.ndarray, answer: np.ndarray, weight: np.ndarray, rounds: int = 60, penalty: float = 0.01) -> TagModel:
    """Fit by the gradient of the tags' likelihood, over all chains at once, each counted ``weight`` times.

    ``features`` and ``answer`` go by place in the chains ``at``, beyond texts excluded.
    """
    model, real = TagModel(np.zeros((FEATURES, 3)), np.zeros((3, 3))), at >= 0
    each = np.broadcast_to(weight[:, None], at.shape)[real][:, None]
    truth = np.eye(3)[answer[at] * real]
    moved = np.einsum("n,nta,ntb->ab", weight, truth[:, :-1], truth[:, 1:])
    seen, seen_move = np.full_like(model.emit, 1e-6), np.full((3, 3), 1e-6)
    for _ in range(rounds):
        score, move = model.scores(features, at), np.exp(model.move + _ALLOWED)
        here = np.exp(score - score.max(2, keepdims=True))
        ahead, back = np.empty(score.shape), np.ones(score.shape)
        ahead[:, 0] = _shares(here[:, 0] * np.exp(_ALLOWED[OUTSIDE]))
        for t in range(1, score.shape[1]):
            ahead[:, t] = _shares(ahead[:, t - 1] @ move * here[:, t])
            back[:, -t - 1] = _shares((here[:, -t] * back[:, -t]) @ move.T)
        error = (_shares(ahead * back) - truth)[real] * each
        then = (here * back)[:, 1:]
        scale = weight[:, None] / (ahead[:, :-1] @ move * then).sum(2)
        slope_move = move * np.einsum("nta,ntb->ab", ahead[:, :-1] * scale[..., None], then) - moved
        slope = penalty * model.emit
        for row in features:
            slope += np.stack([np.bincount(row, error[:, k], len(slope)) for k in range(3)], 1)
        seen, seen_move = seen + slope ** 2, seen_move + slope_move ** 2
        model.emit -= 0.5 * slope / np.sqrt(seen)
        model.move -= 0.5 * slope_move / np.sqrt(seen_move)
    return model


def _answers(text: str, tokens: Tokens) -> np.ndarray:
    """The tags that the fixed patterns give the tokens: a secret is what they match, without its name."""
    tags = np.zeros(len(tokens.starts), np.int8)
    for start, end, kind in base_spans(text):
        if kind == "assign":
            start = end - len(re.split(r"""[\s"':=]+""", text[start:end].rstrip("="))[-1]) - (end - start - len(text[start:end].rstrip("=")))
        first, last = np.searchsorted(tokens.starts, start), np.searchsorted(tokens.ends, end, "right")
        if first < last and not tags[first:last].any():
            tags[first], tags[first + 1:last] = BEGIN, INSIDE
    return tags


def fit_secret_tagger(docs: DataFrame, sample_rows: int = 6000, sample_chains: int = 1000) -> TagModel:
    """Learn where secrets lie from the matches of the fixed patterns in ``docs(doc_id, text)``.

    At most ``sample_rows`` texts are used, and of these ``sample_chains`` chains, up to half of them with a
    secret. Each counts for all of its kind. The tagger then also finds secrets that look and stand
    alike but that no pattern matches. It tags nothing if there are no texts.
    """
    codes = _Codes()
    texts = [text for text, _ in labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("label")), sample_rows)]
    tokens = [Tokens.of(text, codes) for text in texts]
    at = chains(np.array([len(t.starts) for t in tokens], int))
    if not len(at):
        return TagModel(np.tile([1.0, 0, 0], (FEATURES, 1)), np.zeros((3, 3)))
    answer = np.concatenate([_answers(text, t) for text, t in zip(texts, tokens)])
    features = np.concatenate([t.features for t in tokens], 1)
    del texts, tokens
    secret = ((answer[at] > 0) & (at >= 0)).any(1)
    picked, weight = [], []
    for kind in (secret, ~secret):
        every = np.flatnonzero(kind)
        used = every[np.linspace(0, len(every) - 1, min(len(every), sample_chains - len(np.concatenate([*picked, []])) if picked else sample_chains // 2)).astype(int)]
        picked.append(used)
        weight.append(np.full(len(used), len(every) / max(1, len(used))))
    at = at[np.concatenate(picked)]
    used, own = at[at >= 0], np.full(at.shape, -1)
    own[at >= 0] = np.arange(len(used))
    return _fit(features[:, used], own, answer[used], np.concatenate(weight))


def _tagged(tokens: list[Tokens], model: TagModel) -> list[list[tuple[int, int]]]:
    """The spans that the model tags in each text: tokens without a gap from one that begins a secret."""
    lengths = np.array([len(t.starts) for t in tokens], int)
    at = chains(lengths)
    spans = [[] for _ in tokens]
    if not len(at):
        return spans
    middle, tags = at[:, EDGE:EDGE + CORE], model.tags(model.scores(np.concatenate([t.features for t in tokens], 1), at))[:, EDGE:EDGE + CORE]
    hits = (middle >= 0) & (tags != OUTSIDE)
    first = np.append(0, np.cumsum(lengths))
    for place, tag in zip(middle[hits].tolist(), tags[hits].tolist()):
        text = int(np.searchsorted(first, place, "right")) - 1
        own, place = spans[text], place - int(first[text])
        start, end = int(tokens[text].starts[place]), int(tokens[text].ends[place])
        if tag == INSIDE and own and own[-1][1] == start:
            own[-1] = own[-1][0], end
        else:
            own.append((start, end))
    return spans


def secret_spans(texts: list[str], model: TagModel) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of all secrets in each text: the patterns' matches, and tagged spans that touch none of them."""
    codes, found, held, size = _Codes(), [], [], 0
    for n, text in enumerate(texts, start=1):
        held.append(Tokens.of(text, codes))
        size += len(held[-1].starts)
        if size >= BLOCK or n == len(texts):
            found += _tagged(held, model)
            held, size = [], 0
    spans = []
    for text, tagged in zip(texts, found):
        base = base_spans(text)
        added = [(start, end, LEARNT) for start, end in tagged if not any(s < end and start < e for s, e, _ in base)]
        spans.append(sorted(base + added, key=lambda s: s[0]))
    return spans


def find_secrets(docs: DataFrame, model: TagModel) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` is an array of (start, end, kind) in code points, end exclusive, by
    start. Null and empty texts have none. Repeated rows stay.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches):
        for batch in batches:
            spans = secret_spans([t or "" for t in batch.column(1).to_pylist()], model)
            found = [[dict(zip(("start", "end", "kind"), s)) for s in own] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    portable(secret_spans)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(find, f"doc_id {kind}, spans array<struct<start:bigint,end:bigint,kind:string>>")
