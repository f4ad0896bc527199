"""Toxicity by compression distance to toxic and to ordinary text."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.sampling import labelled_sample

_WORDS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
WINDOW, OVERLAP, GRAM = 52, 8, 6
# Every window starts with these bytes, which both dictionaries end with. So every
# window compresses, and lengths differ by what the dictionaries know of its words.
ANCHOR = bytes(range(1, 33))


def _words(text: str | None) -> list[bytes]:
    return _WORDS.findall((text or "").lower().encode("utf-8", "replace"))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=17, chain_log=16, search_log=5, min_match=GRAM, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=options)


@dataclass
class ToxicityModel:
    """A dictionary of ordinary and one of toxic text, and weights for what windows gain from the latter."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        """For ordinary and for toxic text. Both dictionaries have the same length, so distances cost the same."""
        blank = bytes(len(self.toxic))
        return (_compressor(self.ordinary + blank + ANCHOR), _compressor(self.ordinary + self.toxic + ANCHOR))


def window_features(text: str | None, compressors) -> np.ndarray:
    """What the toxic dictionary saves: share of windows with two bytes or more, mean and largest saving."""
    joined, (ordinary, toxic) = b" ".join(_words(text)) + b" ", compressors
    windows = (ANCHOR + joined[at:at + WINDOW + OVERLAP] for at in range(0, len(joined), WINDOW))
    saved = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows])
    return np.array([np.mean(saved >= 2), np.mean(np.clip(saved, 0, GRAM)), min(saved.max(), GRAM), 1.0])


def _without_copies(texts: list[list[bytes]]) -> list[list[bytes]]:
    """Leave out near copies of earlier texts: those that share the smallest or the largest shingle hash."""
    seen, kept = set(), []
    for words in texts:
        hashes = [zlib.crc32(b" ".join(words[at:at + 3])) for at in range(max(1, len(words) - 2))]
        if not seen & (ends := {min(hashes), max(hashes)}):
            kept.append(words)
        seen |= ends
    return kept


def _toxic_fragments(toxic: list[list[bytes]], ordinary: list[list[bytes]], least_share: float) -> list[bytes]:
    """Runs of letters that many toxic texts have and ordinary ones lack, most frequent first.

    Words that a chosen run explains don't count for later ones.
    """
    def grams(word: bytes) -> set[bytes]:
        padded = b" " + word + b" "
        return {padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}

    by_word = Counter(w for words in toxic for w in set(words))
    bad, good, having = Counter(), Counter(), defaultdict(set)
    for word, n in Counter(w for words in ordinary for w in set(words)).items():
        for gram in grams(word):
            good[gram] += n
    for word, n in by_word.items():
        for gram in grams(word):
            bad[gram] += n
            having[gram].add(word)
    least = max(4, least_share * len(toxic))
    share = {g: 20 * (good[g] + 0.5) / (len(ordinary) + 1) for g in bad}
    left, chosen = {g for g in bad if len(g) == GRAM and bad[g] >= least and bad[g] / len(toxic) > share[g]}, []
    while left:
        best = max(left, key=lambda g: (bad[g] / len(toxic) - share[g], g))
        chosen.append(best)
        for word in list(having[best]):
            for gram in grams(word):
                bad[gram] -= by_word[word]
                having[gram].discard(word)
        left = {g for g in left if bad[g] >= least}
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 3000) -> np.ndarray:
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(x / scale) @ weights))
        weights -= 2.0 * ((x / scale).T @ (chance - y) / len(y) + 1e-5 * weights)
    return weights / scale


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dictionary_bytes: int = 8000,
                       least_share: float = 0.03) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)`` what toxic text looks like.

    At most ``sample_rows`` labelled rows are used, half of them toxic where there
    are enough. One dictionary is trained on windows of ordinary texts, the other
    on fragments that set toxic texts apart; the threshold is calibrated on every
    third row, which the dictionaries don't see. If either label is missing, every
    text counts as ordinary.
    """
    sample = [(text, label) for text, label in labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), sample_rows)]
    fit = [(_words(t), y) for i, (t, y) in enumerate(sample) if i % 3 or len(sample) < 300]
    toxic, ordinary = (_without_copies([words for words, y in fit if y == label]) for label in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"\0", np.array([0, 0, 0, -5.0]))
    joined = [b" ".join(words) for words in ordinary]
    windows = [text[at:at + 400] for text in joined for at in range(0, len(text), max(400, len(text) // 10))]  # from all over each text
    windows = [w for w in windows if len(w) >= 100]
    try:
        base = zstandard.train_dictionary(dictionary_bytes, windows, level=3).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        base = b" ".join(windows)
    fragments = b"\0".join(_toxic_fragments(toxic, ordinary, least_share)[::-1])
    model = ToxicityModel(base[-dictionary_bytes:], fragments or b"\0", np.zeros(4))
    tools = model.compressors()
    held = [(t, y) for i, (t, y) in enumerate(sample) if i % 3 == 0 or len(sample) < 300]
    answers = np.array([y for _, y in held], float)
    model.weights = _logistic(np.array([window_features(t, tools) for t, _ in held]), answers)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic. Null and empty texts score as texts without toxic windows."""
    def score(texts: pa.Array) -> pa.Array:
        tools = model.compressors()
        found = np.array([window_features(t.as_py(), tools) for t in texts]).reshape(-1, 4) @ model.weights
        return pa.array(1 / (1 + np.exp(-found)), pa.float64())

    portable(window_features)
    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text.cast("string"))
