"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.sampling import labelled_sample

BUCKETS = 1 << 15
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")
_PIECE = 1 << 20


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed run of one to three characters occurs; None for a text without letters.

    Case is folded and everything but letters counts as one space. Long texts
    are counted piece by piece.
    """
    counts, seen = np.zeros(BUCKETS, np.float32), False
    for at in range(0, len(text or ""), _PIECE):
        letters = _OTHER.sub(" ", text[at:at + _PIECE].lower())
        seen = seen or any(map(str.isalpha, letters))
        key = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for size in range(3):
            if size:
                key = key[:-1] * np.uint64(0x100000001B3) + key[1:] % np.uint64(1 << 24)
            mixed = (key + np.uint64(size + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts if seen else None


@dataclass
class LanguageModel:
    """Weights by language and n-gram, the n-grams' rarity and the calibrated temperature."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of a text and their TF-IDF values, scaled to length 1."""
        at = np.flatnonzero(counts)
        value = np.log1p(counts[at]) * self.rarity[at]
        return at, value / max(float(np.linalg.norm(value)), 1e-12)

    def probabilities(self, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        score = self.weights[:, at] @ value / self.temperature
        score = np.exp(score - score.max())
        return score / score.sum()


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many of all texts have each n-gram. The result's size is fixed."""
    def count(batches):
        total, having = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    total += 1
                    having += counts > 0
        at = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(having[at], total))], ["gram", "n"])

    portable(gram_counts)
    rows = texts.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    total = found.pop(-1, 0)
    having = np.zeros(BUCKETS)
    having[list(found)] = list(found.values())
    return total, having


def _follow_leader(model: LanguageModel, rows: list, epochs: int, rate: float, l1: float, l2: float) -> None:
    """Fit the weights by follow-the-regularised-leader steps with an elastic-net penalty."""
    lean, seen = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for at, value, answer in rows:
            error = model.probabilities(at, value)
            error[answer] -= 1
            slope = error[:, None] * value
            old, own = seen[:, at], model.weights[:, at]
            new = old + slope ** 2
            lean[:, at] += slope - (np.sqrt(new) - np.sqrt(old)) / rate * own
            seen[:, at] = new
            pull = lean[:, at]
            model.weights[:, at] = np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(new)) / rate + l2))


def fit_language_model(docs: DataFrame, sample_rows: int = 4000, epochs: int = 3, rate: float = 1.0,
                       l1: float = 0.002, l2: float = 0.01) -> LanguageModel:
    """Learn to tell the values of ``lang`` in ``docs(doc_id, text, lang)`` apart.

    N-gram rarity comes from all texts; the weights from at most ``sample_rows``
    labelled rows, of which every fifth calibrates the temperature instead.
    Without any labelled text the model knows no language.
    """
    total, having = _document_frequencies(docs)
    rarity = (np.log((1 + total) / (1 + having)) + 1).astype(np.float32)
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), sample_rows)
    languages = sorted({label for _, label in sample})
    model = LanguageModel(languages, np.zeros((len(languages), BUCKETS), np.float32), rarity)
    counted = [(gram_counts(text), languages.index(label)) for text, label in sample]
    rows = [(*model.features(counts), answer) for counts, answer in counted if counts is not None]
    held = rows[::5] if len(rows) >= 50 else rows
    _follow_leader(model, [r for i, r in enumerate(rows) if i % 5 or held is rows], epochs, rate, l1, l2)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(model.probabilities(at, value)[answer] + 1e-12) for at, value, answer in held)

    model.temperature = min(np.geomspace(0.05, 5, 25).tolist(), key=loss) if held else 1.0
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the calibrated probability of the predicted language. Texts that
    are null or have no letters get ``und`` with score 0, and so does every text if
    the model knows no language. Of equally likely languages the first by name wins.
    """
    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                counts = gram_counts(text.as_py()) if model.languages else None
                chance = model.probabilities(*model.features(counts)) if counts is not None else None
                names.append(UNKNOWN if chance is None else model.languages[int(chance.argmax())])
                scores.append(0.0 if chance is None else min(1.0, float(chance.max())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    portable(gram_counts)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
