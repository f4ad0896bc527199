"""Finding benchmark passages in documents with a prefix-filtered join."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.storing import stored

# Digits, letters and every byte of a non-ASCII character belong to words.
_WORD = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
FOLD = np.array([(b + 32 if 65 <= b <= 90 else b) if b in _WORD else 0 for b in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 1 << 23  # one megabyte
CHUNK = 1 << 20


def _powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Words:
    """The words of a run of texts: where they start and end, their text number and their hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, powers: tuple[np.ndarray, np.ndarray]):
        self.text = FOLD[data]
        inside = np.concatenate(([False], self.text > 0, [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.start, offsets)
        up, down = powers
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.text * up[:len(data)])))
        mixed = (sums[self.end] - sums[self.start]) * down[self.start]
        self.hash = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word number and key of every run of ``size`` words that lies within one text."""
        n = len(self.start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        key = np.full(n, size, np.uint64)
        for at in range(size):
            key = key * np.uint64(0x94D049BB133111EB) + self.hash[at:at + n]
        key ^= key >> np.uint64(32)
        whole = np.ones(n, bool)
        for at in range(1, size):
            ends = self.first[1:-1] - at
            whole[ends[(ends >= 0) & (ends < n)]] = False
        return np.flatnonzero(whole), key[whole].view(np.int64)

    def words(self, start: int, end: int) -> str:
        """The words numbered ``start`` up to ``end``, joined by spaces."""
        spans = zip(self.start[start:end].tolist(), self.end[start:end].tolist())
        return b" ".join(self.text[a:b].tobytes() for a, b in spans).decode()


def _runs(texts: pa.Array):
    """Yield (number of the first text, Words) for runs of whole texts of about ``CHUNK`` bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, powers = np.frombuffer(texts.buffers()[2] or b"", np.uint8), _powers(2 * CHUNK)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK, "right")) - 1)
        size = int(at[last] - at[first])
        yield first, Words(data[at[first]:at[last]], at[first:last + 1] - at[first],
                           powers if size <= 2 * CHUNK else _powers(size))
        first = last


def _passing(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = keys & (FILTER_BITS - 1)
    return np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all ``keys(key)``, so broadcasting it is safe at any scale."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # the bitmap functions number places from 1
    rows = (keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("position"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect())
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        bits = np.frombuffer(row["bits"], np.uint8)
        found[(row["bucket"] - 1) * len(bits):][:len(bits)] = bits
    return found


def benchmark_windows(benchmark: DataFrame, window: int = 13, shingle: int = 4) -> DataFrame:
    """Every window of every item of ``benchmark(item_id, text)`` with the keys of its shingles.

    A window has ``window`` words, or all words of a shorter item. Its shingles
    have ``shingle`` words, or all words of a shorter window.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for first, run in _runs(batch.column(1)):
                for text, (a, b) in enumerate(zip(run.first[:-1].tolist(), run.first[1:].tolist())):
                    if a == b:
                        continue
                    size = min(window, b - a)
                    part = min(shingle, size)
                    numbers, keys = run.shingles(part)
                    own = keys[np.searchsorted(numbers, a):np.searchsorted(numbers, b)]
                    for at in range(b - a - size + 1):
                        rows.append((first + text, run.words(a + at, a + at + size), size, part,
                                     own[at:at + size - part + 1].tolist()))
            item, words, size, part, keys = map(list, zip(*rows)) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(item, pa.int64())), pa.array(words, pa.string()),
                 pa.array(size, pa.int32()), pa.array(part, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                ["item_id", "words", "size", "part", "keys"])

    portable(Words)
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(cut, f"item_id {kind}, words string, size int, part int, keys array<bigint>")


def _shingle_counts(docs: DataFrame, bitmap, parts: list[int]) -> DataFrame:
    """How often each shingle that may be in the benchmark occurs in the documents."""
    def count(batches):
        for batch in batches:
            for _, run in _runs(batch.column(0)):
                found = [keys[_passing(keys, bitmap.value)] for keys in (run.shingles(p)[1] for p in parts)]
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, bitmap, parts: list[int], reach: int) -> DataFrame:
    """A row for every place with a prefix shingle, and one for every document.

    ``context`` holds the words up to ``reach`` before and after the place, which
    is the context's word number ``lead``.
    """
    def find(batches):
        for batch in batches:
            for first, run in _runs(batch.column(2)):
                texts = len(run.first) - 1
                counts = np.diff(run.first)
                out = [(np.arange(texts), np.full(texts, None), np.zeros(texts, np.int64), [None] * texts, np.zeros(texts, np.int64))]
                for p in parts:
                    numbers, keys = run.shingles(p)
                    hit = _passing(keys, bitmap.value)
                    if len(hit):
                        number, key = numbers[hit], keys[hit]
                        text = np.searchsorted(run.first, number, "right") - 1
                        low = np.maximum(number - reach, run.first[text])
                        high = np.minimum(number + reach + 1, run.first[text + 1])
                        out.append((text, key, number - run.first[text], [run.words(a, b) for a, b in zip(low.tolist(), high.tolist())], number - low))
                text, key, at, context, lead = zip(*out)
                text = np.concatenate(text)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(counts[text]),
                     pa.concat_arrays([pa.array(k, pa.int64()) for k in key]), pa.array(np.concatenate(at)),
                     pa.array([c for cs in context for c in cs], pa.string()), pa.array(np.concatenate(lead))],
                    ["doc_id", "row", "n_words", "key", "at", "context", "lead"])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, row bigint, n_words bigint, key bigint, at bigint, context string, lead bigint")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 4) -> DataFrame:
    """How much of each document's text is made of windows of benchmark items.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` are compared by words:
    runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    Returns for every row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window) and ``items`` (the ids found, as sorted text).

    A window can only occur where all its shingles do, so it is looked up by the
    one that is rarest in the documents; windows with a shingle that no document
    has are dropped. A match must leave room for the window before it and after
    it, and is then compared word by word. Texts without words have no windows
    and no hits. Items without an id mark words but aren't listed. Repeated rows
    are answered one by one. Without benchmark items every ``n_hit`` is 0.
    """
    context = docs.sparkSession.sparkContext
    windows = stored(benchmark_windows(benchmark, window, shingle), "benchmark-windows")
    parts = sorted(row[0] for row in windows.select("part").distinct().collect())  # at most ``shingle`` values
    keys = windows.select(F.explode("keys").alias("key"))
    portable(Words)
    counts = _shingle_counts(docs, context.broadcast(_bitmap(keys)), parts or [shingle])
    numbered = windows.select("words", "size", "keys").distinct()
    rarest = (numbered.select("words", "size", F.size("keys").alias("needed"), F.posexplode("keys").alias("offset", "key"))
              .join(counts, "key").groupBy("words", "size", "needed")
              .agg(F.count("*").alias("present"), F.min(F.struct("n", "key", "offset")).alias("rarest"))
              .filter("present = needed").select("words", "size", "rarest.key", "rarest.offset"))
    prefixes = stored(rarest, "benchmark-prefixes")
    places = _candidates(docs, context.broadcast(_bitmap(prefixes.select("key"))), parts or [shingle], window - 1)
    begin = F.col("at") - F.col("offset")
    text = F.array_join(F.slice(F.split("context", " "), (F.col("lead") - F.col("offset") + 1).cast("int"), F.col("size")), " ")
    fits = (begin >= 0) & (begin + F.col("size") <= F.col("n_words")) & (text == F.col("words"))
    found = (places.join(prefixes.withColumnRenamed("key", "prefix"), (F.col("key") == F.col("prefix")) & fits, "left")
             .select("doc_id", "row", "n_words", begin.alias("begin"), (begin + F.col("size")).alias("end"), "words"))
    items = windows.filter("item_id is not null").groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    spans = (found.join(items, "words", "left").groupBy("doc_id", "row", "n_words", "begin")
             .agg(F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids")))
    before = F.max("end").over(Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(before, F.lit(0))), F.lit(0))
    return (spans.withColumn("new", F.coalesce(new, F.lit(0))).groupBy("row", "doc_id", "n_words")
            .agg(F.sum("new").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
            .select("doc_id", "n_words", "n_hit", "items"))


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` of a document's words, and at least one word, was hit."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
