"""Mining phrases whose words stand together more often than chance would have them."""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.decontamination import _bitmap as bitmap_of, _passing as passing
from growthkit.llm.storing import stored

# A to Z become lower case, tabs become spaces, and '.' stands for all characters that end a piece.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\x0a\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz .........")
BREAK = b"."
ROW = 1 << 19
SYMBOLS = 256
SLICES, KEY_BITS = 1 << 10, 30
PART = 1 << 12


def number_words(docs: DataFrame) -> DataFrame:
    """Pack the texts of ``docs(lang, text)`` into long rows of word numbers.

    Each row holds texts of one language: its distinct ``words``, the number ``n`` of all words, and in ``places``
    the position in ``words`` of each word as a 32-bit integer. Position 0 ends a piece or text. So a language
    with most of the texts takes many rows, and later steps look at each distinct word of a row once. Store the
    result before use: ``row`` numbers the rows, and several steps refer to it.
    """
    def packed(lang, numbers, parts):
        places = np.concatenate(parts)
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang], pa.string()), "words": pa.array([[w.decode() for w in numbers]], pa.list_(pa.string())),
            "n": pa.array([np.count_nonzero(places)], pa.int64()), "places": pa.array([places.tobytes()], pa.binary())})

    def run(batches):
        held = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in held:
                    numbers = defaultdict()
                    numbers.default_factory = numbers.__len__
                    numbers[BREAK]
                    held[lang] = numbers, [], [0]
                numbers, parts, size = held[lang]
                found = (text.as_py() or "").encode().translate(FOLD).replace(BREAK, b" . ").split()
                parts.append(np.fromiter(map(numbers.__getitem__, [*found, BREAK]), np.int32, len(found) + 1))
                size[0] += len(found) + 1
                if size[0] >= ROW:
                    yield packed(lang, numbers, parts)
                    del held[lang]
        for lang, (numbers, parts, _) in held.items():
            yield packed(lang, numbers, parts)

    portable(number_words)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(lang.alias("lang"), F.col("text").cast("string")).mapInArrow(
        run, "lang string, words array<string>, n long, places binary").withColumn("row", F.monotonically_increasing_id())


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(24)).view(np.int64)


class Row:
    """One row of numbered words and the keys of its phrases."""

    def __init__(self, lang: str, words: list[str], places: bytes):
        self.words, self.places = words, np.frombuffer(places, np.int32)
        seed = xxhash.xxh32_intdigest(lang.encode())
        self.of_words = np.array([0, *(xxhash.xxh64_intdigest(w.encode(), seed) for w in words[1:])], np.uint64)
        self.hash = self.of_words[self.places]

    def hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of the ``size`` words from each position on; 0 if a piece ends within them."""
        n = max(0, len(self.hash) - size + 1)
        key, whole = np.zeros(n, np.uint64), np.ones(n, bool)
        for at in range(size):
            key = key * np.uint64(0x94D049BB133111EB) + self.hash[at:at + n]
            whole &= self.places[at:at + n] > 0
        key = (key ^ key >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        return np.where(whole, key, np.uint64(0))

    def keys(self, size: int) -> np.ndarray:
        """The first 40 bits of the hashes."""
        return _key(self.hashes(size))

    def phrase(self, at: int, size: int) -> str:
        return " ".join(self.words[n] for n in self.places[at:at + size].tolist())


def _rows(batches):
    for batch in batches:
        for lang, words, places in zip(*(batch.column(c) for c in ("lang", "words", "places"))):
            yield Row(lang.as_py(), words.as_py(), places.as_py())


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts by key; the keys come out sorted."""
    keys, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _frequent_keys(numbered: DataFrame, size: int, known: np.ndarray | None, least: int) -> DataFrame:
    """The keys of phrases of ``size`` words that are counted ``least`` times or more.

    A phrase is only counted if both phrases within it that are a word shorter may be frequent. Keys travel packed
    in slices by their first ten bits, so that a key and its count take few bytes.
    """
    def packed(keys):
        keys, counts = np.unique(keys, return_counts=True)
        ends = np.searchsorted(keys, np.arange(SLICES + 1) << KEY_BITS)
        used = np.flatnonzero(np.diff(ends)).tolist()
        cut = lambda values, kind: pa.array([values[ends[n]:ends[n + 1]].astype(kind).tobytes() for n in used], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(keys & (1 << KEY_BITS) - 1, np.uint32), cut(counts, np.uint32)], ["slice", "keys", "counts"])

    def count(batches):
        held, waiting = [], 0
        for row in _rows(batches):
            keys = row.keys(size)
            if known is not None:
                part = row.keys(size - 1)
                may = np.zeros(len(part), bool)
                may[passing(part, known)] = True
                may &= part != 0
                keys = keys[may[:-1] & may[1:]]
            held.append(keys[keys != 0])
            waiting += len(held[-1])
            if waiting >= 2 * ROW:
                yield packed(np.concatenate(held))
                held, waiting = [], 0
        if held:
            yield packed(np.concatenate(held))

    def add(batches):
        sums = {}
        for batch in batches:
            for n, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(n, [])
                own.append((np.frombuffer(keys, np.uint32).astype(np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)))
                if len(own) > 1 and sum(len(k) for k, _ in own[1:]) > len(own[0][0]):  # so that all merging stays in proportion
                    sums[n] = [_summed(own)]
        for n, own in sums.items():
            keys, counts = _summed(own)
            yield pa.RecordBatch.from_arrays([pa.array((n << KEY_BITS) + keys[counts >= least], pa.int64())], ["key"])

    slices = numbered.select("lang", "words", "places").mapInArrow(count, "slice int, keys binary, counts binary")
    return slices.repartition("slice").mapInArrow(add, "key long")


def _first_rows(numbered: DataFrame, bitmaps: list[np.ndarray]) -> DataFrame:
    """Which row is to spell which phrases, so that each is spelled once: (row, hashes).

    The rows send 64-bit hashes of the phrases that may be frequent, packed in slices by their first ten bits.
    """
    def meet(batches):
        for batch in batches:
            for number, row in zip(batch.column("row").to_pylist(), _rows([batch])):
                found = []
                for size, known in enumerate(bitmaps, start=1):
                    hashes = row.hashes(size)
                    found.append(np.unique(hashes[passing(_key(hashes), known)]))
                hashes = np.unique(np.concatenate(found))
                hashes = hashes[hashes > 0]
                ends = np.searchsorted(hashes >> np.uint64(54), np.arange(SLICES + 1))
                used = np.flatnonzero(np.diff(ends)).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int64()),
                                                  pa.array([hashes[ends[n]:ends[n + 1]].tobytes() for n in used], pa.binary())], ["slice", "row", "hashes"])

    def first(batches):
        hashes, rows, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

        def merged():
            every = np.concatenate([hashes, *(h for h, _ in waiting)])
            owner = np.concatenate([rows, *(np.full(len(h), n) for h, n in waiting)])
            order = np.lexsort((owner, every))
            every, owner = every[order], owner[order]
            new = np.append(True, every[1:] != every[:-1])[:len(every)]
            return every[new], owner[new]

        size = 0
        for batch in batches:
            for number, own in zip(batch.column("row").to_pylist(), batch.column("hashes").to_pylist()):
                waiting.append((np.frombuffer(own, np.uint64), number))
                size += len(waiting[-1][0])
                if size > max(ROW, len(hashes)):
                    hashes, rows = merged()
                    waiting, size = [], 0
        hashes, rows = merged()
        order = np.argsort(rows, kind="stable")
        numbers, starts = np.unique(rows[order], return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([h.tobytes() for h in np.split(hashes[order], starts[1:])][:len(numbers)], pa.binary())],
                                         ["row", "hashes"])

    met = numbered.select("lang", "words", "places", "row").mapInArrow(meet, "slice int, row long, hashes binary")
    return met.repartition("slice").mapInArrow(first, "row long, hashes binary").groupBy("row").agg(F.collect_list("hashes").alias("hashes"))


def candidates(numbered: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """All phrases of up to ``longest`` words that can occur ``least`` times in a language: (lang, phrase).

    Level by level, phrases are counted by a 40-bit key. Different phrases with one key add up, so
    a count is never too low. A phrase can't be more frequent than its parts, so a bitmap of the frequent
    keys of one level spares most of the next. The bitmap has a fixed size; the fuller it is, the less it
    spares. Then one row spells each phrase, told apart by 64-bit hashes.
    """
    portable(number_words)
    frequent, bitmaps = None, []
    for size in range(1, longest + 1):
        keys = stored(_frequent_keys(numbered, size, bitmaps[-1] if bitmaps else None, least), "phrase-keys")
        bitmaps.append(bitmap_of(keys))
        frequent = keys if frequent is None else frequent.union(keys)

    def spell(batches):
        for batch in batches:
            for lang, wanted, row in zip(batch.column("lang").to_pylist(), batch.column("hashes").to_pylist(), _rows([batch])):
                wanted, phrases, keys = np.sort(np.frombuffer(b"".join(wanted), np.uint64)), [], []
                for size, known in enumerate(bitmaps, start=1):
                    hashes = row.hashes(size)
                    places = passing(_key(hashes), known)
                    found, first = np.unique(hashes[places], return_index=True)
                    own = np.isin(found, wanted, assume_unique=True)
                    phrases += [row.phrase(at, size) for at in places[first[own]]]
                    keys.append(_key(found[own]))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()),
                                                  pa.array(np.concatenate(keys), pa.int64())], ["lang", "phrase", "key"])

    spelled = (numbered.join(stored(_first_rows(numbered, bitmaps), "phrase-rows"), "row")
               .select("lang", "words", "places", "hashes").mapInArrow(spell, "lang string, phrase string, key long"))
    return spelled.join(frequent, "key", "left_semi").select("lang", "phrase")


class Trie:
    """Phrases in a double array: state s goes on with symbol c to base[s] + c, if check there says s.

    A word is spelled by the bytes of its number. ``phrase`` gives the number of the phrase that ends in a
    state, or -1. The phrases' language comes first, as a word that no text can hold.
    """

    def __init__(self, langs: list[str], phrases: list[str]):
        self.numbers = defaultdict()
        self.numbers.default_factory = lambda: len(self.numbers) + 1  # 0 is for words that the trie doesn't hold
        words = [[self.numbers[BREAK.decode() + lang], *(self.numbers[w] for w in phrase.split(" "))] for lang, phrase in zip(langs, phrases)]
        self.numbers.default_factory = None
        self.bytes = max(1, -(-len(self.numbers).bit_length() // 8))
        lengths = np.array([len(w) for w in words], int)
        table = np.zeros((len(words), lengths.max(initial=1)), np.int64)
        table[np.arange(table.shape[1]) < lengths[:, None]] = np.concatenate([*words, []]).astype(int)
        # Nodes by number, the root being 0; edges lead from parent by symbol to the node that has their number plus 1.
        node, parents, symbols, ends = np.zeros(len(words), np.int64), [], [], np.zeros(len(words), np.int64)
        nodes = 1
        for at in range(table.shape[1]):
            for symbol in self.spelled(table[:, at]):
                own = np.flatnonzero(lengths > at)
                edges, way = np.unique(node[own] * SYMBOLS + symbol[own], return_inverse=True)
                node[own] = nodes + way
                nodes += len(edges)
                parents.append(edges // SYMBOLS)
                symbols.append(edges % SYMBOLS)
            ends[lengths == at + 1] = node[lengths == at + 1]
        parent, symbol = np.concatenate([*parents, []]).astype(int), np.concatenate([*symbols, []]).astype(int)
        base, size = self._placed(parent, symbol, nodes)
        state = np.concatenate(([0], base[parent] + symbol))
        self.base, self.check, self.phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[state], self.check[state[1:]], self.phrase[state[ends]] = base, state[parent], np.arange(len(words))

    @staticmethod
    def _placed(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
        """Give each node a base so that all edges lead to places of their own; place 0 is the root's.

        Nodes with many edges get a free stretch each. The others try random places, all at once, until they fit.
        """
        many = np.flatnonzero(np.bincount(parent, minlength=nodes) > 8)
        base, size = np.zeros(nodes, np.int64), SYMBOLS * (len(many) + 2) + 3 * len(parent)
        base[many] = SYMBOLS * np.arange(len(many)) + 1
        taken = np.zeros(size, bool)
        taken[0] = True
        left = ~np.isin(parent, many)
        taken[base[parent[~left]] + symbol[~left]] = True
        parent, symbol, draw = parent[left], symbol[left], np.random.default_rng(0)
        while len(parent):
            base[parent] = draw.integers(1, size - SYMBOLS, nodes)[parent]
            place = base[parent] + symbol
            first = np.zeros(len(place), bool)
            first[np.unique(place, return_index=True)[1]] = True
            again = np.zeros(nodes, bool)
            again[parent[taken[place] | ~first]] = True
            fits = ~again[parent]
            taken[place[fits]] = True
            parent, symbol = parent[~fits], symbol[~fits]
        return base, size

    def spelled(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The symbols of the words, one array for each place."""
        return [numbers >> 8 * at & 255 for at in reversed(range(self.bytes))]

    def count(self, lang: str, words: list[str], places: np.ndarray, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each phrase occurs, advancing the states of all positions together."""
        numbers = np.array([0, *(self.numbers.get(w, 0) for w in words[1:])], np.int64)
        at, state, following = np.arange(len(places)), np.zeros(len(places), np.int64), self.spelled(np.full(1, self.numbers.get(BREAK.decode() + lang, 0)))
        spelled, ahead = self.spelled(numbers), 0
        while len(at):
            for symbol in following:
                to = self.base[state] + (symbol if len(symbol) == 1 else symbol[places[at + ahead - 1]])
                fits = self.check[to] == state
                at, state = at[fits], to[fits]
            ended = self.phrase[state]
            counts += np.bincount(ended[ended >= 0], minlength=len(counts))
            following, ahead = spelled, ahead + 1
            inside = at + ahead <= len(places)
            at, state = at[inside], state[inside]


def count_phrases(numbered: DataFrame, phrases: DataFrame, block: int = 1_000_000) -> DataFrame:
    """How often each of ``phrases(lang, phrase)`` occurs in its language: (lang, phrase, n).

    Up to about ``block`` phrases make up a trie, which bounds what is broadcast. Each further block takes
    one more pass over the numbered words. Each task counts in one array, and the arrays are added up in parts.
    """
    portable(number_words)
    blocks, found = max(1, -(-phrases.count() // block)), None
    for part in range(blocks):
        own = phrases.filter(F.pmod(F.xxhash64("lang", "phrase"), F.lit(blocks)) == part).toArrow()
        names = own.column("lang").to_pylist(), own.column("phrase").to_pylist()
        shared = phrases.sparkSession.sparkContext.broadcast((Trie(*names), names)) if own.num_rows else None

        def run(batches, shared=shared):
            trie, (langs, texts) = shared.value
            counts = np.zeros(len(texts), np.int64)
            for batch in batches:
                for lang, words, places in zip(*(batch.column(c) for c in ("lang", "words", "places"))):
                    trie.count(lang.as_py(), words.as_py(), np.frombuffer(places.as_py(), np.int32), counts)
            parts = range(0, len(counts), PART)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([counts[n:n + PART].tobytes() for n in parts], pa.binary())], ["first", "counts"])

        def add(batches, shared=shared):
            _, (langs, texts) = shared.value
            sums = {}
            for batch in batches:
                for first, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[first] = sums.get(first, 0) + np.frombuffer(counts, np.int64)
            for first, counts in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array(x[first:first + PART], t) for x, t in ((langs, pa.string()), (texts, pa.string()))] + [pa.array(counts)],
                                                 ["lang", "phrase", "n"])

        if shared is not None:
            shards = numbered.select("lang", "words", "places").mapInArrow(run, "first long, counts binary")
            counted = shards.repartition("first").mapInArrow(add, "lang string, phrase string, n long")
            found = counted if found is None else found.union(counted)
    if found is None:
        return phrases.withColumn("n", F.lit(0).cast("long"))
    return found


def _joined(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def score_phrases(counts: DataFrame, totals: DataFrame, least: int = 100) -> DataFrame:
    """Score phrases of two or more words by how much more often they occur than their two parts would by chance.

    ``counts(lang, phrase, n)`` must hold all frequent phrases and words, ``totals(lang, n)`` the
    number of all words. Of all cuts into two parts, the one with the lowest score counts, of equal scores the first.
    Phrases that only occur within one longer phrase are left out. Scores are a * n * 1000 / (l * r), rounded down.
    """
    known = counts.filter(F.col("n") >= least).withColumn("words", F.split("phrase", " "))
    phrases = known.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    # One word more is enough: whatever a longer phrase covers, the phrases in between cover too.
    longer = phrases.filter(F.size("words") > 2)
    covered = (longer.select("lang", "a", F.explode(F.array(_joined(F.lit(1), F.size("words") - 1), _joined(F.lit(2), F.size("words") - 1))).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    open_ones = phrases.join(covered, ["lang", "phrase"], "left").filter("within is null or within < a")
    cuts = (open_ones.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumns({"first": _joined(F.lit(1), F.col("cut")), "rest": _joined(F.col("cut") + 1, F.size("words") - F.col("cut"))})
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.withColumns({f"{c}_": x for c, x in exact.items()}).withColumn("score", F.expr("(1000 * a_ * n_) div (l_ * r_)"))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))


@contextmanager
def _small_batches(spark: SparkSession, rows: int = 8):
    """Hand only a few rows at once to Python while long rows are read, since by default a task's rows all go together."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(lang, text)``, ranked from 1 by score.

    A phrase has two to ``longest`` words, occurs at least ``least`` times and doesn't cross punctuation or a line break.
    A to Z count as lower case. A null language is 'und'; null and empty texts hold no words; repeated
    rows count again. Equal scores rank by count, then by the phrase's bytes.
    """
    numbered = stored(number_words(docs), "numbered-words")
    totals = numbered.groupBy("lang").agg(F.sum("n").alias("n"))
    with _small_batches(docs.sparkSession):
        counts = stored(count_phrases(numbered, stored(candidates(numbered, longest, least), "phrases")), "counted-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(counts, totals, least).withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
