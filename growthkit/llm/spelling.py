"""Grouping spelling variants: words that are one edit apart, led by the more frequent one."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.storing import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
FOLD = {n: n + 32 for n in range(65, 91)}
TILE = 4096


def count_words(docs: DataFrame, pattern: str = LETTERS, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Count the words of all texts in ``docs(text)``: (word, n).

    A word is a longest run that matches ``pattern``, with A to Z in lower case. Words of fewer
    than ``least_length`` characters or ``least_count`` uses are left out. Null and empty texts have none.
    """
    def count(batches):
        runs, found = re.compile(pattern), Counter()

        def told():
            own = Counter()
            for word, n in found.items():
                if len(word) >= least_length:
                    own[word.translate(FOLD)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(own), pa.string()), pa.array(list(own.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(runs.findall(text.as_py() or ""))
                if len(found) > 500_000:
                    yield told()
        yield told()

    portable(count_words)
    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _tiles(words: DataFrame) -> DataFrame:
    """Put words that can be one edit apart into common tiles.

    An edit within a word whose longer form has L letters leaves two of three thirds as
    they are. So both words share a beginning, an end, or some of both. ``longer`` is L,
    and each word stands both among those of its length and as the shorter one.
    A shared part that more than ``TILE`` words have is split into blocks, and each pair of blocks is a tile.
    """
    word, longer = F.col("word"), F.col("longer")
    one, two = F.floor(longer / 3).cast("int"), F.floor(2 * longer / 3).cast("int")
    left, right = lambda n: F.left(word, n), lambda n: F.when(n > 0, F.right(word, n)).otherwise("")
    parts = F.array(
        F.struct(F.lit(0).alias("third"), right(longer - one).alias("shared")),
        F.struct(F.lit(1).alias("third"), F.concat(left(one), F.lit(" "), right(longer - two)).alias("shared")),
        F.struct(F.lit(2).alias("third"), left(two).alias("shared")))
    keys = ["longer", "third", "shared"]
    rows = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
            .select("word", "n", "longer", F.inline(parts)))
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") > TILE)
             .withColumn("blocks", F.ceil(F.col("held") / (TILE // 2)).cast("int")).drop("held"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = rows.join(large, keys, "left").withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (own.withColumn("other", other)
            .select("word", "n", *keys, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _code_points(words: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word as a row of code points, padded at the end and, in a second matrix, at the start."""
    widest = int(lengths.max(initial=1))
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    at = np.arange(widest)
    from_start, from_end = np.zeros((2, len(words), widest), np.uint32)
    from_start[at < lengths[:, None]] = letters
    from_end[at >= widest - lengths[:, None]] = letters
    return from_start, from_end[:, ::-1]


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first columns are equal in both matrices, row by row."""
    unequal = a != b
    return np.where(unequal.any(axis=1), unequal.argmax(axis=1), a.shape[1])


def _near_in_tiles(rows: pa.RecordBatch) -> pa.RecordBatch:
    """For each word: how many words of its tiles are one edit away, and the most frequent of them.

    ``rows`` holds whole tiles, one after the other. The matrix of words is compared with itself
    moved down by one row, two rows and so on, as long as rows of one tile meet.
    """
    words, n = rows.column("word"), rows.column("n").to_numpy()
    longer, third, block = (rows.column(c).to_numpy() for c in ("longer", "third", "block"))
    lengths, tile = pc.utf8_length(words).to_numpy(), rows.column("tile").to_numpy()
    across = rows.column("low").to_numpy() != rows.column("high").to_numpy()
    from_start, from_end = _code_points(words, lengths)
    first, second, upper = [], [], np.arange(len(words))
    for down in range(1, len(words)):
        upper = upper[upper + down < len(words)]
        upper = upper[tile[upper] == tile[upper + down]]
        if not len(upper):
            break
        a = upper[(lengths[upper] == longer[upper]) | (lengths[upper + down] == longer[upper])]
        a = a[~across[a] | (block[a] != block[a + down])]
        b = a + down
        most = longer[a]
        start, end = np.minimum(_same(from_start[a], from_start[b]), most), _same(from_end[a], from_end[b])
        # The third where they differ says in which kind of tile the pair counts, so that it counts once.
        place = (start >= most // 3).astype(int) + (start >= 2 * most // 3)
        near = (start + end >= most - 1) & (place == third[a])
        first.append(a[near])
        second.append(b[near])
    one, two = (np.concatenate([*x, np.zeros(0, int)]).astype(int) for x in ([*first, *second], [*second, *first]))
    order = np.empty(len(words), int)
    order[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    best = np.lexsort((order[two], -n[two], one))
    one, two = one[best], two[best]
    who, at, count = np.unique(one, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(who)), pa.array(count), words.take(pa.array(two[at])), pa.array(n[two[at]])],
        ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Each word of ``words(word, n)`` that others are one inserted, deleted or replaced letter away from.

    Returns word, n_near (how many such words), and the most frequent one as form with
    its form_n; of equally frequent ones, the first by code points. Words must be distinct.
    """
    def apart(rows):  # by length, so that a very long word doesn't widen the matrix of all others
        longer = rows.column("longer").to_numpy()
        ends = [0, *(np.flatnonzero(np.diff(longer)) + 1).tolist(), len(longer)]
        return (_near_in_tiles(rows.slice(a, b - a)) for a, b in zip(ends, ends[1:]) if b > a)

    def compare(batches):
        held = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            tile = batch.column("tile").to_numpy()
            whole = int(np.argmax(tile == tile[-1])) if len(tile) else 0
            held = batch.slice(whole)
            yield from apart(batch.slice(0, whole))
        if held is not None:
            yield from apart(held)

    portable(near_words)
    tile = F.xxhash64("longer", "third", "shared", "low", "high")
    rows = _tiles(words).select("word", "n", "longer", "third", "block", "low", "high", tile.alias("tile"))
    found = (rows.repartition("tile").sortWithinPartitions("longer", "tile")
             .mapInArrow(compare, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("turned"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.turned")).alias("form_n")))


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead each word of ``words(word, n)`` to the common spelling that it is a variant of.

    A word's form is the most frequent word one edit away, if that is used at least
    ``times`` (2 or more) as often; else null. The root is where following the forms ends: the
    word itself if it has none. n_near counts all words one edit away. Each word comes back once.
    """
    words = stored(words.select("word", "n").filter("word is not null"), "counted-words")
    form = F.col("form_n") >= times * F.col("n")
    rows = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("form")).alias("form"), F.when(form, F.col("form_n")).alias("form_n")), "word-forms")
    # Each round doubles the way that is followed. Counts double with each form, so the way is short.
    leads = stored(rows.filter("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(leads.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        leads = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return (rows.join(leads, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
