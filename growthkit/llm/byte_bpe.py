"""Byte-level BPE encoding and decoding by dynamic programming over prefixes."""

from __future__ import annotations

import base64
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable

# The split pattern that the public byte-level vocabularies were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


START = -1  # stands before the first token


class Vocabulary:
    """Tokens by rank, and which of them can follow each other in an encoding."""

    KEPT_PAIRS = 200_000

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.endings = {token[i:] for token in ranks for i in range(len(token))}
        self.edges: dict[bytes, tuple[list, list] | None] = {b"": ([], [])}
        self.tokens = {rank: token for token, rank in ranks.items()} | {START: b""}
        self.pairs: dict[int, bool] = {}

    def _edges(self, token: bytes) -> tuple[list, list] | None:
        """The parts that lie at the token's right and left end while merges build it.

        Each comes with the rank of the merge that ends it. None if merging the
        token's own bytes doesn't give the token.
        """
        parts = [token[i:i + 1] for i in range(len(token))]
        right, left, never = [], [], len(self.ranks) + 256
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                return None
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*right, (token, never)], [*left, (token, never)]

    def can_follow(self, last: int, rank: int) -> bool:
        """Whether two tokens stay as they are when encoded together; every token may be the first.

        They do unless two parts at their border merge before either of them
        merges to its other side; of equal merges the left one comes first.
        """
        tokens = self.tokens[last], self.tokens[rank]
        for t in tokens:
            if t not in self.edges:
                self.edges[t] = self._edges(t)
        a, b, never = self.edges[tokens[0]], self.edges[tokens[1]], len(self.ranks) + 256
        fits = a is not None and b is not None and not any(
            (merge := self.ranks.get(x + y, never)) < until and merge <= upto and merge < never
            for x, until in a[0] for y, upto in b[1])
        if len(self.pairs) >= self.KEPT_PAIRS:
            self.pairs.clear()
        self.pairs[last << 32 | rank] = fits
        return fits


class PrefixTable:
    """The encoding of every prefix of one piece of text.

    ``last[n]`` is the rank of the last token in the encoding of the first ``n`` bytes. Of the
    tokens that end there, exactly one can follow the last token of the prefix
    before it, so an append only adds entries, and an edit only renews those that
    it can reach.
    """

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", [START]
        self.append(text)

    def _extend(self, upto: int) -> None:
        text, last, known = self.text, self.last, self.vocabulary
        ranks, endings, pairs = known.ranks, known.endings, known.pairs
        for end in range(len(last), upto + 1):
            for start in range(end - 1, -1, -1):
                token = text[start:end]
                if token not in endings:
                    raise ValueError("the vocabulary lacks a single byte")
                rank = ranks.get(token)
                if rank is not None:
                    fits = pairs.get(last[start] << 32 | rank)
                    if fits or fits is None and known.can_follow(last[start], rank):
                        last.append(rank)
                        break

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is there already isn't encoded again."""
        self.text += more
        self._extend(len(self.text))

    def become(self, text: bytes) -> None:
        """Turn to another text, keeping the entries of the prefix that both share."""
        same = 0
        for a, b in zip(self.text, text):
            if a != b:
                break
            same += 1
        del self.last[same + 1:]
        self.text = text
        self._extend(len(text))

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace the bytes from ``start`` up to ``end``, renewing only entries near the edit.

        An entry depends on the entries and bytes of one longest token before it.
        Once that many renewed entries equal the old ones, all later ones do.
        """
        old, moved, reach = self.last, start + len(new) - end, self.vocabulary.longest
        self.text = self.text[:start] + new + self.text[end:]
        self.last, same = old[:start + 1], 0
        for at in range(start + 1, len(self.text) + 1):
            self._extend(at)
            same = same + 1 if at - moved > end and self.last[at] == old[at - moved] else 0
            if same >= reach:
                self.last += old[at - moved + 1:]
                return

    def ids(self) -> list[int]:
        """The token ids of the whole text."""
        found, at = [], len(self.text)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return found[::-1]


class Pieces:
    """Token ids by piece of text; those of one run of texts are kept for the next run."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.table, self.known = vocabulary, PrefixTable(vocabulary), {}

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The token ids of each text, given as its pieces.

        Each distinct piece is encoded once, in sorted order, so that the table keeps what it shares with the one before.
        """
        wanted, ranks = set(chain.from_iterable(texts)), self.vocabulary.ranks
        known = {piece: self.known[piece] for piece in wanted & self.known.keys()}
        for piece in sorted(wanted - known.keys()):
            text = piece.encode()
            if text in ranks:
                known[piece] = (ranks[text],)
            else:
                self.table.become(text)
                known[piece] = tuple(self.table.ids())
        self.known = known
        return [np.fromiter(chain.from_iterable(map(known.__getitem__, pieces)), np.int32) for pieces in texts]


def _shared(spark: SparkSession, ranks_path: str):
    """Broadcast the ranks, whose size the vocabulary bounds.

    The value is a dict so that a Python worker can keep its vocabulary there from one task to the next.
    """
    portable(Vocabulary)
    return spark.sparkContext.broadcast({"ranks": read_ranks(ranks_path)})


def _vocabulary(ranks) -> Vocabulary:
    if "vocabulary" not in ranks.value:
        ranks.value["vocabulary"] = Vocabulary(ranks.value["ranks"])
    return ranks.value["vocabulary"]


def _bytes(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None,
           chars: int = 1 << 22) -> DataFrame:
    """Replace the column ``text`` by its token ids, an array of integers named ``ids``.

    The text is split by ``PATTERN`` and each piece encoded by the ranks in the
    file ``ranks_path``, without special tokens. A null or empty text has no
    tokens. With ``decoded``, a column of that name holds the bytes that the ids stand for, decoded in the
    same pass. Other columns and repeated rows pass unchanged. Whole texts are encoded in
    runs of about ``chars`` characters, which bounds the memory taken.
    """
    added = [ids] if decoded is None else [ids, decoded]
    kept = [c for c in docs.columns if c not in (text, *added)]
    ranks = _shared(docs.sparkSession, ranks_path)

    def run(batches):
        vocabulary, split = _vocabulary(ranks), regex.compile(PATTERN)
        pieces = Pieces(vocabulary)
        for batch in batches:
            first, held, texts = 0, 0, []
            for at, value in enumerate(batch.column(batch.num_columns - 1)):
                whole = value.as_py() or ""
                texts.append(split.findall(whole))
                held += len(whole)
                if held >= chars or at == batch.num_rows - 1:
                    found = pieces.encode(texts)
                    sizes = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    columns = [c.slice(first, len(texts)) for c in batch.columns[:-1]]
                    columns.append(pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(found))))
                    if decoded is not None:
                        columns.append(pa.array([_bytes(vocabulary.tokens, x) for x in found], pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, [*kept, *added])
                    first, held, texts = at + 1, 0, []

    rows = docs.select(*kept, F.col(text).cast("string").alias(text))
    types = [F.lit(None).cast(t).alias(c) for c, t in zip(added, ("array<int>", "binary"))]
    return rows.mapInArrow(run, rows.select(*kept, *types).schema)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace the column of token ``ids`` by the bytes they stand for; null ids stand for none."""
    kept = [c for c in encoded.columns if c not in (ids, decoded)]
    ranks = _shared(encoded.sparkSession, ranks_path)

    def run(batches):
        tokens = _vocabulary(ranks).tokens
        for batch in batches:
            texts = pa.array([_bytes(tokens, x.values.to_numpy()) if x.is_valid else b"" for x in batch.column(batch.num_columns - 1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*kept, decoded])

    rows = encoded.select(*kept, ids)
    return rows.mapInArrow(run, rows.select(*kept, F.lit(None).cast("binary").alias(decoded)).schema)
