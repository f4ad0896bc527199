"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.tasks import portable
from growthkit.llm.components import connected_components
from growthkit.llm.storing import stored

BITS = 64
SEGMENT_BITS = 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z lower-cased. Each run of
    ``shingle_words`` words, joined by spaces, is hashed with XXH64 (seed 42); a
    shorter text is one shingle and a text without words gives 0. A bit is set
    if it is set in more than half of the hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    total = len(words) - size + 1
    votes = np.zeros(BITS, np.int64)
    for at in range(0, total, 1 << 16):
        upto = min(total, at + (1 << 16))
        spans = zip(starts[at:upto].tolist(), ends[at + size - 1:upto + size - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``; a null text has no words."""
    def sign(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            signs = [fingerprint(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs, pa.int64())], ["doc_id", "fingerprint"])

    portable(fingerprint)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sign, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _balls(radius: int) -> list[tuple[int, int]]:
    """(bits to flip, how many) for every change of up to ``radius`` bits, segment by segment."""
    segments = [range(s, s + SEGMENT_BITS) for s in range(0, BITS, SEGMENT_BITS)]
    within = [c for bits in segments for n in range(1, radius + 1) for c in combinations(bits, n)]
    across = [c for n in range(2, radius + 1) for c in combinations(range(BITS), n)
              if len({b // SEGMENT_BITS for b in c}) > 1]
    masks = [(sum(1 << b for b in c), len(c)) for c in [(), *within, *across]]
    return [(m - (1 << BITS) if m >> (BITS - 1) else m, n) for m, n in masks]


def link_fingerprints(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(high, low)`` that connect all ``nodes(node, fingerprint)`` within ``max_distance`` bits.

    Fingerprints are distinct. Each one is entered in an index under every value
    in a small Hamming ball around each of its segments, the other segments
    unchanged. Two fingerprints within the distance meet at the value half way
    between them. Every entry of a value is linked to its smallest node, after
    the complete distance is verified, instead of to all others. A ball holds few
    values, so no index value gathers a large group, however many near copies
    there are.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(n).alias("flipped")) for m, n in _balls(far)])
    index = (nodes.select("node", "fingerprint", F.explode(flips).alias("flip"))
             .select("node", "fingerprint", F.col("flip.flipped").alias("flipped"),
                     F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("value")))
    entry = F.when(F.col("flipped") <= near, F.struct("node", "fingerprint"))
    met = index.withColumn("centre", F.min(entry).over(Window.partitionBy("value")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint")))
    return (met.filter((F.col("node") != F.col("centre.node")) & (distance <= max_distance))
            .select(F.greatest("node", "centre.node").alias("high"), F.least("node", "centre.node").alias("low"))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose fingerprints are linked.

    Returns ``(doc_id, fingerprint, component_id)`` for every row. Fingerprints
    link at ``max_distance`` or fewer differing bits and ``component_id`` is the
    smallest ``doc_id`` that links reach, the document itself included. Texts
    that are null or have no words share fingerprint 0. Rows without an id get a
    component but never name one unless the whole component lacks ids. Rows that
    repeat an id stay separate rows. An empty table gives an empty result.
    """
    signed = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "groups")
    nodes = groups.select(F.col("fingerprint").alias("node"), "fingerprint")
    found = connected_components(link_fingerprints(nodes, max_distance))
    labelled = (groups.join(found, groups.fingerprint == found.node, "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(names, "component").select("fingerprint", "component_id")
    return signed.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
