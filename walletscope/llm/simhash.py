"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_distance`` bits, and linked documents form groups.

Pairs are found without comparing all documents. A fingerprint is cut into
segments, and segment ``i`` gets a small search radius ``r_i`` so that the sum
of ``r_i + 1`` exceeds the distance sought: fingerprints that close must then
agree within ``r_i`` bits in some segment ``i``. Every fingerprint enumerates the
Hamming ball of that radius around its segment, fetches the fingerprints that
have one of these segment values, and the full distance is verified.

Copies cost nothing extra: equal fingerprints collapse into one node before
the search, and only groups of distinct fingerprints are connected.

Both sides of every join grow with the documents, and stored tables are much smaller
on disk than in memory. So all joins ask for a shuffle (``merge``): no table
is sent whole to the driver and the executors.

Defined cases: a null or empty text has no words and fingerprint zero, and is
linked like any other; rows that repeat a ``doc_id`` are documents of their own
with the same id; a row without ``doc_id`` takes part in no link; an empty
table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .storage import free_name, long_text_batches, stored, table

BITS = 64
SEED = 42
#: Shingle hashes that are unpacked into bits at once, which bounds memory for very long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned SimHash of the text's word shingles; a bit is set if over half of the shingles set it."""
    words = (text or "").encode("utf-8").lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : min(n, at + CHUNK)].tolist(), last[at : at + CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprints as signed 64-bit integers."""
    long_text_batches()

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def segment_radii(max_distance: int, segments: int) -> list[int]:
    """Search radius per segment: together ``sum(r + 1) == max_distance + 1``; -1 means not searched."""
    return [(max_distance + segments - i) // segments - 1 for i in range(segments)]


def _segments(value: Column, segments: int) -> list[Column]:
    width = BITS // segments
    return [F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit((1 << width) - 1)) if i < segments - 1 else F.shiftrightunsigned(value, i * width) for i in range(segments)]


def close_pairs(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``nodes`` (``id``, ``bits``: distinct fingerprints) within ``max_distance`` bits."""
    found = []
    widths = [BITS // segments] * (segments - 1) + [BITS - BITS // segments * (segments - 1)]
    for i, (radius, width) in enumerate(zip(segment_radii(max_distance, segments), widths)):
        if radius < 0:
            continue
        masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
        masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
        part = _segments(F.col("bits"), segments)[i]
        entries = nodes.select(part.alias("key"), F.col("id").alias("b"), F.col("bits").alias("other"))
        probes = nodes.select("id", "bits", F.explode(F.array(*[part.bitwiseXOR(F.lit(m)) for m in masks])).alias("key"))
        near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance
        found.append(probes.join(entries.hint("merge"), "key").where((F.col("id") < F.col("b")) & near).select(F.col("id").alias("a"), "b"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def connected(pairs: DataFrame) -> DataFrame:
    """(``id``, ``root``) for every id in ``pairs``: the smallest id it is connected with.

    Every round takes the smallest label among a node's neighbours and then
    follows labels one step further, so the rounds grow with the logarithm of
    the longest chain. Rounds are stored tables; only a count reaches the driver.
    """
    both = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        heard = both.join(labels.hint("merge"), both.b == labels.id).groupBy("a").agg(F.min("root").alias("heard"))
        lower = labels.join(heard.hint("merge"), labels.id == heard.a, "left").select("id", F.col("root").alias("was"), F.least("root", "heard").alias("root"))
        jump = labels.select(F.col("id").alias("root"), F.col("root").alias("next"))
        step = stored(lower.join(jump.hint("merge"), "root", "left").select("id", "was", F.least("root", "next").alias("root")), "labels")
        labels = step.select("id", "root")
        if step.where("root < was").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, segments: int = 2) -> DataFrame:
    """``doc_id``, ``bits`` (signed fingerprint) and ``component_id`` (smallest ``doc_id`` of the group) per document."""
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("bits")), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    roots = connected(close_pairs(nodes.where("id is not null"), max_distance, segments))
    groups = nodes.join(roots.hint("merge"), "id", "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(groups.hint("merge"), "bits").select("doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``; columns as they were.

    Of rows that repeat a ``doc_id`` one stays; rows without ``doc_id`` stay.
    """
    groups = near_duplicates(docs, shingle, max_distance)
    extra = free_name(docs, "extra_id")
    losers = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(extra)).distinct()
    kept = docs.join(losers.hint("merge"), docs.doc_id == F.col(extra), "left_anti")
    repeated = kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(extra))
    once = kept.join(repeated.hint("merge"), kept.doc_id == F.col(extra), "left_anti")
    return once.unionByName(kept.join(repeated.hint("merge"), kept.doc_id == F.col(extra), "left_semi").dropDuplicates(["doc_id"]))


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
