"""Reversible removal of lines that many documents share.

Every long line of a document leaves one *reference*, its 128-bit key and the
``doc_id``. The references are the exact table: counting them gives the keys
held by at least ``min_docs`` documents and the document that keeps the line.
These repeated keys also sit in cuckoo filters, one per shard of the key space.
A filter answers "surely not repeated" for nearly all lines from two bytes per
key, so only lines it lets through meet the exact table.

Adding documents adds references, deleting documents takes theirs away. Keys
that cross the threshold either way are put into or deleted from their shard's
filter, and a line whose other holders are gone comes back.

A line's key is the line without white space at both ends and with ASCII letters
in lower case; keys under ``min_chars`` characters are never dropped. The
document with the largest ``doc_id`` keeps all its copies of the line.

Defined cases: a null or empty text is one empty line; every row counts as one
document, also if it repeats a ``doc_id``; rows without ``doc_id`` count as smaller
than all others; an empty table gives an empty result; other columns pass
through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from .storage import free_name, long_text_batches, stored, table

SPACES = b" \t\n\v\f\r"
SLOTS = 4
MAX_MOVES = 500
#: Filters are sent to the executors up to this size; beyond it every long line goes to the exact table.
FILTER_BYTES = 64 << 20
#: Repeated keys per shard that a filter is made for on average.
KEYS_PER_SHARD = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Key of an encoded line, or None if it is too short to be dropped."""
    bare = line.strip(SPACES)
    if len(bare) < min_chars or (not bare.isascii() and len(bare.decode("utf-8", "replace")) < min_chars):
        return None
    return xxh3_128_digest(bare.lower())


class CuckooFilter:
    """A set of keys in two bytes each that supports deletion; may report keys it does not hold."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter holding ``keys``, doubled in size until all find a place."""
        buckets = 1 << max(1, int(len(keys) / SLOTS / 0.85)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.insert(k) for k in keys):
                return made
            buckets *= 2

    def _places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (words[:, 0] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        mask = np.uint64(len(self.slots) - 1)
        first = words[:, 0] & mask
        return mark, first, first ^ self._step(mark)

    def _step(self, mark):
        return (mark.astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(len(self.slots) - 1)

    def insert(self, key: bytes) -> bool:
        """Put the key in; False if no place was found, and the filter has to be made anew."""
        mark, first, second = (x[0] for x in self._places(_words([key])))
        for at in (first, second):
            free = np.flatnonzero(self.slots[at] == 0)
            if free.size:
                self.slots[at, free[0]] = mark
                return True
        at = first
        for move in range(MAX_MOVES):  # push out an older mark, which moves to its other bucket
            slot = move % SLOTS
            mark, self.slots[at, slot] = self.slots[at, slot], mark
            at = at ^ self._step(mark)
            free = np.flatnonzero(self.slots[at] == 0)
            if free.size:
                self.slots[at, free[0]] = mark
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Take out a key that was put in."""
        mark, first, second = (x[0] for x in self._places(_words([key])))
        for at in (first, second):
            held = np.flatnonzero(self.slots[at] == mark)
            if held.size:
                self.slots[at, held[0]] = 0
                return

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        mark, first, second = self._places(_words(keys))
        return (self.slots[first] == mark[:, None]).any(1) | (self.slots[second] == mark[:, None]).any(1)


def _words(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key`` and ``doc_id`` of every long line, once per document."""
    long_text_batches()

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for x in (t or "").encode("utf-8").split(b"\n") if (k := line_key(x, min_chars))}) for t in texts])

    return docs.select("doc_id", F.explode(keys("text")).alias("key"))


def repeated_lines(references: DataFrame, min_docs: int) -> DataFrame:
    """``key``, ``n_docs`` and the ``keeper`` (largest ``doc_id``) of keys that enough documents hold."""
    counts = references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_docs") >= min_docs)


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard")


@dataclass
class LineIndex:
    """References, repeated lines and filters of a set of documents; every change gives a new index."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
        references = stored(line_references(docs, min_chars), "line-references")
        repeated = stored(repeated_lines(references, min_docs), "repeated-lines")
        shards = 1 + repeated.count() // KEYS_PER_SHARD

        def filled(group: pd.DataFrame) -> pd.DataFrame:
            slots = CuckooFilter.of(list(group["key"])).slots
            return pd.DataFrame({"shard": [group["shard"].iloc[0]], "slots": [slots.tobytes()]})

        by_shard = repeated.select("key", _shard(F.col("key"), shards)).groupBy("shard")
        return cls(references, repeated, stored(by_shard.applyInPandas(filled, "shard int, slots binary"), "line-filters"), shards, min_docs, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents."""
        return self._with(self.references.unionByName(line_references(docs, self.min_chars)))

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents in ``doc_ids`` (column ``doc_id``)."""
        return self._with(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti").select("doc_id", "key"))

    def _with(self, references: DataFrame) -> LineIndex:
        references = stored(references, "line-references")
        repeated = stored(repeated_lines(references, self.min_docs), "repeated-lines")
        new = repeated.join(self.repeated, "key", "left_anti").select("key", F.lit(True).alias("new"))
        gone = self.repeated.join(repeated, "key", "left_anti").select("key", F.lit(False).alias("new"))
        changes = new.unionByName(gone).withColumn("shard", _shard(F.col("key"), self.shards))
        current = repeated.select("key", F.lit(None).cast("boolean").alias("new"), _shard(F.col("key"), self.shards))

        def changed(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            shard = int((old if len(old) else keys)["shard"].iloc[0])
            if len(old):
                made = CuckooFilter(np.frombuffer(old["slots"].iloc[0], np.uint16).reshape(-1, SLOTS).copy())
                for key in keys["key"][keys["new"].eq(False)]:
                    made.delete(key)
                if all(made.insert(key) for key in keys["key"][keys["new"].eq(True)]):
                    return pd.DataFrame({"shard": [shard], "slots": [made.slots.tobytes()]})
            made = CuckooFilter.of(list(keys["key"][keys["new"].isna()]))  # a new or full shard, from the exact table
            return pd.DataFrame({"shard": [shard], "slots": [made.slots.tobytes()]})

        filters = self.filters.groupBy("shard").cogroup(changes.unionByName(current.select(changes.columns)).groupBy("shard"))
        return LineIndex(references, repeated, stored(filters.applyInPandas(changed, "shard int, slots binary"), "line-filters"), self.shards, self.min_docs, self.min_chars)

    def maybe_repeated(self) -> DataFrame:
        """References that pass the filters: all of repeated lines, and few others."""
        size = self.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
        if size > FILTER_BYTES:
            return self.references
        held = {r["shard"]: np.frombuffer(r["slots"], np.uint16).reshape(-1, SLOTS) for r in self.filters.collect()}

        @F.pandas_udf("boolean")
        def passes(keys: pd.Series, shards: pd.Series) -> pd.Series:
            out = np.zeros(len(keys), bool)
            for shard in set(shards) & set(held):
                here = np.flatnonzero(shards == shard)
                out[here] = CuckooFilter(held[shard]).contains(list(keys.iloc[here]))
            return pd.Series(out)

        return self.references.where(passes("key", _shard(F.col("key"), self.shards)))

    def drop_lines(self, docs: DataFrame, counts: str = "line_counts") -> DataFrame:
        """``docs`` without repeated lines, plus a column ``counts`` (``total``, ``dropped``) in place of any of that name."""
        hits = self.maybe_repeated().join(self.repeated, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        owner, gone = free_name(docs, "owner_id"), free_name(docs, "gone_keys")
        by_doc = hits.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("key").alias(gone))
        min_chars = self.min_chars

        @F.pandas_udf("text string, total long, dropped long")
        def kept(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            rows = []
            for text, keys in zip(texts, drops):
                text = text or ""
                if keys is None or not len(keys):
                    rows.append((text, text.count("\n") + 1, 0))
                    continue
                lines, keys = text.split("\n"), set(keys)
                left = [x for x in lines if line_key(x.encode("utf-8"), min_chars) not in keys]
                rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
            return pd.DataFrame(rows, columns=["text", "total", "dropped"])

        result = free_name(docs, "kept_text")
        joined = docs.join(by_doc, docs.doc_id.eqNullSafe(F.col(owner)), "left").withColumn(result, kept("text", gone))
        columns = [F.col(f"{result}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c.lower() != counts.lower()]
        return joined.select(*columns, F.struct(f"{result}.total", f"{result}.dropped").alias(counts))


def without_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; other columns as they were."""
    return LineIndex.build(docs, min_docs, min_chars).drop_lines(docs, free_name(docs, "line_counts")).select(*docs.columns)


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and the hash of the remaining text, for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    kept = LineIndex.build(docs).drop_lines(docs)
    return kept.select("doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
