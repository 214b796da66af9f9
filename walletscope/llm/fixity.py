"""Fixity audit of web archives: finds damaged records by comparing hash trees of replicas.

An archive is a file of WARC records. Each record is hashed; hashes are then
joined over ordered ranges of file offsets, each range holding ``FAN_OUT`` smaller
ones, up to one root per file. Replicas with equal roots are equal. Where roots
differ, only the ranges that differ are followed down, so the audit of large
archives with little damage reads small tables.

A record belongs to the range its offset falls in. A record that one replica
lacks, or holds at another offset, shows as missing there.

Defined cases: a null block is an empty one; a row without file name or offset is no
record and is left out; several records at one offset are one leaf of all
their hashes in order; empty archives have no roots and agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Bytes of a file that the lowest ranges cover, and how many ranges form the next larger one.
RANGE_BYTES = 64 << 10
FAN_OUT = 16


def warc_record(uri: Column, record_id: Column, date: Column, block: Column) -> Column:
    """A WARC/1.0 resource record as binary."""
    end = "\r\n"
    block = F.coalesce(block.cast("binary"), F.lit(b""))
    lines = [
        F.lit("WARC/1.0"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Target-URI: "), F.coalesce(uri, F.lit(""))),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), record_id.cast("string"), F.lit(">")), F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")), F.lit(end),
    ]
    return F.concat(F.concat_ws(end, *lines).cast("binary"), block, F.lit((end * 2).encode()))


def record_hashes(records: DataFrame) -> DataFrame:
    """Lowest level of the tree: ``file``, ``offset`` and ``hash`` per record (``file``, ``offset``, ``record``)."""
    hashed = records.select("file", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash"))
    leaves = hashed.where("file is not null and offset is not null").groupBy("file", "offset")
    return leaves.agg(F.array_sort(F.collect_list("hash")).alias("hashes")).select("file", "offset", F.sha2(F.concat_ws("", "hashes"), 256).alias("hash"))


def _joined(level: DataFrame, place: Column) -> DataFrame:
    """The next level: one hash over all hashes of a range, in the order of their places."""
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))
    grouped = level.groupBy("file", place.alias("parent")).agg(children.alias("children"))
    digest = F.sha2(F.concat_ws(",", F.transform("children", lambda c: F.concat_ws(":", c["place"].cast("string"), c["hash"]))), 256)
    return grouped.select("file", F.col("parent").alias("place"), digest.alias("hash"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all files, records first and roots last; stored tables."""
    levels = [stored(record_hashes(records).withColumnRenamed("offset", "place"), "record-hashes")]
    last = levels[0].agg(F.max("place")).first()[0] or 0
    width = RANGE_BYTES
    levels.append(stored(_joined(levels[0], F.floor(F.col("place") / width)), "range-hashes"))
    while last >= width:
        levels.append(stored(_joined(levels[-1], F.floor(F.col("place") / FAN_OUT)), "range-hashes"))
        width *= FAN_OUT
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    a, b = (x.select("file", "place", F.col("hash").alias(n)) for x, n in ((left, "hash"), (right, "replica_hash")))
    return a.join(b, ["file", "place"], "full").where(~F.col("hash").eqNullSafe(F.col("replica_hash")))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``hash`` and ``replica_hash`` of records that differ; a null hash: missing there.

    Both inputs hold one record per row: ``file``, ``offset`` and ``record`` (binary).
    """
    ours, theirs = hash_tree(original), hash_tree(replica)
    while len(ours) < len(theirs):  # a replica that is longer or shorter by a level
        ours.append(stored(_joined(ours[-1], F.floor(F.col("place") / FAN_OUT)), "range-hashes"))
    while len(theirs) < len(ours):
        theirs.append(stored(_joined(theirs[-1], F.floor(F.col("place") / FAN_OUT)), "range-hashes"))
    found = _differing(ours[-1], theirs[-1])
    for level in reversed(range(len(ours) - 1)):
        branches = found.select("file", F.col("place").alias("parent"))
        parent = F.floor(F.col("place") / (RANGE_BYTES if level == 0 else FAN_OUT))
        below = [x[level].withColumn("parent", parent).join(branches, ["file", "parent"], "left_semi") for x in (ours, theirs)]
        found = _differing(*below)
    return found.withColumnRenamed("place", "offset")
