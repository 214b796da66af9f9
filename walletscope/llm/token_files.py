"""Documents as vocabulary ids in bit-plane shuffled binary files.

Ids of consecutive documents are laid end to end, cut into blocks of a fixed
number of ids, and each block is transposed: first the lowest byte of all ids,
then the next, as many as the largest id needs. Each plane is compressed with
zstandard by itself. High bytes repeat a lot and nearly vanish.

Files are the part files of one stored table. A row is a *chunk*: whole documents
with about ``CHUNK_IDS`` ids, their blocks, and the index that finds a document in
them. So a reader can open any chunk alone, on any storage that Spark writes
to, and a file of a lost task is never seen. Chunks follow in the order of
``doc_id``: the number of the part, then of the chunk.

Defined cases: null and empty texts have only the end id; rows without ``doc_id``
come first; rows that repeat a ``doc_id`` follow each other; an empty table
makes empty files; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import long_text_batches, new_folder, table
from .vocabulary import encoder, vocabulary_json

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
SCHEMA = "part int, chunk int, ids_before long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


def pack(ids: np.ndarray) -> bytes:
    """One block: number of ids, number of planes, each plane's size, and the planes."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    used = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    packed = [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in planes[:used]]
    return np.array([len(ids), used, *map(len, packed)], "<u4").tobytes() + b"".join(packed)


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block."""
    n, used = np.frombuffer(block, "<u4", 2).tolist()
    sizes = np.frombuffer(block, "<u4", used, 8).tolist()
    planes, at = np.zeros((4, n), np.uint8), 8 + 4 * used
    for i, size in enumerate(sizes):
        planes[i] = np.frombuffer(zstandard.ZstdDecompressor().decompress(block[at : at + size]), np.uint8)
        at += size
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write ``docs`` (``doc_id``, ``text``) as token files into a new folder ``path``."""
    long_text_batches()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = encoder(tokenizer_json), TaskContext.get().partitionId()
        number, before, doc_ids, ids, size = 0, 0, [], [], 0

        def chunk() -> pd.DataFrame:
            flat = np.concatenate(ids)
            blocks = [pack(flat[i : i + BLOCK_IDS]) for i in range(0, len(flat), BLOCK_IDS)]
            return pd.DataFrame([(part, number, before, doc_ids, [len(x) for x in ids], blocks)], columns=[c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(np.append(encode(text or ""), np.uint32(end_id)))
                size += len(ids[-1])
                if size >= CHUNK_IDS:
                    yield chunk()
                    number, before, doc_ids, ids, size = number + 1, before + size, [], [], 0
        if ids:
            yield chunk()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(chunks, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit binary."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                flat = np.concatenate([unpack(b) for b in row.blocks])
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64") if not isinstance(row.doc_ids, np.ndarray) else pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                    "start": row.part_start + row.ids_before + ends - row.lengths,
                    "ids": [flat[e - n : e].tobytes() for e, n in zip(ends.tolist(), row.lengths.tolist())],
                })

    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    sizes = {r["part"]: r["n"] for r in sizes.collect()}  # one number per part file
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))
    part_start = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])[F.col("part")] if starts else F.lit(0)
    return files.withColumn("part_start", part_start.cast("long")).mapInPandas(documents, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, root: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, and report what is read back per document."""
    folder = new_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, vocabulary_json(tokenizer_path), end_id)
    read = read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
