"""Packing documents into training sequences of a fixed length by bounded-space best fit.

A document becomes ids with an end id behind them. One longer than a sequence is cut
into full pieces, with what remains as its first piece; no other document is cut. Pieces
then go one by one into the open sequence that they fill best. Open sequences are
counted by their free space, and a bitset over free spaces finds the best one in a few
machine operations. Their number is fixed: to open one more, the fullest closes.

Pieces are dealt to streams of about ``STREAM_ROWS`` documents by hash and each stream is packed by
itself, so work grows with the documents and a task holds only its open
sequences. Within a stream pieces come in rounds, long ones first, which
leaves short pieces to fill the gaps. The order depends on the pieces alone: a
task that runs again packs alike.

Defined cases: null and empty texts have only the end id; rows that repeat a
``doc_id`` are packed as documents of their own, told apart by ``copy``; an empty
table gives no sequences; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import long_text_batches, table
from .vocabulary import encoder, vocabulary_json

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 8192
STREAM_ROWS = 1 << 16
#: Documents of a stream whose pieces are put in order of length together.
ROUND_ROWS = 8192


def document_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``copy``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit binary) of every document."""
    long_text_batches()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            rows: list[list] = [[] for _ in range(5)]
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % size or size
                cuts = [0, *range(first, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for column, value in zip(rows, (row, piece, a, b - a, ids[a:b].tobytes())):
                        column.append(value)
            owner = pa.array(rows[0], pa.int64())
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            cells = [batch.column(c).take(owner) for c in ("doc_id", "copy")] + [pa.array(x, kind) for x, kind in zip(rows[1:], kinds)]
            yield pa.RecordBatch.from_arrays(cells, ["doc_id", "copy", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("copy"), "text")
    return texts.mapInArrow(cut, "doc_id long, copy long, piece int, start long, length long, ids binary")


class BestFit:
    """Open sequences by free space; ``put`` says where a piece goes."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.frees = 0  # bit f is set while some open sequence has f free places
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.frees ^= 1 << free
        self.open -= 1
        return found

    def put(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``length`` ids."""
        fitting = self.frees >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open == self.most_open:
                self._take((self.frees & -self.frees).bit_length() - 1)  # the fullest closes
            self.by_free[left].append(sequence)
            self.frees |= 1 << left
            self.open += 1
        return sequence, self.size - free


def pack(pieces: DataFrame, n_docs: int, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` of ``n_docs`` documents with ``sequence_id`` and ``offset``. Needs ``copy``, ``piece`` and ``length`` of 1 to ``size``."""
    streams = 1 + n_docs // STREAM_ROWS
    rounds = 1 + n_docs // streams // ROUND_ROWS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, bins = TaskContext.get().partitionId() << 33, BestFit(size, most_open)
        for batch in batches:
            placed = np.array([bins.put(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield batch.append_column("sequence_id", pa.array(placed[:, 0] + stream)).append_column("offset", pa.array(placed[:, 1]))

    names = [f"`{c}`" for c in pieces.columns]
    turn = F.xxhash64("copy", "piece")
    dealt = pieces.repartition(streams, "copy", "piece").sortWithinPartitions(F.pmod(turn, F.lit(rounds)), F.desc("length"), turn)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.select(*names).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Every piece of ``docs`` with its ids and its place in a sequence."""
    return pack(document_pieces(docs, tokenizer_json, end_id), docs.count())


def packing_report(spark: SparkSession, root: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Pack all documents, and report each piece's place and the checksum of its ids."""
    docs = table(spark, root, "documents")
    pieces = document_pieces(docs, vocabulary_json(tokenizer_path), end_id)
    # Only the checksum of the ids travels to the streams.
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(slim, docs.count()).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
