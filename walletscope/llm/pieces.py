"""Sampled segmentation of texts into pieces of a SentencePiece vocabulary, and back.

A text is a path through the lattice of all vocabulary pieces that occur in it,
and a path is as likely as the product of its pieces' probabilities. Forward
filtering sums the likelihood of all paths up to every byte; backward sampling
then draws the last piece in proportion, and goes on from where it starts. That
draws whole segmentations exactly in proportion to their likelihood.

Random numbers depend only on the seed, the row's key and the place in the text, so a
row is always cut the same way, on any machine and in any batch.

The vocabulary holds ranks, not probabilities, so a piece's probability falls with
its rank as word frequencies do; ``flatness`` below 1 makes rare splits likelier.
Pieces do not span from one word into the next, so lattices are built per word
and shared by all its occurrences.

Decoding gives back the exact text: characters outside the vocabulary, among them
the mark that stands for a space in piece files, are written as byte pieces.

Defined cases: null and empty texts have the single piece of the leading space;
a null key counts as 0; equal keys and texts give equal pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import long_text_batches, table

SPACE_MARK = "▁"
UNITS = re.compile(rb" *[^ ]+| +")
#: Bytes of a word, with the spaces before it, that get one lattice; longer ones are cut.
LONGEST_UNIT = 64
#: Bytes of text that are segmented at once.
CHUNK = 1 << 18
#: Words whose lattices are built at once.
NEW_WORDS = 1 << 12
#: Bytes of word lattices that are kept for later texts.
KEPT = 1 << 20
#: Keeps products over long words within the range of floats: each byte counts that much.
PER_BYTE = 40.0
#: Probability of a byte piece; so small that they are drawn only where no other piece fits.
BYTE_PIECE = 1e-9
HASH = np.uint64(0x100000001B3)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> list[bytes]:
    """Bytes of every piece by id; control pieces are empty and byte pieces are one byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            out.append(b"")
        else:
            out.append(piece.replace(SPACE_MARK, " ").encode("utf-8"))
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Lattices:
    """Lattices of words, laid end to end.

    ``choices`` tells where the pieces that end at a node begin in the other
    arrays; ``reach`` is their running share of the paths to the node.
    """

    first: dict[bytes, int] = field(default_factory=dict)
    size: int = 0
    choices: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    reach: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))
    length: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    piece: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))


class PieceSampler:
    """Draws segmentations over one vocabulary."""

    def __init__(self, vocabulary: list[bytes], flatness: float, seed: int):
        self.seed = np.uint64(seed)
        ids: dict[bytes, int] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i, piece in enumerate(vocabulary):
            if len(piece) == 1 and not self.byte_ids[piece[0]]:
                self.byte_ids[piece[0]] = i  # byte pieces come first
            elif piece:
                ids[piece] = i
        # Hashes of all starts of pieces, grown byte by byte; a start that is a piece has its id.
        order = np.array(list(ids.values()), np.int32)
        sizes = np.array([len(p) for p in ids])
        raw = np.frombuffer(b"".join(p.ljust(sizes.max(), b"\0") for p in ids), np.uint8).reshape(len(ids), -1)
        hashes, found = np.zeros(len(ids), np.uint64), []
        for n in range(sizes.max()):
            on = sizes > n
            order, sizes, raw = order[on], sizes[on], raw[on]
            hashes = _mixed(hashes[on] * HASH + raw[:, n].astype(np.uint64) + np.uint64(1))
            found.append((hashes, np.where(sizes == n + 1, order, 0)))
        hashes, piece = (np.concatenate(x) for x in zip(*found))
        by_hash = np.lexsort((-piece, hashes))
        self.known, firsts = np.unique(hashes[by_hash], return_index=True)
        self.ids = piece[by_hash][firsts]
        self.buckets = np.searchsorted(self.known >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        self.weights = (np.arange(len(vocabulary)) + 3.0) ** -flatness
        self.lattices = Lattices()

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Piece id of each hash, 0 for a mere start of pieces, -1 for anything else."""
        out = np.full(len(hashes), -1, np.int32)
        at, end = (self.buckets[(hashes >> np.uint64(44)).astype(np.int64) + i] for i in (0, 1))
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.known[at[left]] == hashes[left]
            out[left[same]] = self.ids[at[left[same]]]
            at[left] += 1
            left = left[~same]
            left = left[at[left] < end[left]]
        return out

    def _extend(self, units: list[bytes]) -> None:
        """Build the lattices of words that have none yet."""
        kept = self.lattices
        sizes = np.array([len(u) for u in units], np.int64)
        raw = np.frombuffer(b"".join(units), np.uint8)
        begins = np.cumsum(sizes) - sizes
        within = np.arange(len(raw)) - np.repeat(begins, sizes)
        room = np.repeat(sizes, sizes) - within
        # Pieces from every byte: strings grow byte by byte while they are the start of some piece.
        at, hashes, size, found = np.arange(len(raw)), np.zeros(len(raw), np.uint64), 0, []
        while len(at):
            hashes = _mixed(hashes * HASH + raw[at + size].astype(np.uint64) + np.uint64(1))
            size += 1
            piece = self._look_up(hashes)
            hit = piece > 0
            found.append((at[hit], np.full(hit.sum(), size), piece[hit], self.weights[piece[hit]] * PER_BYTE**size))
            on = (piece >= 0) & (room[at] > size)
            at, hashes = at[on], hashes[on]
        everywhere = np.arange(len(raw))
        found.append((everywhere, np.ones(len(raw), np.int64), self.byte_ids[raw], np.full(len(raw), BYTE_PIECE * PER_BYTE)))
        # Longest pieces first: they are mostly the likeliest, and so are found in one look.
        start, length, piece, weight = (np.concatenate(x) for x in zip(*reversed(found)))
        # A node per byte and one for the end of each word, so words keep apart.
        node = start + np.repeat(np.arange(len(units)), sizes)[start]
        end = node + length
        order = np.argsort(end, kind="stable")
        node, end, length, piece, weight = node[order], end[order], length[order], piece[order], weight[order]
        nodes = len(raw) + len(units)
        total = np.zeros(nodes)
        total[begins + np.arange(len(units))] = 1.0
        depth = within[start[order]] + length
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.searchsorted(depth[by_depth], np.arange(1, LONGEST_UNIT + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):  # forward filtering, for all words at once
            now = by_depth[a:b]
            if len(now):
                ends, firsts = np.unique(end[now], return_index=True)
                total[ends] = np.add.reduceat(total[node[now]] * weight[now], firsts)
        share = total[node] * weight / total[end]
        running = np.cumsum(share)
        heads = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
        running -= np.repeat(running[heads] - share[heads], np.diff(np.append(heads, len(end))))
        running[np.append(heads[1:], len(end)) - 1] = 1.0
        for unit, first in zip(units, (begins + np.arange(len(units)) + kept.size).tolist()):
            kept.first[unit] = first
        kept.choices = np.concatenate((kept.choices, (np.searchsorted(end, np.arange(nodes)) + len(kept.reach)).astype(np.int32)))
        kept.reach = np.concatenate((kept.reach, running.astype(np.float32)))
        kept.length = np.concatenate((kept.length, length.astype(np.int32)))
        kept.piece = np.concatenate((kept.piece, piece))
        kept.size += nodes

    def _draw(self, parts: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
        """Pieces of each part: (row key, place in its text, bytes)."""
        if self.lattices.size > KEPT:
            self.lattices = Lattices()
        units = [self._cut(part[2]) for part in parts]
        flat = [u for x in units for u in x]
        new = list({u for u in flat if u not in self.lattices.first})
        for i in range(0, len(new), NEW_WORDS):
            self._extend(new[i : i + NEW_WORDS])
        lattice = self.lattices
        first = np.fromiter(map(lattice.first.__getitem__, flat), np.int64, len(flat))
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        ends = np.cumsum(sizes)
        bounds = np.cumsum([len(p[2]) for p in parts])
        counts = [len(x) for x in units]
        key = np.repeat(np.array([p[0] & (1 << 64) - 1 for p in parts], np.uint64), counts)
        shift = np.repeat(np.array([p[1] for p in parts]) - bounds + [len(p[2]) for p in parts], counts)
        state = _mixed(key * GOLDEN + self.seed)
        here, pieces = ends.copy(), np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
        node = first + sizes
        while len(node):  # backward sampling, one piece of every word at a time
            chance = (_mixed(state + (here + shift).astype(np.uint64) * GOLDEN) >> np.uint64(41)).astype(np.float32) * np.float32(2.0**-23)
            choice = lattice.choices[node]
            further = np.flatnonzero(lattice.reach[choice] <= chance)
            while len(further):
                choice[further] += 1
                further = further[lattice.reach[choice[further]] <= chance[further]]
            length = lattice.length[choice]
            node, here = node - length, here - length
            pieces[here] = lattice.piece[choice]
            on = node > first
            node, here, first, state, shift = node[on], here[on], first[on], state[on], shift[on]
        return [x[x > 0] for x in np.split(pieces, bounds[:-1])]

    @staticmethod
    def _cut(text: bytes) -> list[bytes]:
        units = UNITS.findall(text)
        if max(map(len, units), default=0) <= LONGEST_UNIT:
            return units
        out = []
        for unit in units:
            while len(unit) > LONGEST_UNIT:
                at = LONGEST_UNIT
                while at > LONGEST_UNIT - 4 and unit[at] & 0xC0 == 0x80:
                    at -= 1  # not within a character
                out.append(unit[:at])
                unit = unit[at:]
            out.append(unit)
        return out

    def encode(self, texts: list[str | None], keys: list[int | None]) -> list[np.ndarray]:
        """Piece ids of each text."""
        out: list[list[np.ndarray]] = [[] for _ in texts]
        batch, rows, size = [], [], 0

        def flush():
            for row, pieces in zip(rows, self._draw(batch) if batch else []):
                out[row].append(pieces)

        for row, (text, key) in enumerate(zip(texts, keys)):
            raw, at = b" " + (text or "").encode("utf-8"), 0
            while at < len(raw):
                end = min(at + CHUNK, len(raw))
                if end < len(raw):
                    end = max(raw.rfind(b" ", at + 1, end), 0) or end
                batch.append((0 if key is None or key != key else int(key), at, raw[at:end]))
                rows.append(row)
                size += end - at
                at = end
                if size > CHUNK:
                    flush()
                    batch, rows, size = [], [], 0
        flush()
        return [np.concatenate(x) for x in out]


@lru_cache(maxsize=1)
def _sampler(vocabulary: tuple[bytes, ...], flatness: float, seed: int) -> PieceSampler:
    """The sampler of this worker process, whose tables and word lattices serve all its tasks."""
    return PieceSampler(list(vocabulary), flatness, seed)


def _text(ids: Iterable[int], vocabulary: list[bytes]) -> str:
    return b"".join(map(vocabulary.__getitem__, ids))[1:].decode("utf-8")


def encode(text: Column, key: Column, vocabulary: list[bytes], flatness: float = 1.0, seed: int = 0) -> Column:
    """``piece_ids`` of a sampled segmentation of each text, and whether decoding them gives the text back (``lossless``).

    Both are found in one pass, as a second one would keep another Python worker for every running task.
    """
    long_text_batches()

    @F.pandas_udf("piece_ids array<int>, lossless boolean")
    def pieces(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sampler = _sampler(tuple(vocabulary), flatness, seed)
        for texts, keys in batches:
            found = sampler.encode(list(texts), list(keys))
            lossless = [_text(ids.tolist(), vocabulary) == (text or "") for ids, text in zip(found, texts)]
            yield pd.DataFrame({"piece_ids": found, "lossless": lossless})

    return pieces(text, key)


def decode(pieces: Column, vocabulary: list[bytes]) -> Column:
    """The text that the piece ids were made from."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else _text(ids, vocabulary) for ids in column])

    return text(pieces)


def sampled_pieces(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces`` and whether decoding gave the text back (a null text: the empty one)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = read_vocabulary(path)
    cut = docs.select("doc_id", encode(F.col("text"), F.col("doc_id"), vocabulary).alias("cut"))
    return cut.select("doc_id", "cut.piece_ids", F.size("cut.piece_ids").cast("long").alias("n_pieces"), "cut.lossless")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return sampled_pieces(table(spark, root, "documents"))
