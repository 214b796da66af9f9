"""Finding benchmark items inside training documents, also when edited.

Texts are compared as sequences of lower-case words. A random walk embeds a
word sequence so that few edits leave most of the embedded sequence equal: at
every step the current word is written out, and a random bit that depends on
the step and the word says whether to move on to the next word. Two sequences
that differ by an edit fall into step again soon after it. Bit sampling then
hashes a few random steps of the walk; several hashes per walk, over several
walks, give edited items many chances to meet. Candidates are verified by their
exact edit distance in words.

Chances alone would lose some items, so short runs of words are looked up as well.
An item is cut into one run more than it may have edits. An edit changes one run
at most, so every passage within the limit holds one of them unchanged.

Walks start at every word of a document and cover a window of an item's size.
Walks that reach the same word in the same step stay together, so they are
merged as they meet, and the cost per word grows with the square root of the
window, not with the window.

An item is found if at most ``max_edits`` (a share of its words) insertions,
deletions or substitutions turn it into some passage of the document.

Chinese and Japanese are written without spaces, so each of their characters counts as a word.

Defined cases: null and empty texts hold nothing; items under ``min_words`` words
are searched word for word, without edits; those under ``SHORTEST_WORDS`` words or ``SHORTEST_BYTES``
bytes are too short to be told from ordinary prose and are not searched; items that
repeat are reported each under its ``item_id``; empty tables give empty results.
Only ``doc_id``/``text`` and ``item_id``/``text`` are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import free_name, long_text_batches, table

#: Window sizes in words; an item uses the largest that fits into it, several times if it is longer.
WINDOWS = (8, 12, 24)
WALKS = 2
HASHES_PER_WALK = 3
#: Steps per hash, one from each equal part of the walk.
SAMPLED_STEPS = 3
#: Words of the longest runs looked up; few lengths keep the passes over a text few.
LONGEST_RUN = 8
#: Shorter items are not searched.
SHORTEST_WORDS = 5
SHORTEST_BYTES = 24
#: Bytes of text hashed and words embedded at once, which bounds memory.
CHUNK = 1 << 20
PIECE = 1 << 17
#: Words of benchmark text searched for in one pass; larger benchmarks take several passes.
WORDS_PER_PASS = 2_000_000

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Letters, digits and all parts of characters beyond ASCII belong to words.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
# First bytes of the three-byte characters U+3000 to U+9FFF, which are words of their own.
OWN_WORD = np.array([0xE3 <= b <= 0xE9 for b in range(256)])


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the first and last eight bytes and the length of every word."""
    padded = np.concatenate((np.zeros(8, np.uint8), raw, np.zeros(8, np.uint8)))
    inside = IN_WORD[padded]
    single = OWN_WORD[padded]
    if single.any():
        cut = single.copy()
        cut[3:] |= single[:-3]
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut[1:])) + 1
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:])) + 1
    else:
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))  # the eight bytes from every place on
    lengths = ends - starts
    head = eight[starts] & LOW_BYTES[np.minimum(lengths, 8)]
    tail = np.where(lengths > 8, eight[ends - 8], np.uint64(0))
    mixed = (head * MIX ^ tail) * BASE + lengths.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    return mixed ^ (mixed >> np.uint64(29))


class Embedding:
    """Word hashes, walks and sampled hashes; the same in every process."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        steps = WINDOWS[-1] * 3 // 2
        self.turns = [draw.integers(1, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(WALKS)]
        self.samples = {
            (walk, size, k): [(i * size * 3 // 2 + int(draw.integers(size * 3 // 2))) // SAMPLED_STEPS for i in range(SAMPLED_STEPS)]
            for walk in range(WALKS) for size in WINDOWS for k in range(HASHES_PER_WALK)
        }

    def words(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of every word of an encoded text."""
        raw, found, at = np.frombuffer(text, np.uint8), [np.empty(0, np.uint64)], 0
        while at < len(raw):
            end = min(at + CHUNK, len(raw))
            while end < len(raw) and IN_WORD[raw[end]]:
                end += 1
            found.append(_word_hashes(raw[at:end]))
            at = end
        return np.concatenate(found)

    def hashes(self, words: np.ndarray, sizes: list[int]) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
        """Sampled hashes of the walks from every word, for each window size. ``words`` ends in padding."""
        stop = len(words) - 1
        for walk, turns in enumerate(self.turns):
            wanted = [key for key in self.samples if key[0] == walk and key[1] in sizes]
            by_step = defaultdict(list)
            for key in wanted:
                for step in self.samples[key]:
                    by_step[step].append(key)
            at, merged, parts = np.arange(len(words), dtype=np.int32), [], []
            part: dict = {}
            for step in range(max(sizes) * 3 // 2):
                here = words[at]
                for key in by_step[step]:
                    value = (here + np.uint64(step)) * (MIX + np.uint64(2 * step))
                    part[key] = part[key] * BASE + value if key in part else value
                at = at + ((here * turns[step]) >> np.uint64(63)).astype(np.int32)
                np.minimum(at, stop, out=at)
                if step in (2, 5, 10, 20):  # walks keep their order, so those that met are neighbours
                    new = np.concatenate(([True], at[1:] != at[:-1]))
                    merged.append(np.cumsum(new, dtype=np.int32) - 1)
                    parts.append(part)
                    at, part = at[new], {}
            parts.append(part)
            for key in wanted:
                total = None
                for i in reversed(range(len(parts))):
                    if total is not None:
                        total = total[merged[i]]
                    if key in parts[i]:
                        total = parts[i][key] if total is None else total * MIX + parts[i][key]
                total = (total ^ (total >> np.uint64(32))) * MIX
                yield key, total ^ (total >> np.uint64(29))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from every place on."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + len(total)]) * MIX
        total ^= total >> np.uint64(32)
    return total * BASE


def passage_edits(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some passage of ``region``."""
    costs, along = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(costs[1:] + 1, costs[:-1] + (region != word))
        best = np.concatenate(([i], best))
        costs = np.minimum.accumulate(best - along) + along
    return int(costs.min())


class LeakFinder:
    """Looks for a set of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_words: int):
        self.embedding = Embedding()
        self.items: list[tuple[int, np.ndarray, set[int], int]] = []  # id, words, distinct words, most edits
        entries: dict = defaultdict(list)
        for item_id, text in items:
            encoded = (text or "").lower().encode("utf-8")
            words = self.embedding.words(encoded)
            if len(words) < max(min_words, WINDOWS[0]):
                if len(words) >= SHORTEST_WORDS and len(encoded) >= SHORTEST_BYTES:
                    length = min(len(words), LONGEST_RUN)
                    entries[length].append((int(run_hashes(words, length)[0]), len(self.items), 0))
                    self.items.append((item_id, words, set(words.tolist()), 0))
                continue
            size = max(w for w in WINDOWS if w <= len(words))
            padded = np.concatenate((words, np.zeros(1, np.uint64)))
            for key, values in self.embedding.hashes(padded, [size]):
                for offset in range(0, len(words) - size + 1, size):
                    entries[key].append((int(values[offset]), len(self.items), offset))
            runs = int(max_edits * len(words)) + 1
            length = min(max(1, len(words) // runs), LONGEST_RUN)
            values = run_hashes(words, length)
            for offset in (i * len(words) // runs for i in range(runs)):
                entries[length].append((int(values[offset]), len(self.items), offset))
            self.items.append((item_id, words, set(words.tolist()), int(max_edits * len(words))))
        self.runs = sorted(key for key in entries if isinstance(key, int))
        self.sizes = sorted({key[1] for key in entries if isinstance(key, tuple)})
        self.overlap = 2 * max((len(words) for _, words, *_ in self.items), default=0) + 2 * WINDOWS[-1]
        self.tables = {}
        for key, found in entries.items():
            found.sort()
            hashes = np.array([x[0] for x in found], np.uint64)
            seen = np.zeros(1 << 20, bool)  # most windows are turned away by this small table
            seen[hashes >> np.uint64(44)] = True
            self.tables[key] = seen, hashes, found

    def find(self, texts: list[str]) -> list[list[dict]]:
        """Items found in each text, with the fewest edits and the word their passage is near."""
        best: dict = {}
        batch: list[tuple[int, int, np.ndarray]] = []
        size = 0
        for doc, text in enumerate(texts):
            words = self.embedding.words((text or "").lower().encode("utf-8"))
            for first in range(0, len(words), PIECE):  # pieces of long texts overlap by more than an item
                batch.append((doc, first, words[first : first + PIECE + self.overlap]))
                size += len(batch[-1][2])
                if size > PIECE:
                    self._search(batch, best)
                    batch, size = [], 0
        self._search(batch, best)
        results: list[list[dict]] = [[] for _ in texts]
        for (doc, item), (edits, near) in sorted(best.items()):
            results[doc].append({"item_id": self.items[item][0], "edits": edits, "near_word": near})
        return results

    def _search(self, batch: list[tuple[int, int, np.ndarray]], best: dict) -> None:
        """Put the items found in the pieces (document, first word, words) into ``best``."""
        if not batch or not self.items:
            return
        words = np.concatenate([*(x[2] for x in batch), np.zeros(1, np.uint64)])
        bounds = np.concatenate(([0], np.cumsum([len(x[2]) for x in batch])))
        candidates = set()
        runs = ((length, run_hashes(words, length)) for length in self.runs)
        for key, values in chain(self.embedding.hashes(words, self.sizes) if self.sizes else (), runs):
            seen, hashes, found = self.tables[key]
            at = np.flatnonzero(seen[values >> np.uint64(44)])
            low, high = np.searchsorted(hashes, values[at], "left"), np.searchsorted(hashes, values[at], "right")
            some = high > low
            for start, a, b in zip(at[some].tolist(), low[some].tolist(), high[some].tolist()):
                candidates.update((start, item, offset) for _, item, offset in found[a:b])
        for start, item, offset in sorted(candidates):
            piece = int(np.searchsorted(bounds, start, "right")) - 1
            if piece == len(batch):
                continue  # the padding
            doc, ahead, _ = batch[piece]
            _, wanted, distinct, slack = self.items[item]
            begin = start - offset
            region = words[max(int(bounds[piece]), begin - slack) : min(int(bounds[piece + 1]), begin + len(wanted) + slack)]
            known = best.get((doc, item), (slack + 1, 0))[0]
            if known == 0 or len(distinct.intersection(region.tolist())) < len(distinct) - slack:
                continue
            edits = passage_edits(wanted, region)
            if edits < known:
                best[doc, item] = edits, ahead + max(0, begin - int(bounds[piece]))

def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in parts of bounded size."""
    words = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + words // (6 * WORDS_PER_PASS)
    for part in range(parts):
        mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part
        yield [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").where(mine).collect()]


def leak_columns(text: Column, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> list[Column]:
    """One column per pass over the benchmark: the items found in ``text``."""
    long_text_batches()

    def column(items: list[tuple[int, str]]) -> Column:
        @F.pandas_udf("array<struct<item_id:bigint,edits:int,near_word:bigint>>")
        def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = LeakFinder(items, max_edits, min_words)
            for texts in batches:
                yield pd.Series(finder.find(list(texts)))

        return leaks(text)

    return [column(items) for items in _passes(benchmark)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``near_word`` for every item found in a document."""
    found = F.concat(*leak_columns(F.col("text"), benchmark, max_edits, min_words))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """The documents that hold no benchmark item; columns as they were."""
    found = free_name(docs, "leaks_found")
    marked = docs.withColumn(found, F.concat(*leak_columns(F.col("text"), benchmark, max_edits, min_words)))
    return marked.where(F.size(found) == 0).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the training documents."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
