"""Grouping spelling variants of the words of a corpus with a variable-length gram index.

Two words are near if one inserted, deleted or replaced character turns one into the
other. A word's *form* is the near word used most, if that is used at least twice as
often; its *root* is where following forms ends.

Near words are found without comparing all pairs:

1. A dictionary holds the short grams that many words share. It is pruned by
   frequency, to a fixed number of grams whatever the corpus.
2. A word is decomposed into grams of variable length, from its start and from its
   end: a gram in the dictionary is extended, a rare one is left short.
3. An edit touches at most one gram of such a decomposition, so a near word agrees in
   all others. There is a list of words for each way to leave out one gram; merging
   a word's lists gives every near word and few others.
4. The edit distance of what was found is checked.

Only A-Z are lower-cased. Defined cases: null texts have no words; repeated rows count
again; an empty table gives an empty result; only ``text`` is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import long_text_batches, stored

LEAST_LETTERS = 5
LEAST_USES = 3
#: A run of letters in text whose A-Z are lower-cased.
RUN = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
#: A gram is at least so common before it is extended, and the dictionary holds at most so many.
COMMON = 100
DICTIONARY = 200_000
LONGEST_GRAM = 4
MOST_GRAMS = 6
HELD_WORDS = 400_000


def corpus_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number of uses ``n``, for words of enough letters and uses."""
    long_text_batches()

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(RUN.findall((text.as_py() or "").encode().lower().decode()))  # bytes lower only A-Z
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def common_grams(words: DataFrame, least: int = COMMON, most: int = DICTIONARY) -> frozenset[str]:
    """Grams that occur so often in ``words`` that they are worth extending; never more than ``most``."""
    size = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM - 1))).alias("size")
    sized = words.select("word", size)
    placed = sized.select("word", "size", F.explode(F.expr("sequence(1, char_length(word) - size + 1)")).alias("at"))
    grams = placed.select(F.expr("substring(word, at, size)").alias("gram")).groupBy("gram").count()
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    # Fewer than ``most`` grams can each take more than this share of all places.
    floor = max(least, letters * (LONGEST_GRAM - 1) // most)
    return frozenset(row.gram for row in grams.where(F.col("count") > floor).collect())


def masks(word: str, length: int, common: frozenset[str]) -> list[str]:
    """``word`` with one gram left out, in each way, as words of ``length`` letters are decomposed.

    Gram j has at most ``caps[j]`` letters and the caps add up to ``length``, so for any place
    of an edit some mask leaves it out: the grams before it are read from the start and
    those behind it from the end, and neither depend on what is edited.
    """
    grams = min(MOST_GRAMS, max(3, round(length / 2)))
    caps = [length // grams + (j < length % grams) for j in range(grams)]
    starts, at = [0], 0
    for cap in caps[:-1]:
        size = 1
        while size < min(cap, LONGEST_GRAM) and word[at : at + size] in common:
            size += 1
        at += size
        starts.append(at)
    ends, at = [len(word)], len(word)
    for cap in caps[:0:-1]:
        size = 1
        while size < min(cap, LONGEST_GRAM) and word[at - size : at] in common:
            size += 1
        at -= size
        ends.append(at)
    return [f"{word[:a]}{length}.{j}.{word[b:]}" for j, (a, b) in enumerate(zip(starts, reversed(ends)))]


def near_words(words: DataFrame, common: frozenset[str]) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every pair of near words, in both directions."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], []]
            for row, word in enumerate(batch.column("word").to_pylist()):
                for longer in (0, 1):  # the word as it is, and as a near word with one letter less sees it
                    for mask in masks(word, len(word) - longer, common):
                        for column, value in zip(rows, (row, longer, mask)):
                            column.append(value)
            owner = pa.array(rows[0], pa.int64())
            cells = [batch.column("word").take(owner), batch.column("n").take(owner), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.string())]
            yield pa.RecordBatch.from_arrays(cells, ["word", "n", "longer", "mask"])

    listed = words.select("word", "n").mapInArrow(lists, "word string, n long, longer int, mask string")
    listed = stored(listed.select("word", "n", "longer", F.xxhash64("mask").alias("mask")), "gram-lists")
    one = listed.where("longer = 0").select("mask", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = listed.select("mask", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    found = one.join(other, "mask").where((F.col("longer") == 1) | (F.col("a") < F.col("b")))
    pairs = found.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()
    ways = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways)))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words with a form. Each round doubles how far forms have been followed."""
    roots, moved = stored(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left")
        roots = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = bool(roots.where("moved").take(1))
        roots = roots.drop("moved")
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with its uses, near words, form and root."""
    words = stored(corpus_words(docs), "words")
    near = near_words(words, common_grams(words))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    summed = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    taken = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(summed.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.word")).alias("form"), F.when(taken, -F.col("best.n")).alias("form_n"),
    ), "forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
