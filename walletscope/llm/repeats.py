"""Removes passages of a fixed number of bytes or more that occurred before, by suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in
a document with a smaller ``doc_id``, or further ahead in the same document.

Suffix arrays are built over shards of bounded size, so equal strings must meet
in one shard. *Anchors* see to that: in every window of ``length`` bytes the
short string with the smallest hash is one, which depends on the window's content
alone, so equal windows have equal anchors. Only anchors that occur more than
once matter. The *context* of each is the part of the text that is covered by
the windows whose anchor it is. Equal contexts need no comparison, as all but the
first are repeated in full. The different contexts of an anchor go to one shard.

An anchor with very many different contexts, such as a phrase that half of all
documents hold, would outgrow a shard. Its contexts are cut into blocks of a few
windows instead, counted from the anchor, which are rows that Spark deals out by their content.
A block that occurred before is repeated in full; only the windows of first blocks are compared one by one.

A shard's suffixes are sorted by induction: suffixes are classified as larger or
smaller than the next one, the leftmost-smaller substrings are sorted and named,
their order is settled on the string of names, and one scan each way over the
buckets puts all other suffixes in place. Common prefixes with the preceding
suffix, kept in the order of the text, then show the strings that occur again.

Defined cases: null and empty texts have no bytes; rows without ``doc_id`` keep
their text and are no earlier occurrence for others; rows that repeat a
``doc_id`` with another text are documents of their own, ordered by a hash of the text;
rows that repeat both keep the same bytes; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .storage import free_name, long_text_batches, stored, table

#: Bytes of an anchor.
GRAM = 24
#: Contexts per shard on average.
SHARD_CONTEXTS = 10_000
#: Share of a shard's contexts that one anchor may bring.
ANCHOR_SHARE = 0.1
#: Windows per block of a very common anchor's context.
BLOCK = 8
#: What tells documents apart; see ``text_version``.
DOC = ["doc_id", "version"]
ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from every place on, put together from powers of two."""
    out, done, part, width = None, 0, (values.astype(np.uint64) + np.uint64(1)) * ODD, 1
    while True:
        if size & width:
            out = part if out is None else out[: len(part) - done] * (ODD ^ np.uint64(width)) + part[done:]
            done += width
        if width * 2 > size:
            return (out ^ (out >> np.uint64(32))) * ODD
        part = (part[:-width] ^ (part[:-width] >> np.uint64(29))) * ODD + part[width:]
        width *= 2


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of all windows of ``length`` bytes, and where the windows of each start and end."""
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = _grams(np.frombuffer(text, np.uint8), GRAM)
    low = np.uint64((1 << 32) - 1)
    # Smallest hash of each window; ties go to the leftmost place, held in the low half.
    least, width, window = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    places = (least & low).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    return grams[places[starts]], starts, np.append(starts[1:], len(places)) - 1 + length


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Suffix order from sorted ``seeds`` (leftmost-smaller places), one bucket at a time."""
    n = len(text)
    order = np.full(n, -1, np.int64)

    def put(places: np.ndarray, at: np.ndarray, step: int) -> None:
        """Append places to their buckets in the given order, forwards or backwards."""
        symbols = text[places]
        by = np.argsort(symbols, kind="stable")
        symbols, places = symbols[by], places[by]
        first = np.concatenate(([True], symbols[1:] != symbols[:-1]))
        heads = np.flatnonzero(first)
        counts = np.diff(np.append(heads, len(symbols)))
        rank = np.arange(len(symbols)) - np.repeat(heads, counts)
        order[at[symbols] + step * rank] = places
        at[symbols[heads]] += step * counts

    def before(places: np.ndarray, kind: bool) -> np.ndarray:
        places = places[places > 0] - 1
        return places[smaller[places] == kind]

    buckets = np.flatnonzero(ends > starts)
    seed_bounds = np.searchsorted(text[seeds], np.arange(len(starts) + 1))
    head = starts.copy()
    for b in buckets:  # larger suffixes, from small to large
        done = starts[b]
        while done < head[b]:
            now = order[done : head[b]]
            done = head[b]
            if len(found := before(now, False)):
                put(found, head, 1)
        if len(found := before(seeds[seed_bounds[b] : seed_bounds[b + 1]], False)):
            put(found, head, 1)
    tail = ends - 1
    order[0] = n - 1  # the end mark follows from no other suffix
    tail[text[n - 1]] -= 1
    for b in buckets[::-1]:  # smaller suffixes, from large to small
        first_larger = head[b]
        todo = ends[b] - 1
        while todo > tail[b]:
            now = order[tail[b] + 1 : todo + 1][::-1].copy()
            todo = tail[b]
            if len(found := before(now, True)):
                put(found, tail, -1)
        if len(found := before(order[starts[b] : first_larger][::-1], True)):
            put(found, tail, -1)
    return order


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, by doubling the length compared."""
    rank, width = names.astype(np.int64), 1
    while True:
        after = np.concatenate((rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)))
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes of ``text`` in order; its last value is the only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.sign(np.diff(text.astype(np.int64)))
    turn = np.where(change != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]  # next place where the symbol changes
    smaller = np.append(change[np.minimum(turn, n - 2)] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    by_symbol = lms[np.argsort(text[lms], kind="stable")]
    rough = _induce(text, smaller, starts, ends, by_symbol)
    is_lms = np.zeros(n, bool)
    is_lms[lms] = True
    rough = rough[rough >= 0]
    sorted_lms = rough[is_lms[rough]]
    # Name the substrings up to the next leftmost-smaller place; equal ones share a name.
    nexts = np.append(lms[1:], n - 1)
    size = np.zeros(n, np.int64)
    size[lms] = nexts - lms + 1
    sizes = size[sorted_lms]
    same = sizes[1:] == sizes[:-1]
    left, right, long = sorted_lms[:-1], sorted_lms[1:], sizes[:-1]
    left_over = np.flatnonzero(same)
    for i in range(int(sizes.max(initial=0))):
        left_over = left_over[long[left_over] > i]
        if not len(left_over):
            break
        differs = text[left[left_over] + i] != text[right[left_over] + i]
        same[left_over[differs]] = False
        left_over = left_over[~differs]
    names = np.zeros(n, np.int64)
    names[sorted_lms] = np.concatenate(([0], np.cumsum(~same)))
    seeds = lms[_rank_names(names[lms])]
    return _induce(text, smaller, starts, ends, seeds)


def permuted_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares ``length`` symbols with the one before it in order, by place in the text."""
    out = np.zeros(len(text), bool)
    if len(text) > length:
        hashes = _grams(text, length)
        a, b = order[:-1], order[1:]
        inside = (a < len(hashes)) & (b < len(hashes))
        out[b[inside]] = hashes[a[inside]] == hashes[b[inside]]
    return out


def repeated_windows(contexts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Start places within the joined contexts of strings that occur at an earlier (document, place); and the bounds of contexts."""
    sizes = np.array([len(c) + 1 for c in contexts])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    joined = np.frombuffer(b"\0".join(contexts) + b"\0\0", np.uint8).astype(np.int64) + 2
    joined[bounds[1:] - 1] = 1  # between contexts
    joined[-1] = 0
    order = suffix_array(joined)
    shares = permuted_prefixes(joined, order, length)[order]
    owner = np.repeat(np.arange(len(contexts)), sizes)
    within = np.arange(bounds[-1]) - bounds[owner]
    usable = np.append(within + length < sizes[owner], False)
    rank_of_doc = np.unique(docs, return_inverse=True)[1]
    place = np.append(rank_of_doc[owner] * (int(starts.max(initial=0)) + int(sizes.max()) + 1) + starts[owner] + within, 0)
    keep = usable[order]
    groups = np.cumsum(~shares)[keep]
    found, place = order[keep], place[order[keep]]
    if not len(found):
        return np.empty(0, np.int64), bounds
    heads = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    first = np.repeat(np.minimum.reduceat(place, heads), np.diff(np.append(heads, len(groups))))
    return np.sort(found[place > first]), bounds


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Union of the spans of ``length`` from sorted starts."""
    new = np.concatenate(([True], starts[1:] > starts[:-1] + length))
    heads = np.flatnonzero(new)
    return starts[heads], starts[np.append(heads[1:], len(starts)) - 1] + length


SPANS = "doc_id long, version int, start long, end long"


def text_version(docs: DataFrame) -> Column:
    """What tells rows of one id apart: a hash of the text, or 0 for all if no id is repeated, which takes no room in shuffles."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").take(1)
    return F.hash(F.coalesce("text", F.lit(""))) if repeated else F.lit(0)


def _asked(wanted: DataFrame) -> DataFrame:
    """Per document, the parts of its text that ``wanted`` (``gram``, document, ``start``, ``end``) names."""
    return wanted.groupBy(DOC).agg(F.collect_list(F.struct("gram", "start", "end")).alias("asked"))


def _later(parts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Document, ``start`` and ``end`` of the ``parts`` whose content has an earlier place in ``firsts``."""
    place = F.struct(*DOC, "start", "end")
    return parts.join(firsts.select("gram", "context", "first"), ["gram", "context"]).where(place != F.col("first")).select(*DOC, "start", "end")


def block_bounds(raw: bytes, gram: int, start: int, end: int, length: int) -> list[int]:
    """First windows of the blocks of the context from ``start`` to ``end``, and where its windows end."""
    grams = _grams(np.frombuffer(raw[start:end], np.uint8), GRAM).view(np.int64)
    place, stop = start + int(np.argmax(grams == gram)), end - length + 1
    return [start, *range(start + 1 + (place - start - 1) % BLOCK, stop, BLOCK), stop]


def _common_spans(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated passages around the anchors ``wanted`` (``gram``, document, ``start``, ``end``), found by blocks and then by windows."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, text, asked in zip(batch["doc_id"], batch["version"], batch["text"], batch["asked"]):
                raw = text.encode("utf-8")
                for a in asked:
                    bounds = block_bounds(raw, a["gram"], a["start"], a["end"], length)
                    for start, end in zip(bounds, (b + length - 1 for b in bounds[1:])):
                        rows.append((a["gram"], xxh3_64_intdigest(raw[start:end]) - (1 << 63), doc_id, version, start, end))
            yield pd.DataFrame(rows, columns=["gram", "context", *DOC, "start", "end"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 5), np.int64)]
            for doc_id, version, text, asked in zip(batch["doc_id"], batch["version"], batch["text"], batch["asked"]):
                raw = np.frombuffer(text.encode("utf-8"), np.uint8)
                windows = _grams(raw, length).view(np.int64) if len(raw) >= length else np.empty(0, np.int64)
                for a in asked:
                    here = windows[a["start"] : a["end"] - length + 1]
                    found.append(np.column_stack((np.full(len(here), a["gram"]), here, np.full(len(here), doc_id), np.full(len(here), version), a["start"] + np.arange(len(here)))))
            yield pd.DataFrame(np.concatenate(found), columns=["gram", "window", *DOC, "start"])

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [np.empty((0, 4), np.int64)]
            for doc_id, version, starts in zip(batch["doc_id"], batch["version"], batch["starts"]):
                begin, end = _runs(np.asarray(starts), length)
                spans.append(np.column_stack((np.full(len(begin), doc_id), np.full(len(begin), version), begin, end)))
            yield pd.DataFrame(np.concatenate(spans), columns=[*DOC, "start", "end"])

    blocks = texts.join(_asked(wanted), DOC).mapInPandas(split, "gram long, context long, doc_id long, version int, start long, end long")
    blocks = stored(blocks, "common-blocks")
    first_blocks = stored(blocks.groupBy("gram", "context").agg(F.min(F.struct(*DOC, "start", "end")).alias("first"), F.count("*").alias("n")), "first-blocks")
    whole = _later(blocks, first_blocks.where("n > 1"))
    windows = stored(texts.join(_asked(first_blocks.select("gram", "first.*")), DOC).mapInPandas(cut, "gram long, window long, doc_id long, version int, start long"), "common-windows")
    firsts = windows.groupBy("gram", "window").agg(F.min(F.struct(*DOC, "start")).alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), "first-windows")
    again = windows.join(firsts, ["gram", "window"]).where(F.struct(*DOC, "start") > F.col("first"))
    starts = again.groupBy(DOC).agg(F.sort_array(F.collect_set("start")).alias("starts"))
    return whole.unionByName(starts.mapInPandas(unite, SPANS))


def repeated_spans(docs: DataFrame, version: Column, length: int = 100) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``end`` (bytes) of repeated passages; spans may touch and overlap."""
    long_text_batches()
    known = docs.where("doc_id is not null").select("doc_id", version.alias("version"), "text")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams, starts, ends, contexts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
            for text in batch["text"]:
                raw = (text or "").encode("utf-8")
                hashes, begin, end = anchors(raw, length)
                grams.append(hashes)
                starts.append(begin)
                ends.append(end)
                contexts += [xxh3_64_intdigest(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
            yield pd.DataFrame({
                "gram": np.concatenate(grams).view(np.int64), "context": np.array(contexts, np.uint64).view(np.int64),
                **{c: np.repeat(batch[c].to_numpy(), [len(x) for x in starts[1:]]) for c in DOC}, "start": np.concatenate(starts), "end": np.concatenate(ends),
            })

    found = known.mapInPandas(find, "gram long, context long, doc_id long, version int, start long, end long")
    anchors_seen = found.groupBy("gram").agg(F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("differ"))
    # Read back from a table, as Spark splits a very common anchor in a join only where no aggregate comes between.
    shared = stored(anchors_seen.where("n > 1").select("gram", "differ"), "repeated-anchors")
    hits = stored(found.join(shared, "gram"), "shared-anchors")
    firsts = stored(hits.groupBy("gram", "context", "differ").agg(F.min(F.struct(*DOC, "start", "end")).alias("first")), "first-contexts")
    whole = _later(hits, firsts)

    wanted = firsts.where("differ").select("gram", "first.*")
    common = stored(wanted.groupBy("gram").count().where(F.col("count") > ANCHOR_SHARE * SHARD_CONTEXTS).select("gram"), "common-anchors")
    contexts = known.where("text is not null")
    if not common.isEmpty():
        whole = whole.unionByName(_common_spans(contexts, wanted.join(common, "gram"), length))
        wanted = wanted.join(common, "gram", "left_anti")
    shards = 1 + wanted.count() // SHARD_CONTEXTS

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, text, asked in zip(batch["doc_id"], batch["version"], batch["text"], batch["asked"]):
                raw = text.encode("utf-8")
                rows += [(a["gram"] % shards, doc_id, version, a["start"], raw[a["start"] : a["end"]]) for a in asked]
            yield pd.DataFrame(rows, columns=["shard", *DOC, "start", "bytes"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        starts, order = shard["start"].to_numpy(), shard.groupby(DOC).ngroup().to_numpy()
        again, bounds = repeated_windows(list(shard["bytes"]), order, starts, length)
        if not len(again):
            return pd.DataFrame({"doc_id": [], "version": [], "start": [], "end": []})
        begin, end = _runs(again, 1)
        owner = np.searchsorted(bounds, begin, "right") - 1
        shift = starts[owner] - bounds[owner]
        return pd.DataFrame({**{c: shard[c].to_numpy()[owner] for c in DOC}, "start": begin + shift, "end": end - 1 + length + shift})

    pieces = contexts.join(_asked(wanted), DOC).mapInPandas(cut, "shard long, doc_id long, version int, start long, bytes binary")
    partly = pieces.groupBy("shard").applyInPandas(compare, SPANS)
    return whole.unionByName(partly)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` plus ``remaining`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs) in a column ``cut``."""
    owner, owner_version, spans, cut = (free_name(docs, n) for n in ("owner_id", "owner_version", "repeats", "cut"))
    version = text_version(docs)
    found = stored(repeated_spans(docs, version, length), "repeats").select(F.col("doc_id").alias(owner), F.col("version").alias(owner_version), "start", "end")
    by_doc = found.groupBy(owner, owner_version).agg(F.collect_set(F.struct("start", "end")).alias(spans))

    @F.pandas_udf("remaining binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, repeats):
            raw, kept, at, removed, n = (text or "").encode("utf-8"), [], 0, 0, 0
            last = -1
            for start, end in sorted((s["start"], min(s["end"], len(raw))) for s in (found if found is not None else [])):
                n += start > last
                kept.append(raw[at : max(at, start)])
                removed += max(0, end - max(at, start))
                at, last = max(at, end), max(last, end)
            rows.append((b"".join(kept) + raw[at:], len(raw), removed, n))
        return pd.DataFrame(rows, columns=["remaining", "n_bytes", "n_removed", "n_spans"])

    same = (F.col("doc_id") == F.col(owner)) & (version == F.col(owner_version))
    return docs.join(by_doc, same, "left").select(*docs.columns, remove("text", spans).alias(cut))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and the hash of what remains."""
    kept = without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.remaining", 256).alias("kept_sha256"))
