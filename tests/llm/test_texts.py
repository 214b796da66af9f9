"""Operators over texts against brute-force versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from walletscope.llm import decontamination, lines, personal_data, pieces, repeats, simhash, storage, token_files, toxicity

SCHEMA = "doc_id long, text string"
ODD = [None, "", " ", "\n\n", "a", "🎉 é x", "x" * 30_000, "one two three " * 900]
random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def brute_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(200) for _ in range(12)]
    texts = ODD + base + base[:4] + [t + " " + w for t in base for w in WORDS[:4]]
    prints = [brute_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].bits % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == root
    kept = {r.doc_id for r in simhash.keep_one_per_group(frame(spark, texts)).collect()}
    assert kept == set(root)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_table_of_the_near_duplicate_search_is_broadcast(spark):
    nodes = spark.createDataFrame([(1, 0), (2, 3), (3, -1)], "id long, bits long")
    pairs = simhash.close_pairs(nodes, 2, 2)
    assert [tuple(r) for r in pairs.distinct().collect()] == [(1, 2)]
    for df in (pairs, simhash.near_duplicates(frame(spark, ["one two three four", "one two three four", "five"]))):
        assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)


def test_choosing_one_of_each_group_broadcasts_nothing(spark):
    docs = frame(spark, ["one two three four", "one two three four", "five"])
    kept = simhash.keep_one_per_group(docs.unionByName(docs.where("doc_id = 2")))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert "SortMergeJoin" in plan(kept) and "Broadcast" not in plan(kept)


def test_repeated_lines_go_and_come_back(spark):
    shared = "This line is long enough to count as a shared one"
    texts = [f"own {i}\n  {shared.upper()} \n{shared}" for i in range(5)] + ODD
    docs = frame(spark, texts)
    index = lines.LineIndex.build(docs)
    got = {r.doc_id: r for r in index.drop_lines(docs).collect()}
    assert [got[i].text for i in range(4)] == [f"own {i}" for i in range(4)] and got[4].text == texts[4]
    assert got[0].line_counts.dropped == 2 and got[5].line_counts.total == 1 and got[8].line_counts.total == 3
    fewer = index.remove(spark.createDataFrame([(4,)], "doc_id long"))
    assert fewer.drop_lines(docs).where("doc_id = 0").first().text == texts[0]
    more = fewer.add(spark.createDataFrame([(99, shared)], SCHEMA))
    assert more.drop_lines(docs).where("doc_id = 0").first().text == "own 0"


def test_cuckoo_filter_holds_and_forgets():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(6000)]
    held = lines.CuckooFilter.of(keys[:3000])
    assert held.contains(keys[:3000]).all() and held.contains(keys[3000:]).mean() < 0.01
    for key in keys[:1500]:
        held.delete(key)
    assert held.contains(keys[1500:3000]).all() and held.contains(keys[:1500]).mean() < 0.01


def brute_repeats(texts, length):
    seen, out = set(), {}
    for doc_id, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(raw[i : i + length])
        out[doc_id] = bytes(b for b, g in zip(raw, gone) if not g)
    return out


def test_repeated_passages_match_all_windows(spark):
    passages = [prose(40) for _ in range(5)]
    mixed = [" ".join(random.choice(passages)[random.randint(0, 40) :][: random.randint(80, 200)] if i % 3 else prose(20) for i in range(random.randint(1, 8))) for _ in range(60)]
    texts = mixed + [t for t in ODD if len(t or "") < 20_000] + ["ab" * 300, mixed[0], "é🎉" * 70]
    got = {r.doc_id: bytes(r.cut.remaining) for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert got == brute_repeats(texts, 100)


def test_a_phrase_with_many_surroundings_is_compared_by_blocks(spark, monkeypatch):
    """Made-up texts around one phrase: blocks of windows that occurred before are not taken apart."""
    rng, kept, store = random.Random(5), {}, repeats.stored
    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", 100)
    monkeypatch.setattr(repeats, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    other = lambda n: "".join(rng.choices("abcdefgh \u00e9", k=n))
    phrase = other(160)
    texts = [other(rng.randrange(90)) + phrase[rng.randrange(9):] + other(rng.randrange(90)) for _ in range(150)]
    got = {r.doc_id: bytes(r.cut.remaining) for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert got == brute_repeats(texts, 100)
    again = kept["common-windows"].join(kept["first-windows"], ["gram", "window"]).count()
    assert 0 < again < 20 * len(texts)


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    passage, other = prose(60), prose(60)
    rows = [(1, passage), (2, other), (2, f"{prose(9)} {passage}"), (2, other), (3, f"{passage} {other}"), (None, passage)]
    got = [(r.doc_id, r.text, bytes(r.cut.remaining).decode()) for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == 6
    for doc_id, text, left in got:
        whole = doc_id != 3 and not (doc_id == 2 and text.endswith(passage))
        assert left == text if whole else passage not in left and other not in left


def test_a_very_common_phrase_does_not_fill_one_shard(spark, monkeypatch):
    compare, most = repeats.repeated_windows, 100

    def bounded(contexts, *rest):
        assert len(contexts) <= 3 * most
        return compare(contexts, *rest)

    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", most)
    monkeypatch.setattr(repeats, "repeated_windows", bounded)
    phrase, around = prose(12)[:60], [prose(20) for _ in range(30)]
    texts = [f"{random.choice(around)[-random.randint(1, 70):]}{phrase}{random.choice(around)[:random.randint(1, 90)]}{prose(9)}" for _ in range(600)]
    got = {r.doc_id: bytes(r.cut.remaining) for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert got == brute_repeats(texts, 100)


def test_suffix_arrays_match_sorting():
    for _ in range(200):
        text = np.array([random.randint(1, random.choice([1, 2, 9])) for _ in range(random.randint(0, 50))] + [0])
        assert repeats.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_edited_benchmark_items_are_found(spark):
    items = [prose(random.randint(15, 70)) for _ in range(60)]
    edited = []
    for item in items:
        words = item.split()
        for at in random.sample(range(len(words)), max(1, len(words) // 20)):
            words[at] = "changed"
        edited.append(f"{prose(50)} {' '.join(words)} {prose(50)}")
    docs = frame(spark, edited + [prose(300) for _ in range(60)] + ODD)
    benchmark = spark.createDataFrame(list(enumerate([*items, None, "", "too short"])), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(60)}
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count() - len(found)


@pytest.mark.parametrize("share", [0.05, 0.1, 0.2, 0.3])
def test_no_item_within_the_limit_is_lost(share):
    items = [prose(random.randint(8, 90)) for _ in range(150)]
    texts = []
    for item in items:
        words = item.split()
        for _ in range(int(share * len(words))):
            at = random.randrange(len(words))
            words[at : at + random.randint(0, 1)] = random.choices(WORDS, k=random.randint(0, 1))
        texts.append(f"{prose(40)} {' '.join(words)} {prose(40)}")
    finder = decontamination.LeakFinder(list(enumerate(items)), share, 8)
    for i, found in enumerate(finder.find(texts)):
        fewest = decontamination.passage_edits(finder.items[i][1], finder.embedding.words(texts[i].encode()))
        assert (i, fewest) in {(leak["item_id"], leak["edits"]) for leak in found}


def test_short_and_unspaced_items_are_found():
    chinese = "一個沒有空格的長句子也必須在文件中被找到因為它是測試題目"  # made up for the test
    items = ["which river crosses seven european capitals", chinese, "too short to search", "一二三四五"]
    finder = decontamination.LeakFinder(list(enumerate(items)), 0.2, 8)
    texts = [
        f"{prose(30)} Which river crosses seven European capitals? {prose(30)}",
        f"{prose(30)} which river crosses six european capitals {prose(30)}",  # short items allow no edit
        f"前面的文字{chinese[:9]}{chinese[10:]}後面的文字",
        f"{items[2]} {items[3]}", None, "",
    ]
    assert [[(x["item_id"], x["edits"]) for x in found] for found in finder.find(texts)] == [[(0, 0)], [], [(1, 1)], [], [], []]
    short = decontamination.LeakFinder([(7, items[0])], 0.2, 8)  # no item is long enough for the walks
    assert [x["item_id"] for x in short.find(texts[:1])[0]] == [7]


def test_words_split_as_by_pattern():
    words = decontamination.Embedding().words
    for text in ("東京 tower", "a東b京c", "東京", "、x。", "ü é漢字kana かな!", "plain words only"):
        spaced = re.sub("([\u3000-\u9fff])", r" \1 ", text)
        assert words(text.encode()).tolist() == words(spaced.encode()).tolist()
        assert len(words(text.encode())) == len(re.findall(r"[\u3000-\u9fff]|[^\W\u3000-\u9fff]+", text))


def test_passage_edits_is_the_edit_distance():
    for _ in range(100):
        item, region = (np.array(random.choices(range(4), k=random.randint(1, 9)), np.uint64) for _ in range(2))

        def distance(a, b):
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                last, row[0] = row[0], i
                for j, y in enumerate(b, 1):
                    last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
            return row[-1]

        wanted = min(distance(item, region[i:j]) for i in range(len(region) + 1) for j in range(i, len(region) + 1))
        assert decontamination.passage_edits(item, region) == wanted


def test_toxic_clauses_are_learned(spark):
    texts = [f"{prose(30)}. You {random.choice(['zonk', 'blarg'])} {prose(5)}." if i % 4 == 0 else f"{prose(20)} you {prose(20)}" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    grammar = toxicity.train(docs, labels)
    assert grammar.terms == {"zonk", "blarg"}
    held_out = [grammar.score(grammar.marks(t)) >= 0.5 for t in texts[300:]]
    assert np.mean([h == (i % 4 == 0) for i, h in enumerate(held_out, 300)]) >= 0.95
    assert all(0 <= grammar.score(grammar.marks(t)) < 0.5 for t in ODD)
    assert math.isfinite(toxicity.train(docs, labels.where("toxic = 5")).score(grammar.marks("")))


def test_pieces_are_lossless_and_reproducible(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [*ODD, "▁ mark", " " * 200 + "y", "日本語のテキスト" * 30, *(prose(60) for _ in range(20))]
    got = {r.doc_id: r for r in pieces.sampled_pieces(frame(spark, texts)).collect()}
    assert all(r.lossless for r in got.values())
    again = pieces.PieceSampler(vocabulary, 1.0, 0).encode(texts[::-1], list(range(len(texts)))[::-1])[::-1]
    assert all(got[i].piece_ids == ids.tolist() for i, ids in enumerate(again))


def test_shuffle_files_go_when_a_table_is_stored(spark):
    before = spark.conf.get(storage.SHUFFLE_CLEANUP)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def count() -> int:
        files = blocks.getAllFiles()
        return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))

    held = count()
    got = storage.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert count() <= held and got.count() == 7 and spark.conf.get(storage.SHUFFLE_CLEANUP) == before


def test_pieces_are_cut_and_checked_by_one_python_worker(spark):
    cut = pieces.sampled_pieces(frame(spark, ["some text", None]))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = cut.orderBy("doc_id").select(pieces.decode(F.col("piece_ids"), vocabulary).alias("text"))
    assert [r.text for r in texts.collect()] == ["some text", ""]


def test_lattices_of_many_new_words_are_built_in_portions(monkeypatch):
    vocabulary = [b"", *(bytes([b]) for b in range(256)), b" ", b"a", b"b", b"ab", b" a"]
    texts, sizes = [" ".join("ab" * (i % 20) + "c" * (i // 20) for i in range(300))], []
    whole = pieces.PieceSampler(vocabulary, 1.0, 3).encode(texts, [1])
    extend = pieces.PieceSampler._extend
    monkeypatch.setattr(pieces.PieceSampler, "_extend", lambda self, units: sizes.append(len(units)) or extend(self, units))
    monkeypatch.setattr(pieces, "NEW_WORDS", 7)
    assert pieces.PieceSampler(vocabulary, 1.0, 3).encode(texts, [1])[0].tolist() == whole[0].tolist()
    assert max(sizes) == 7


def test_segmentations_are_drawn_by_likelihood():
    sampler = pieces.PieceSampler([b"", *(bytes([b]) for b in range(256)), b" ", b"a", b"b", b"ab", b" a"], 1.0, 3)
    weight = {i: float(sampler.weights[i]) for i in range(257, 262)}
    paths = {(257, 258, 259): 1.0, (257, 260): 1.0, (261, 259): 1.0}
    paths = {p: math.prod(weight[i] for i in p) for p in paths}
    drawn = [tuple(x.tolist()) for x in sampler.encode(["ab"] * 20_000, list(range(20_000)))]
    for path, likelihood in paths.items():
        assert abs(drawn.count(path) / len(drawn) - likelihood / sum(paths.values())) < 0.02


def test_token_files_give_back_all_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = [*ODD, " two  spaces \n\n x\t", "it's <|endoftext|>", *(prose(100) for _ in range(30))]
    token_files.write_token_files(frame(spark, texts).repartition(5), str(tmp_path / "ids"), vocabulary, 2)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.start) == (ids, start)
        start += len(ids)


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def test_base_spans_match_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = [*ODD, "a@b.c%d@e.f x", "é🎉 me@x.org 1.2.3.4.5.6.7.8 300.1.1.1", "+1 (654) 555-6112 +12 3", "4111 1111 1111 1111 4111-1111-1111-1112", "1" * 3000]
    model = personal_data.SpanModel([], [], {})
    docs = frame(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for row in personal_data.find_personal_data(docs, model).collect():
        text = texts[row.doc_id] or ""
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        wanted = {
            "email": list(re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)) if "@" in text else [],
            "ip": [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255],
            "card": [m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))],
            "phone": [m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15],
        }
        for kind, found in wanted.items():
            assert [(s.start, s.end) for s in row[kind]] == [m.span() for m in found]


def test_the_span_model_learns_from_every_document(spark):
    """Made-up addresses and numbers: few documents hold phone numbers, and they come last in hash order."""
    ids = [r.id for r in spark.range(400).orderBy(F.xxhash64("id")).collect()]
    hosts = " ".join(f"host 10.20.{i}.40, version {300 + i}.20.30.40;" for i in range(50))
    phones = " ".join(f"call +27 82 555 {1000 + i};" for i in range(50))
    docs = spark.createDataFrame([(i, phones if n >= 380 else hosts) for n, i in enumerate(ids)], "doc_id long, text string")
    assert "phone" in personal_data.train(docs).thresholds


@pytest.mark.parametrize("job", [
    lambda d: simhash.keep_one_per_group(d), lambda d: lines.without_repeated_lines(d), lambda d: repeats.without_repeats(d), lambda d: pieces.sampled_pieces(d),
])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_other_columns_and_repeated_rows_pass_through(spark):
    docs = spark.createDataFrame([(1, prose(30), 5, 1.5), (1, prose(30), 6, None), (None, "x", 7, 0.1)], "doc_id long, text string, owner_id int, toxicity_score double")
    for kept in (lines.without_repeated_lines(docs), simhash.keep_one_per_group(docs)):
        assert kept.columns == docs.columns
    counted = lines.without_repeated_lines(docs.withColumnRenamed("owner_id", "line_counts"))
    assert sorted(r.line_counts for r in counted.collect()) == [5, 6, 7]
    assert lines.without_repeated_lines(docs).count() == 3 and simhash.keep_one_per_group(docs).count() == 2
