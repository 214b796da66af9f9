"""Packing and vocabulary encoding against the tokenizers library. All texts are made up for the tests."""

import random

import numpy as np
from tokenizers import Tokenizer

from walletscope.llm import packing
from walletscope.llm.vocabulary import encoder, vocabulary_json

ODD = [None, "", " \n\n  ", "é 🎉 x 漢字かな", "it's <|endoftext|> 's", "a" * 50_000, "Ünïcödé 123 !?  \t end "]


def test_ids_equal_those_of_the_tokenizers_library():
    text = vocabulary_json()
    wanted, encode = Tokenizer.from_str(text), encoder(text)
    draw = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(draw.choices(" \n\t　ab'sTé1९中<|>endoftext🎉", k=200)) for _ in range(300)]
    assert all(encode(t).tolist() == wanted.encode(t, add_special_tokens=False).ids for t in texts)


def test_other_kinds_of_vocabularies_are_encoded_too():
    import os

    text = vocabulary_json(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoder(text)("Two words").tolist() == Tokenizer.from_str(text).encode("Two words", add_special_tokens=False).ids


def test_pieces_fill_sequences_and_lose_no_id(spark):
    draw = random.Random(8)
    texts = ODD + [" ".join(draw.choices(["one", "two", "three,"], k=draw.randint(0, 1500))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "again"), (None, "no id"), (None, "no id")], "doc_id long, text string")
    vocabulary = vocabulary_json()
    rows = packing.packed_documents(docs.withColumnRenamed("text", "TEXT").withColumnRenamed("TEXT", "text"), vocabulary).collect()
    tokenizer = Tokenizer.from_str(vocabulary)
    for i, text in enumerate(texts):
        own = sorted((r.copy, r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = [r for r in own if r[0] == own[0][0]]
        assert b"".join(r[4] for r in own) == ids.tobytes()
        assert [r[1] for r in own] == list(range(-(-len(ids) // 1024))) and all(r[3] == 1024 for r in own[1:])
        assert [r[2] for r in own] == np.cumsum([0] + [r[3] for r in own[:-1]]).tolist()
    assert sum(r.doc_id is None for r in rows) == 2 and len({r.copy for r in rows}) == len(texts) + 3
    fills = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)  # no gaps
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 1024
    offline: list[int] = []  # with all pieces known and sequences never closed
    for n in sorted((r.length for r in rows), reverse=True):
        fitting = [i for i, free in enumerate(offline) if free >= n]
        best = min(fitting, key=offline.__getitem__) if fitting else len(offline)
        offline[best:best + 1] = [(offline[best] if fitting else 1024) - n]
    assert len(fills) == len(offline)


def test_the_fullest_sequence_closes_when_too_many_are_open():
    bins = packing.BestFit(10, 2)
    assert [bins.put(n) for n in (6, 8, 7)] == [(0, 0), (1, 0), (2, 0)]  # the second, with 2 free, is closed
    assert [bins.put(n) for n in (2, 4, 1)] == [(2, 7), (0, 6), (2, 9)]


def test_an_empty_table_gives_no_sequences(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary_json()).count() == 0
