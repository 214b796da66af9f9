"""Spelling variants against comparing all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from walletscope.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute(rows):
    counts = Counter()
    for _, text in rows:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out, forms = {}, {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        if others and -others[0][0] >= 2 * n:
            forms[w] = others[0][1]
        out[w] = [forms.get(w), w, n, len(others), words[forms[w]] if w in forms else None]
    for w in out:
        while out[w][1] in forms:
            out[w][1] = forms[out[w][1]]
    return {w: tuple(x) for w, x in out.items()}


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COMMON", 8)  # so that some grams of a small corpus are extended
    draw = random.Random(2)
    base = ["".join(draw.choices("abcdé", k=draw.randint(4, 9))) for _ in range(150)] + ["überlangeswort" * 4, "a" * 300, "aaaaa", "aaaaaa", "aaaaaaa"]

    def edited(word):
        at, kind = draw.randrange(len(word) + 1), draw.randrange(4)
        return word if kind == 0 else word[:at] + draw.choice("abcdéX") * (kind > 1) + word[at + (kind < 3):]

    rows = [(i, " ".join(edited(draw.choice(base[: draw.choice((5, 40, 155))])) for _ in range(300)) + ", x-é.") for i in range(60)]
    rows += [rows[0], (None, rows[1][1]), (7, None), (8, ""), (9, "ÀÉÎÕÜ " * 5), (10, "Straße÷Straße ×××××")]
    wanted = brute(rows)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == wanted
    assert sum(x[0] is not None for x in got.values()) > 50 and any(x[0] and x[0] != x[1] for x in got.values())


def test_masks_meet_for_every_edit():
    draw = random.Random(4)
    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(5, 30)))
        common = frozenset("".join(draw.choices("abc", k=draw.randint(1, 3))) for _ in range(draw.randint(0, 20)))
        at = draw.randrange(len(word) + 1)
        for other in (word[:at] + "x" + word[at + 1:], word[:at] + "b" + word[at:]):
            assert set(spelling.masks(word, len(word), common)) & set(spelling.masks(other, len(word), common))


def test_the_dictionary_keeps_its_bound(spark):
    words = spark.createDataFrame([(f"{a}{b}{c}xy",) for a in "abcdef" for b in "abcdef" for c in "abcdef"], "word string")
    assert 0 < len(spelling.common_grams(words, least=0, most=20)) < 20


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
