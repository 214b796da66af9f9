"""Blocked joins against brute force: the bucketed tolerance join and question linking."""

import random
import re

from pyspark.sql import functions as F

from walletscope.operators import notes as nt
from walletscope.operators import questions as qs


def close(a, b):
    if a is None or b is None:
        return False
    if b == 0:
        return abs(a) < 1e-6
    return abs(a - b) / abs(b) <= 0.015 or abs(a - b) <= 0.5


def test_tolerance_join_equals_cross_check(spark):
    rng = random.Random(11)
    facts = [("percent", v) for v in [0.0, 0.3, -2.0, 5.0, 12.34, 99.9, 1e-7]]
    facts += [("money", rng.choice([1, -1]) * rng.uniform(0, 10) ** rng.uniform(0, 6)) for _ in range(300)]
    facts += [("money", 0.0), ("money", 448000.0)]
    claims = []
    for i in range(600):
        kind, b = rng.choice(facts)
        a = b * (1 + rng.uniform(-0.03, 0.03)) + rng.uniform(-0.8, 0.8) * rng.choice([0, 1])
        claims.append((i, kind, a))
    claims += [(1000, "percent", 0.3), (1001, "money", 447941.0), (1002, "percent", 1e-8), (1003, "money", None)]
    c = spark.createDataFrame(claims, "id long, kind string, value double")
    f = spark.createDataFrame(facts, "kind string, value double")
    got = {r.id for r in nt.matches_any(c, f, ["id"]).collect()}
    want = {i for i, k, a in claims if any(k == fk and close(a, fb) for fk, fb in facts)}
    assert got == want


NAMES = ["Tavuka Consolidated Holdings", "Padatizu Energy Ltd", "Vorifisi Capital Ltd", "Abc Group",
         "Energy Group Holdings", "Zu Ltd"]


def link_brute_force(questions, names):
    stop = {"holdings", "group", "limited", "ltd", "corporation"}
    out = {}
    for qid, text in questions:
        q = text.lower()
        tokens = set(re.findall(r"[^\W_]+", q))
        hits = []
        for n in names:
            words = [w for w in n.lower().split() if len(w) >= 3 and w not in stop]
            if n.lower() in q or any(w in tokens for w in words):
                hits.append(n)
        if hits:
            out[qid] = sorted(hits, key=lambda n: (-len(n), n))[0]
    return out


def test_link_entities_equals_brute_force(spark):
    # Questions made up for the test, with odd spacing, case and partial names.
    questions = [
        (1, "what about TAVUKA?"), (2, "energy outlook"), (3, "tell me about padatizu energy ltd please"),
        (4, "abc group summary"), (5, "zu ltd"), (6, "the weather"), (7, "vorifisi and tavuka compared"),
        (8, "xxtavuka consolidated holdingsxx"), (9, ""), (10, "Energy Group Holdings wallet"),
        (11, "capital group"), (12, "a"),
    ]
    q = spark.createDataFrame(questions, "question_id long, text string")
    n = spark.createDataFrame([(x,) for x in NAMES] + [(None,)], "entity_name string")
    got = {r.question_id: r.entity_name for r in qs.link_entities(q, n).collect()}
    assert got == link_brute_force(questions, NAMES)


def test_names_in_long_questions_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(qs, "NAMES_PER_BLOCK", 40)
    monkeypatch.setattr(qs, "CHARS_PER_CHUNK", 3000)
    rng = random.Random(3)
    names = sorted({" ".join("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(3)).title() for _ in range(300)})
    questions = [(i, "".join(rng.choices("abc  ", k=rng.choice([5, 60, 2000])))) for i in range(80)]
    q = spark.createDataFrame(questions + [(None, None), (99, None)], "question_id long, text string")
    n = spark.createDataFrame([(x,) for x in names], "entity_name string")
    got = {r.question_id: r.entity_name for r in qs.link_entities(q, n).collect()}
    assert got == link_brute_force(questions, names)


def test_claims_too_large_to_represent_are_not_verified(spark):
    note = f"Revenue of R{'9' * 400}m, a share of {'8' * 320}% and a gap of R5.0m."  # made up for the test
    answers = spark.createDataFrame([(1, "q", note)], "doc_id long, question string, text string")
    facts = spark.createDataFrame([("money", 5.0), ("percent", 8.0)], "kind string, value double")
    assert sorted(r.verified for r in nt.verify_pool_claims(answers, facts).collect()) == [False, False, True]


def test_candidates_per_claim_do_not_grow_with_facts(spark):
    """Buckets hold their ends only, so a hundred times the facts give no more rows to compare in a bucket."""
    def ends(n):
        facts = spark.range(n).select(F.lit("money").alias("kind"), (F.col("id") * (1000.0 / n)).alias("value"))
        return nt._bucket_ends(facts, ("kind",)).count()

    assert ends(200_000) <= ends(20_000) + 2
