"""Analyst question log: client linking, intent tagging and answers from the portfolio views.

Linking avoids comparing every question with every client name. The
word rule is an equi-join of question tokens with name words; for the
whole-name rule an automaton finds all names of a block in one pass over each
question, so time grows with the length of the questions, not with its square.
"""

from __future__ import annotations

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import format_rand

# Generic words of client names that never identify a client on their own;
# words shorter than three letters are ignored too.
NAME_STOP_WORDS = ("holdings", "group", "limited", "ltd", "corporation")
MIN_NAME_WORD = 3
# Names per automaton, and characters of questions it reads in one task.
NAMES_PER_BLOCK = 50_000
CHARS_PER_CHUNK = 1 << 22
# Clients that an answer lists at most.
MAX_LISTED = 50
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Intent rules, tried in order: name, scope and phrases. A phrase is a group of word
# starts that must all occur in the question, in any order; one phrase is enough.
# ``needs_client`` rules only fire for a question linked to a client,
# ``no_client`` ones only for a question without one.
INTENT_RULES = (
    ("help", "no_client", (("help",), ("how", "use"), ("what", "ask"), ("what", "answer"), ("example", "question"))),
    ("top_opportunities", "any", (
        ("top", "opportunit"), ("top", "gap"), ("top", "client"), ("largest", "opportunit"), ("largest", "gap"),
        ("biggest", "opportunit"), ("biggest", "gap"), ("rank", "client"),
    )),
    ("model_prediction", "needs_client", (("predict",), ("forecast",), ("estimate",), ("learned",), ("model",), ("ml",))),
    ("reliability", "needs_client", (("reliab",), ("accura",), ("trust",), ("certain",), ("confiden",), ("quality",))),
    ("gap_explanation", "needs_client", (("why",), ("explain",), ("reason",), ("driv",), ("cause",))),
    ("anomalies", "needs_client", (("anomal",), ("outlier",), ("unusual",), ("odd",), ("flag",), ("issue",), ("wrong",), ("problem",))),
    ("lead_pillar", "needs_client", (("lead",), ("pitch",), ("offer",), ("focus",), ("recommend",), ("sell",))),
    ("summary", "needs_client", ((),)),
)
TOP_N_PATTERN = r"\btop\s*(\d+)"
DEFAULT_TOP_N = 5


def _longest() -> Column:
    """The longest name of a group, ties alphabetical."""
    return F.min(F.struct((-F.length("entity_name")).alias("_neg_len"), F.col("entity_name")))


def _longest_name_inside(texts: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
    """Per question the longest of ``names`` that stands in it as a whole, ties alphabetical."""
    automaton = ahocorasick.Automaton()
    for name, lower in zip(names["entity_name"], names["_lname"]):
        automaton.add_word(lower, min((-len(name), name), automaton.get(lower, (0, ""))))
    found = []
    if len(automaton):
        automaton.make_automaton()
        for question, text in zip(texts["question_id"], texts["_q"]):
            best = min((name for _, name in automaton.iter(text)), default=None)
            if best:
                found.append((question, best[1]))
    return pd.DataFrame(found, columns=["question_id", "entity_name"])


def _named_in_full(questions: DataFrame, names: DataFrame) -> DataFrame:
    """Questions that hold a whole name. Blocks of names meet chunks of questions, both of bounded size."""
    texts = questions.where(F.col("_q") != "")
    sizes = texts.agg(F.sum(F.length("_q")).alias("chars")).crossJoin(names.agg(F.count(F.lit(1)).alias("names"))).first()
    blocks, chunks = 1 + sizes.names // NAMES_PER_BLOCK, 1 + (sizes.chars or 0) // CHARS_PER_CHUNK

    def dealt(value: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = texts.select("question_id", "_q", dealt("question_id", chunks).alias("_chunk"), every(blocks).alias("_block"))
    right = names.where(F.col("_lname") != "").select("entity_name", "_lname", dealt("_lname", blocks).alias("_block"), every(chunks).alias("_chunk"))
    cell = ["_block", "_chunk"]
    return left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(_longest_name_inside, "question_id long, entity_name string")


def link_entities(questions: DataFrame, names: DataFrame) -> DataFrame:
    """The client each question is about: whole name contained, or a distinctive name word as a token.

    Among matching names the longest wins, ties alphabetical. Questions with
    no match are absent.
    """
    names = names.select("entity_name").filter(F.col("entity_name").isNotNull()).distinct().withColumn(
        "_lname", F.lower("entity_name")
    )
    q = questions.select("question_id", F.lower(F.col("text")).alias("_q"))
    words = names.select(
        "entity_name", "_lname", F.explode(F.split(F.trim(F.col("_lname")), r"\s+")).alias("_w")
    ).filter((F.length("_w") >= MIN_NAME_WORD) & ~F.col("_w").isin(*NAME_STOP_WORDS)).select("entity_name", "_w").distinct()
    tokens = q.select("question_id", F.explode(F.regexp_extract_all("_q", F.lit(TOKEN_PATTERN), 0)).alias("_w")).distinct()
    # Only the longest name of a word can win, so a word shared by many clients joins to one.
    best_of_word = words.groupBy("_w").agg(_longest().alias("_b")).select("_w", F.col("_b.entity_name").alias("entity_name"))
    by_word = tokens.join(best_of_word, "_w").select("question_id", "entity_name")

    by_name = _named_in_full(q, names)
    matches = by_word.unionByName(by_name).distinct()
    best = matches.groupBy("question_id").agg(_longest().alias("_b"))
    return best.select("question_id", F.col("_b.entity_name").alias("entity_name"))


def _mentions(question: Column, phrases) -> Column:
    """Whether all word starts of some phrase occur in the lower-cased question."""
    found = F.lit(False)
    for phrase in phrases:
        every = F.lit(True)
        for start in phrase:
            every = every & question.rlike(rf"\b{start}")
        found = found | every
    return found


def tag_intents(questions: DataFrame, links: DataFrame, rules=INTENT_RULES) -> DataFrame:
    """Intent of each question by the first matching rule, its client, and N of ``top N``.

    An N beyond the integer range counts as the largest integer.
    """
    j = questions.join(links, "question_id", "left")
    q = F.lower(F.trim(F.col("text")))
    has = F.col("entity_name").isNotNull()
    intent = None
    for name, scope, phrases in rules:
        cond = _mentions(q, phrases)
        if scope == "needs_client":
            cond = has & cond
        elif scope == "no_client":
            cond = ~has & cond
        intent = (F.when if intent is None else intent.when)(cond, F.lit(name))
    intent = intent.otherwise(F.lit("unmatched"))
    n = F.regexp_extract(q, TOP_N_PATTERN, 1)
    return j.select(
        "question_id", "asked_at", "asked_by", "text", "entity_name", intent.alias("intent"),
        F.when(intent == "top_opportunities", F.when(n == "", DEFAULT_TOP_N).otherwise(F.coalesce(n.try_cast("int"), F.lit(2**31 - 1))))
        .alias("top_n"),
    )


def answer_questions(tagged: DataFrame, top: DataFrame, narratives: DataFrame, profile: DataFrame,
                     drivers: DataFrame, leads: DataFrame) -> DataFrame:
    """Answer each tagged question from the matching portfolio view; the rest are escalated.

    A ``top N`` question joins the first N ranks of the opportunity ranking
    (ranks generated per question, then an equi-join on rank). An answer lists
    at most ``MAX_LISTED`` clients and says how many were asked for.
    """
    deepest = F.broadcast(top.agg(F.coalesce(F.max("rank"), F.lit(1)).alias("_last")))
    limited = F.least(F.col("top_n"), F.col("_last")).cast("int").alias("top_n")
    base = tagged.crossJoin(deepest).select("question_id", "entity_name", "intent", limited)

    listed = F.least(F.greatest(F.col("top_n"), F.lit(1)), F.lit(MAX_LISTED))
    wanted = base.filter(F.col("intent") == "top_opportunities").select("question_id", F.explode(F.sequence(F.lit(1), listed)).alias("rank"))
    ranked = wanted.join(top.select("rank", "entity_name", "gap_zar_m"), "rank").select(
        "question_id", F.struct("rank", "entity_name", format_rand(F.col("gap_zar_m")).alias("gap")).alias("_r")
    )
    top_answers = ranked.groupBy("question_id").agg(F.array_sort(F.collect_list("_r")).alias("_rs")).select(
        "question_id",
        F.concat(F.lit("Top opportunities by predicted gap: "), F.array_join(F.transform(
            "_rs", lambda r: F.concat(r["rank"].cast("string"), F.lit(". "), r["entity_name"], F.lit(" ("), r["gap"], F.lit(")"))
        ), "; "), F.lit(".")).alias("_top"),
    )

    prof = profile.select(
        "entity_name",
        F.concat(
            F.lit("Top-down tier "), F.coalesce("tier", F.lit("n/a")), F.lit(", top-down gap "),
            format_rand(F.col("topdown_gap")), F.lit(", statement currency "), F.coalesce("currency", F.lit("n/a")),
            F.lit(", fiscal year "), F.coalesce(F.col("fiscal_year").cast("string"), F.lit("n/a")), F.lit("."),
        ).alias("_rel"),
        F.when(F.size("anomaly_rules") > 0, F.concat(F.lit("Anomalies: "), F.array_join("anomaly_rules", ", "), F.lit(".")))
        .otherwise(F.lit("No anomalies flagged.")).alias("_anom"),
    )
    drv = drivers.select(
        "entity_name",
        F.concat(F.lit("Total predicted gap "), format_rand(F.col("total_gap_zar_m")), F.lit(", driven mostly by "),
                 F.col("top_target"), F.lit(" ("), format_rand(F.col("top_gap_zar_m")), F.lit(").")).alias("_drv"),
    )
    ld = leads.select(
        "entity_name",
        F.concat(F.lit("Lead with pillar "), F.col("pillar").cast("string"), F.lit(": predicted gap "),
                 format_rand(F.col("gap_zar_m")), F.lit(" at a "), F.format_string("%.1f", F.col("share_pct")),
                 F.lit("% share.")).alias("_lead"),
    )
    nar = narratives.select("entity_name", F.col("narrative").alias("_nar"))

    j = (
        base.join(top_answers, "question_id", "left")
        .join(nar, "entity_name", "left").join(prof, "entity_name", "left")
        .join(drv, "entity_name", "left").join(ld, "entity_name", "left")
    )
    i = F.col("intent")
    cut = F.when(F.col("top_n") > MAX_LISTED, F.format_string(f" These are the first {MAX_LISTED} of %d.", F.col("top_n"))).otherwise("")
    answer = (
        F.when(i == "help", F.lit("Ask for a client summary, the model prediction, top opportunities, "
                                   "the pillar to lead with, benchmark reliability or anomalies."))
        .when(i == "top_opportunities", F.coalesce(F.concat(F.col("_top"), cut), F.lit("No predictions are available.")))
        .when(i == "model_prediction", F.col("_nar"))
        .when(i == "reliability", F.col("_rel"))
        .when(i == "gap_explanation", F.col("_drv"))
        .when(i == "anomalies", F.col("_anom"))
        .when(i == "lead_pillar", F.col("_lead"))
        .when(i == "summary", F.concat_ws(" ", F.col("_nar"), F.col("_rel")))
    )
    return j.select(
        "question_id", "entity_name", "intent",
        answer.alias("answer"),
        (answer.isNull() | (i == "unmatched")).alias("escalate"),
    )
