"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause: one remembers whether a person is
addressed, one whether a negation is near, one whether speech is reported, and
one writes a mark for each insult and threat. Their composition is a single
machine whose marks say in which of these states a term was used, so "he said
you are no ..." and "you ..." count differently. A document's score is a
logistic function of the marks of its matched clauses.

The insult terms and all weights are learned from labelled documents: terms
from how often toxic and other documents use a word, or a word's first letters,
and weights from the marks of the same documents. Function words that steer the
machine are listed below. Learning reads at most ``sample`` labelled documents
(those with the smallest hash of ``doc_id``); scoring reads every whole text.

Defined cases: null and empty texts have no marks and get the base score; a
document whose labels disagree counts as toxic; without any toxic or any other
labelled document there are no insult terms and all scores are the share of toxic
labels; columns other than ``doc_id``, ``text`` and the label are not read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import free_name, long_text_batches, stored, table

# Words that steer the grammar, in English, French, German and Spanish.
ADDRESS = "you your you're yours u tu toi vous votre du dich dein sie ihr tú usted ustedes vosotros".split()
NEGATION = "not no never isn't aren't don't without pas jamais aucun nicht kein keine nie nunca ningún sin".split()
REPORT = "said says wrote called claimed quote quoted dit écrit sagte schrieb nannte dijo escribió llamó".split()
THREAT = "kill hurt destroy burn stab shoot tuer frapper töten umbringen schlagen matar golpear".split()

CLAUSE = re.compile(r"[^.!?;\n]+")
WORD = re.compile(r"[^\W\d_](?:[^\W\d_]|['’](?=[^\W\d_]))*")
#: Letters of a word start that may count as a term.
STEM = 4
#: How many words a negation reaches ahead.
REACH = 3
#: Most insult terms that are kept, the best supported ones.
MAX_TERMS = 5000


# A transducer is (start state, step), with step(state, symbol) -> (state, mark or None).
def address():
    return False, lambda on, symbol: (on or symbol == "address", on or symbol == "address")


def negation():
    return 0, lambda left, symbol: (REACH, True) if symbol == "negation" else (max(0, left - 1), left > 0)


def report():
    return False, lambda on, symbol: (on or symbol == "report", on)


def offence():
    return None, lambda _, symbol: (None, symbol if symbol in ("insult", "threat") else None)


def compose(*machines) -> tuple[list[dict], list[tuple]]:
    """One machine that runs all: per state a map from symbol to (next state, mark number), and the marks.

    The last machine decides whether a mark is written; the others add what they know at that word.
    """
    symbols = ("address", "negation", "report", "insult", "threat", "other")
    start = tuple(m[0] for m in machines)
    numbers, states, marks = {start: 0}, [], []
    queue = [start]
    for state in queue:
        arcs = {}
        for symbol in symbols:
            stepped = [step(s, symbol) for s, (_, step) in zip(state, machines)]
            after, *_, offence_mark = tuple(x[0] for x in stepped), stepped[-1][1]
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            mark = None
            if offence_mark:
                said = (offence_mark, *(bool(x[1]) for x in stepped[:-1]))
                if said not in marks:
                    marks.append(said)
                mark = marks.index(said)
            arcs[symbol] = numbers[after], mark
        states.append(arcs)
    return states, marks


MACHINE, MARKS = compose(address(), negation(), report(), offence())
SYMBOLS = {w: s for s, words in (("address", ADDRESS), ("negation", NEGATION), ("report", REPORT), ("threat", THREAT)) for w in words}


@dataclass
class Grammar:
    """Insult terms (whole words, or word starts ending in ``*``) and the weights of marks."""

    terms: set[str]
    weights: list[float]

    @cached_property
    def offences(self) -> ahocorasick.Automaton:
        """Finds where insults and threats stand, in one pass over a text."""
        found = ahocorasick.Automaton()
        for term in (*self.terms, *THREAT):
            found.add_word(term.rstrip("*"), len(term.rstrip("*")))
        found.make_automaton()
        return found

    def marks(self, text: str | None) -> np.ndarray:
        """How often each mark is written over all clauses of the text."""
        counts = np.zeros(len(MARKS))
        text = (text or "").lower()
        end = -1
        for last, length in self.offences.iter(text):
            start = last - length + 1
            if start < end or (start and text[start - 1].isalpha()):
                continue  # in a clause that has been read, or inside a word
            begin = max(text.rfind(c, max(end, 0), start) for c in ".!?;\n") + 1
            clause = CLAUSE.match(text, max(begin, end))
            end, state = clause.end(), 0
            for word in WORD.findall(clause[0]):
                symbol = SYMBOLS.get(word) or ("insult" if word in self.terms or word[:STEM] + "*" in self.terms else "other")
                state, mark = MACHINE[state][symbol]
                if mark is not None:
                    counts[mark] += 1
        return counts

    def score(self, marks: np.ndarray) -> float:
        total = self.weights[0] + float(features(marks) @ np.array(self.weights[1:]))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))


def features(marks: np.ndarray) -> np.ndarray:
    """Presence of any insult, then the count of each mark with less gain for repeats."""
    insults = np.array([m[0] == "insult" for m in MARKS])
    return np.concatenate(([float(marks[insults].sum() > 0)], np.log1p(marks)))


def insult_terms(texts: DataFrame, min_support: int = 3) -> set[str]:
    """Words and word starts that mark toxic documents among ``texts`` (``text``, ``toxic``).

    Support is the number of different pairs of words a term stands between, so
    that copies of a text add none. A toxic document votes for its best supported terms; rare
    words that only occur beside an insult gather no votes.
    """

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, toxic, text in batch.itertuples(index=False):
                words = WORD.findall((text or "").lower())
                places = {(w, f"{before} {after}") for before, w, after in zip(["", *words], words, [*words[1:], ""])}
                places |= {(w[:STEM] + "*", beside) for w, beside in places if len(w) > STEM}
                yield pd.DataFrame(list(places), columns=["term", "beside"]).assign(n=n, toxic=toxic)

    numbered = stored(texts.distinct().select(F.monotonically_increasing_id().alias("n"), "toxic", "text"), "numbered-texts")
    used = stored(numbered.mapInPandas(terms, "term string, beside string, n long, toxic boolean"), "labelled-terms")
    counts = {bool(r["toxic"]): r["count"] for r in numbered.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return set()
    places = used.select("toxic", "term", "beside").distinct().groupBy("term")
    rates = places.agg(F.count_if("toxic").alias("hits"), F.count_if(~F.col("toxic")).alias("misses")).where(F.col("hits") >= min_support)
    # Lower bound of the toxic share of a term's places, which must be far above the share of toxic documents.
    n = F.col("hits") + F.col("misses") + 1
    share = F.col("hits") / n
    telling = rates.where(share - F.sqrt(share * (1 - share) / n) > 0.5 + 0.5 * counts[True] / sum(counts.values()))
    held = stored(used.where("toxic").select("n", "term").distinct().join(telling, "term"), "telling-terms")
    top = held.groupBy("n").agg(F.max("hits").alias("top"))
    votes = held.join(top, "n").groupBy("term").agg(F.count_if(F.col("hits") >= 0.5 * F.col("top")).alias("votes"), F.count("*").alias("held"))
    chosen = votes.where((F.col("votes") >= min_support) & (F.col("votes") >= 0.5 * F.col("held")))
    votes_of = {r["term"]: r["votes"] for r in chosen.orderBy(F.desc("votes"), "term").limit(MAX_TERMS).collect()}
    # A word start stands for a family of words, not for one word with chance company.
    single = {w[:STEM] + "*" for w, v in votes_of.items() if not w.endswith("*") and 2 * v >= votes_of.get(w[:STEM] + "*", 0)}
    return set(votes_of) - single


def fit_weights(marks: np.ndarray, toxic: np.ndarray, ridge: float = 0.3) -> list[float]:
    """Bias and weights of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(marks)), [features(m) for m in marks]]) if len(marks) else np.ones((0, len(MARKS) + 2))
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return w.tolist()


def train(docs: DataFrame, labels: DataFrame, sample: int = 8_000) -> Grammar:
    """Learn a grammar from documents with a label (``doc_id``, ``toxic`` 0 or 1)."""
    long_text_batches()
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    grammar = Grammar(insult_terms(texts), [])

    @F.pandas_udf("array<double>")
    def marks(column: pd.Series) -> pd.Series:
        return pd.Series([grammar.marks(t) for t in column])

    rows = texts.select(marks("text").alias("marks"), "toxic").collect()  # at most ``sample`` short rows
    grammar.weights = fit_weights(np.array([r["marks"] for r in rows]), np.array([float(r["toxic"]) for r in rows]))
    return grammar


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score of each text, 0 to 1."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.score(grammar.marks(t)) for t in texts], dtype="float64")

    return scores(text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``; columns as they were."""
    score = free_name(docs, "toxicity_score")
    return docs.withColumn(score, toxicity(F.col("text"), train(docs, labels))).where(F.col(score) < threshold).select(*docs.columns)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and decision for every document; a fifth of the ids is held out from learning."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), train(docs, labels.where(~held_out))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
