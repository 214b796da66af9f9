"""Personal data in texts: validated patterns, plus candidates chosen by boosted trees.

Two layers find e-mail addresses, IP addresses, card numbers and phone numbers.
Strict patterns with a check of their own (number ranges, digit counts, check
digits) give the *base* spans, which always count. Loose generators then propose
more, often overlapping spans: spelled-out addresses, numbers with other separators, phone
numbers without country code. Gradient boosted trees judge these by their format
and the words around them, and per kind a calibrated threshold selects spans.

The trees learn from the texts themselves. Proposals that agree with a base span are
positive examples, proposals that fail the checks of their kind negative ones;
features leave out what the checks decide, so the trees can judge proposals that
no check covers. Learning counts all proposals of all texts by their features; those of half of the documents
fit the trees, those of the other half set for each kind the lowest threshold at which
``precision`` of the selected proposals is positive.

Everything runs as column expressions, the trees included. Places count characters
from 0, ends are exclusive. Defined cases: null and empty texts hold nothing;
rows are judged one by one, repeated or not; without examples of both classes
only base spans are found.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored, table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
# Possessive quantifiers, and a start only where a run of characters starts, keep long runs linear.
BASE = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]{{1,64}}+(?:@| ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{{1,63}}+(?:(?: ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]{{2,63}}+|\.[A-Za-z0-9-]{{2,63}}+(?= dot |\.)){{1,5}}+",
    "ip": r"[0-9]{1,3}+(?:[.,] ?[0-9]{1,3}+){3}",
    "card": r"[0-9](?:[ ./-]{0,2}[0-9]){11,21}+",
    "phone": r"(?:\+|00)?\(?[0-9]{1,4}\)?(?:[ ./()-]{1,3}[0-9]{2,5}){2,4}",
}
#: A text without any of these characters has no match and is passed over.
NEEDS = {"email": r"@|\bat\b", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
#: Words before a span that hint at its kind.
CUES = {
    "email": r"(?i)mail|contact|write|reply|address", "ip": r"(?i)\bip\b|host|server|address|login",
    "card": r"(?i)card|visa|master|credit|account|pay", "phone": r"(?i)phone|tel|call|mobile|fax|dial|contact",
}
CONTEXT = 24
SPAN = "struct<start:int,end:int,match:string,before:string>"


def matches(text: Column, pattern: str, needs: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``SPAN``."""
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("match"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.when(pair["hit"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(needs), found).otherwise(none)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(i: Column) -> Column:
        twice = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def passes_check(kind: str, match: Column) -> Column:
    """The check that a pattern match of this kind must pass."""
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_base_spans(text: Column, use) -> Column:
    """``use(base)``, where ``base`` has an array of base spans per kind that is computed once per text."""
    def of(kind: str) -> Column:
        return F.filter(matches(text, BASE[kind], NEEDS[kind]), lambda s: passes_check(kind, s["match"])).alias(kind)

    return F.transform(F.array(F.struct(*map(of, KINDS))), use)[0]


def _features(kind: str, span: Column) -> Column:
    match, digits = span["match"], F.length(_digits(span["match"]))
    signs = [match.startswith("+"), match.contains("("), match.contains("."), match.contains("-"), match.contains(" "), match.contains("@"), span["before"].rlike(CUES[kind]), span["before"].rlike(r"[\w=\"-]$")]
    numbers = [F.lit(KINDS.index(kind)), F.length(match), digits, F.length(match) - digits, F.length(F.regexp_extract(match, "^[0-9]*", 0)), *signs]
    return F.array(*[x.cast("double") for x in numbers])


def proposals(text: Column, kind: str, base: Column) -> Column:
    """Loose matches with ``start``, ``end``, ``features`` and ``seen``.

    ``seen`` is 1 if a proposal agrees with a base span of its kind, 0 if it lies
    on one of another kind or fails the check of its own, and null if nothing is known.
    """
    def judged(span: Column) -> Column:
        def meets(other: str) -> Column:
            return F.exists(base[other], lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

        foreign = reduce(or_, [meets(k) for k in KINDS if k != kind])
        strict = span["match"].rlike(f"^(?:{BASE[kind]})$")
        seen = F.when(meets(kind), 1.0).when(foreign | (strict & ~passes_check(kind, span["match"])), 0.0)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), _features(kind, span).alias("features"), seen.alias("seen"))

    return F.transform(matches(text, LOOSE[kind], NEEDS[kind]), judged)


def _tree(node, features: Column) -> Column:
    """A regression tree as a column expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees and thresholds that choose among proposals."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def probability(self, features: Column) -> Column:
        margin = sum((_tree(t, features) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, kind: str, features: Column) -> Column:
        return self.probability(features) >= self.thresholds[kind] if kind in self.thresholds else F.lit(False)


def train(docs: DataFrame, precision: float = 0.98, bins: int = 100) -> SpanModel:
    """Fit trees and thresholds on all proposals of ``docs``."""
    text = F.col("text")

    def examples(base: Column) -> Column:
        def of(kind: str) -> Column:
            known = F.filter(proposals(text, kind, base), lambda p: p["seen"].isNotNull())
            return F.transform(known, lambda p: F.struct(F.lit(kind).alias("kind"), p["features"].alias("features"), p["seen"].alias("seen")))

        return F.concat(*map(of, KINDS))

    known = docs.select((F.xxhash64("doc_id") % 2 == 0).alias("fits"), F.explode(with_base_spans(text, examples)).alias("p")).select("fits", "p.*")
    # Spans of one format have equal features, so a row per format and its count stand for all of them.
    formats = known.groupBy("fits", "kind", "features", "seen").agg(F.count("*").cast("double").alias("n"))
    rows = stored(formats.orderBy("fits", "kind", "features", "seen"), "span-examples")
    fit, rest = rows.where("fits"), rows.where("NOT fits")
    if fit.select("seen").distinct().count() < 2:
        return SpanModel([], [], {})
    model = GBTClassifier(labelCol="seen", featuresCol="vector", weightCol="n", maxIter=8, maxDepth=3, seed=1).fit(fit.select("seen", "n", array_to_vector("features").alias("vector")))
    fitted = SpanModel([t._java_obj.rootNode() for t in model.trees], list(model.treeWeights), {})
    counts = rest.groupBy("kind", F.floor(fitted.probability(F.col("features")) * bins).alias("bin")).agg(F.sum(F.col("seen") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    for kind in KINDS:
        right = n = 0
        for row in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["bin"]):
            right, n = right + row["right"], n + row["n"]
            if right >= precision * n:
                fitted.thresholds[kind] = max(0.5, row["bin"] / bins)
    return fitted


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id`` and, per kind, arrays ``<kind>`` (base) and ``<kind>_added`` of spans (``start``, ``end``)."""
    text = F.col("text")

    def place(span: Column) -> Column:
        return F.struct(span["start"].alias("start"), span["end"].alias("end"))

    def spans(base: Column) -> Column:
        def added(kind: str) -> Column:
            chosen = F.filter(proposals(text, kind, base), lambda p: p["seen"].isNull() & model.selects(kind, p["features"]))
            return F.transform(chosen, place).alias(f"{kind}_added")

        return F.struct(*[F.transform(base[k], place).alias(k) for k in KINDS], *map(added, KINDS))

    return docs.select("doc_id", with_base_spans(text, spans).alias("found")).select("doc_id", "found.*")


def listed(*suffixes: str) -> Column:
    """Spans of the columns ``<kind><suffix>`` as ``kind:start:end``, by kind and place."""
    def of(kind: str) -> Column:
        spans = F.array_sort(F.concat(*[F.col(kind + s) for s in suffixes]))
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.concat_ws(",", F.concat(*map(of, KINDS)))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(docs, train(docs))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(""), 256).alias("base_sha256"), listed("", "_added").alias("spans"))
