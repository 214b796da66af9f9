"""Fact-checking written notes against the model.

Notes are markdown documents. Briefings hold one ``## n. Client`` section
per client with a ``Reliability: <tier>`` line and figures such as
``R3.5bn`` or ``11.0%``; answer documents hold ``### Q:`` sections. Every
percentage and rand amount becomes a typed claim, checked against facts
with a relative-or-absolute tolerance.

Checking a claim against *every* fact of its kind is a band join. It is
planned as an equi-join on value buckets: each bucket keeps its smallest and
largest fact, claims join on the few buckets within their reach, and the exact
tolerance test runs on these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PILLARS
from ..functions import close
from ..functions.numeric import ABS_TOLERANCE, REL_TOLERANCE, ZERO_TOLERANCE

# Claim patterns: a percentage is an optionally negative number followed by
# '%'; a money figure is 'R', a number with at most one '.' or ',' part and a
# unit, in any case. The unit scales the number to rand millions.
PERCENT_PATTERN = r"(-?\d+(?:\.\d+)?)\s*%"
MONEY_PATTERN = r"(?i)R\s?(-?\d+(?:[.,]\d+)?)\s*(trillion|bn|billion|million|m)\b"
UNIT_MILLIONS = {"trillion": 1_000_000.0, "bn": 1000.0, "billion": 1000.0, "million": 1.0, "m": 1.0}

RELIABILITY_PATTERN = r"Reliability:\s*([A-Za-z]+)"
EM_DASH = "—"


def _sections(docs: DataFrame, marker: str) -> DataFrame:
    """Split ``text`` at lines starting with ``marker``; drop the preamble.

    Returns ``(doc_id, written_at, doc_pos, heading, body)``: the heading is
    the rest of the marker line, trimmed; the body runs to the next marker.
    """
    parts = docs.select(
        "doc_id", "written_at",
        F.posexplode(F.split(F.col("text"), "(?m)^" + marker)).alias("doc_pos", "_part"),
    ).filter(F.col("doc_pos") > 0)
    return parts.select(
        "doc_id", "written_at", "doc_pos",
        F.expr("trim(CASE WHEN instr(_part, char(10)) > 0 THEN substring(_part, 1, instr(_part, char(10)) - 1) "
               "ELSE _part END)").alias("heading"),
        F.expr("CASE WHEN instr(_part, char(10)) > 0 THEN substring(_part, instr(_part, char(10)) + 1) "
               "ELSE '' END").alias("body"),
    )


def split_sections(notes: DataFrame) -> DataFrame:
    """Per-client sections of briefing documents; the last section per (document, client) wins.

    Client = heading without a leading ``n.`` rank, cut at the first em dash.
    Carries ``written_at`` and ``doc_pos`` for picking the latest note.
    """
    secs = _sections(notes.filter(F.col("kind") == "briefing"), "## ")
    client = F.trim(F.substring_index(F.regexp_replace(F.col("heading"), r"^\d+\.\s*", ""), EM_DASH, 1))
    secs = secs.withColumn("client", client)
    last = secs.groupBy("doc_id", "client").agg(
        F.max_by(F.struct("heading", "body", "written_at", "doc_pos"), F.col("doc_pos")).alias("_s")
    )
    return last.select("doc_id", "client", "_s.heading", "_s.body", "_s.written_at", "_s.doc_pos")


def answer_sections(notes: DataFrame) -> DataFrame:
    """Question sections of answer documents; the last duplicate question in a document wins.

    The claim text of a section includes its question line.
    """
    secs = _sections(notes.filter(F.col("kind") == "answers"), "### Q: ")
    last = secs.groupBy("doc_id", F.col("heading").alias("question")).agg(
        F.max_by(F.struct("heading", "body", "doc_pos"), F.col("doc_pos")).alias("_s")
    )
    return last.select(
        "doc_id", "question",
        F.concat(F.col("_s.heading"), F.lit("\n"), F.col("_s.body")).alias("text"),
    )


def extract_claims(sections: DataFrame, key_cols=("doc_id", "client"), text_col: str = "body") -> DataFrame:
    """One row per percentage or rand amount in each section, repeats kept.

    ``pos`` numbers a section's claims from 0: percentages first, then money,
    each in text order. Money values are in rand millions.
    """
    t = F.col(text_col)
    pct = F.regexp_extract_all(t, F.lit(PERCENT_PATTERN), 1)
    num = F.regexp_extract_all(t, F.lit(MONEY_PATTERN), 1)
    unit = F.regexp_extract_all(t, F.lit(MONEY_PATTERN), 2)
    unit_scale = F.create_map(*[x for k, v in UNIT_MILLIONS.items() for x in (F.lit(k), F.lit(v))])
    pct_claims = F.transform(pct, lambda v: F.struct(F.lit("percent").alias("kind"), v.cast("double").alias("value")))
    money_claims = F.zip_with(
        num, unit,
        lambda n, u: F.struct(
            F.lit("money").alias("kind"),
            (F.regexp_replace(n, ",", "").cast("double") * F.element_at(unit_scale, F.lower(u))).alias("value"),
        ),
    )
    claims = sections.select(*key_cols, F.posexplode(F.concat(pct_claims, money_claims)).alias("pos", "_c"))
    return claims.select(*key_cols, F.col("pos").cast("int").alias("pos"), "_c.kind", "_c.value")


def fact_pool(model: DataFrame, proxies: DataFrame) -> DataFrame:
    """Non-NULL facts per client that notes may cite: shares, foreign % and money columns."""
    pct_cols = [f"share_pct_p{p.number}" for p in PILLARS] + ["blended_share_pct"]
    money_cols = (
        [f"{m}_p{p.number}" for p in PILLARS for m in ("internal", "wallet", "gap")]
        + ["total_internal", "total_wallet", "total_gap"]
    )
    j = model.join(proxies.select("entity_name", "foreign_pct"), "entity_name", "left")
    cells = [F.struct(F.lit("percent").alias("kind"), F.lit(c).alias("fact_name"), F.col(c).cast("double").alias("value"))
             for c in pct_cols + ["foreign_pct"]]
    cells += [F.struct(F.lit("money").alias("kind"), F.lit(c).alias("fact_name"), F.col(c).cast("double").alias("value"))
              for c in money_cols]
    long = j.select("entity_name", F.explode(F.array(*cells)).alias("_f")).select("entity_name", "_f.*")
    return long.filter(F.col("value").isNotNull()).distinct()


# Buckets of the tolerance join: asinh is monotone, close to linear near zero
# and logarithmic for large values, so buckets widen with the tolerance. They are
# narrower than it: a claim matches every fact of its own bucket.
BUCKET_SCALE = 0.03
BUCKET_WIDTH = 0.005


def _bucket(x):
    return F.floor(F.asinh(x * F.lit(BUCKET_SCALE)) / F.lit(BUCKET_WIDTH)).cast("long")


def _bucket_ends(facts: DataFrame, on) -> DataFrame:
    """The smallest and the largest fact per bucket; zero facts, which have a tolerance of their own, apart.

    The fact that fits a claim best is the next one below or above it, and that
    one is the largest or smallest of its bucket, or in the claim's own bucket.
    """
    usable = facts.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return usable.groupBy(*on, _bucket(F.col("value")).alias("_bucket"), F.col("value") == 0).agg(
        F.min("value").alias("_low"), F.max("value").alias("_high")
    )


def matches_any(claims: DataFrame, facts: DataFrame, claim_key, on=("kind",)) -> DataFrame:
    """``claim_key`` rows of claims close to at least one fact sharing the ``on`` columns.

    A claim meets at most three facts in each of the few buckets within its reach, however many there are.
    """
    v = F.col("value")
    # The tolerance is relative to the fact, which may be the larger of the two; a little room for rounding.
    reach = F.greatest(F.abs(v) * F.lit(REL_TOLERANCE / (1 - REL_TOLERANCE)), F.lit(ABS_TOLERANCE)) * F.lit(1.000001)
    # A number too large for a double is close to no fact.
    asked = claims.where(v.isNotNull() & (F.abs(v) + reach < float("inf"))).withColumn("_bucket", F.explode(F.sequence(_bucket(v - reach), _bucket(v + reach))))
    ends = _bucket_ends(facts, on).select(*on, "_bucket", "_low", "_high")
    return asked.join(ends, [*on, "_bucket"]).filter(close(v, F.col("_low")) | close(v, F.col("_high"))).select(*claim_key).distinct()


def verify_entity_claims(claims: DataFrame, model: DataFrame, facts: DataFrame) -> DataFrame:
    """Check each claim against its own client's facts; percentages fall back to any blended share.

    Claims whose client has no model row are skipped. Scope is ``client``,
    ``portfolio`` or ``none``; verified when not ``none``.
    """
    key = ["doc_id", "client", "pos"]
    known = model.select(F.col("entity_name").alias("client")).distinct()
    kept = claims.join(known, "client", "left_semi")
    own = facts.select(F.col("entity_name").alias("client"), "kind", "value")
    by_client = matches_any(kept, own, key, on=("client", "kind")).withColumn("_own", F.lit(True))
    blended = model.select(F.lit("percent").alias("kind"), F.col("blended_share_pct").alias("value")).filter(
        F.col("value").isNotNull()
    )
    by_pool = matches_any(kept.filter(F.col("kind") == "percent"), blended, key).withColumn("_pool", F.lit(True))
    j = kept.join(by_client, key, "left").join(by_pool, key, "left")
    scope = F.when(F.col("_own").isNotNull(), F.lit("client")).when(F.col("_pool").isNotNull(), F.lit("portfolio")).otherwise(F.lit("none"))
    return j.select("doc_id", "client", "pos", "kind", "value", scope.alias("scope"), (scope != "none").alias("verified"))


def verify_tier_claims(sections: DataFrame, model: DataFrame) -> DataFrame:
    """The first stated ``Reliability:`` word of each section against the client's tier."""
    tiers = model.groupBy(F.col("entity_name").alias("client")).agg(F.min("tier").alias("actual"))
    stated = F.regexp_extract(F.concat_ws("\n", F.col("heading"), F.col("body")), RELIABILITY_PATTERN, 1)
    s = sections.select("doc_id", "client", stated.alias("stated")).filter(F.col("stated") != "")
    j = s.join(tiers, "client", "inner")
    return j.select("doc_id", "client", "stated", "actual", (F.lower("stated") == F.lower("actual")).alias("verified"))


def verification_summary(numeric: DataFrame, tier: DataFrame) -> DataFrame:
    """Per section with any claim: numeric totals, tier check, PASS or REVIEW, failed values in order."""
    key = ["doc_id", "client"]
    n = numeric.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("numeric_total"),
        F.count_if("verified").cast("bigint").alias("numeric_verified"),
        F.array_sort(F.collect_list(F.when(~F.col("verified"), F.struct("pos", "value")))).alias("_failed"),
    )
    t = tier.groupBy(*key).agg(F.first("verified").alias("tier_ok"))
    j = n.join(t, key, "full_outer")
    total = F.coalesce(F.col("numeric_total"), F.lit(0).cast("bigint"))
    ok = F.coalesce(F.col("numeric_verified"), F.lit(0).cast("bigint"))
    return j.select(
        *key,
        total.alias("numeric_total"),
        ok.alias("numeric_verified"),
        "tier_ok",
        F.when((ok == total) & F.coalesce(F.col("tier_ok"), F.lit(True)), F.lit("PASS")).otherwise(F.lit("REVIEW")).alias("status"),
        F.coalesce(F.transform(F.col("_failed"), lambda s: s["value"]), F.array().cast("array<double>")).alias("failed_values"),
    )


def verify_pool_claims(answers: DataFrame, facts: DataFrame) -> DataFrame:
    """Claims of answer sections, each verified when close to any fact of its kind."""
    claims = extract_claims(answers, key_cols=("doc_id", "question"), text_col="text")
    key = ["doc_id", "question", "pos"]
    hit = matches_any(claims, facts.select("kind", "value"), key).withColumn("_hit", F.lit(True))
    j = claims.join(hit, key, "left")
    return j.select("doc_id", "question", "pos", "kind", "value", F.col("_hit").isNotNull().alias("verified"))


def pool_summary(audit: DataFrame) -> DataFrame:
    """Per answered question: claims, verified claims and PASS or REVIEW."""
    g = audit.groupBy("doc_id", "question").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"), F.count_if("verified").cast("bigint").alias("verified_claims")
    )
    return g.withColumn("status", F.when(F.col("claims") == F.col("verified_claims"), F.lit("PASS")).otherwise(F.lit("REVIEW")))


def note_verdicts(notes: DataFrame, model: DataFrame, facts: DataFrame) -> DataFrame:
    """Claims, verified claims and verdict of each note with anything to check.

    Briefings are checked section by section against their clients, answers against all facts.
    """
    notes = notes.withColumn("written_at", F.lit(None).cast("timestamp"))  # no verdict depends on it
    sections = split_sections(notes)
    briefings = verification_summary(verify_entity_claims(extract_claims(sections), model, facts), verify_tier_claims(sections, model))
    answers = pool_summary(verify_pool_claims(answer_sections(notes), facts))
    rows = briefings.select("doc_id", F.col("numeric_total").alias("claims"), F.col("numeric_verified").alias("verified_claims"), "status")
    return rows.unionByName(answers.select("doc_id", "claims", "verified_claims", "status")).groupBy("doc_id").agg(
        F.sum("claims").alias("claims"), F.sum("verified_claims").alias("verified_claims"),
        F.max("status").alias("status"),  # REVIEW comes after PASS
    )
