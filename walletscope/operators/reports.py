"""Annual-report selection and page narrowing.

One report file is chosen per client folder and target year, then its
extracted pages are narrowed to those showing a financial marker and a
topic keyword, plus neighbouring pages for context. Short results fall
back to the whole document. Everything is keyed by document and page, so
neighbour lookups are equi-joins rather than per-document collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# File-name patterns (matched case-insensitively): statements, annual or
# integrated reports, and exclusions (circulars, first-half results,
# interims, half-year results).
STATEMENT_PATTERN = r"(?i)\bafs\b|\bafr\b|annual financial statement"
REPORT_PATTERN = r"(?i)annual report|integrated report|\biar\b"
EXCLUDE_PATTERN = r"(?i)circular|1h[a-z]*\d|interim|half.?year"
YEAR_PATTERN = r"(20[1-2][0-9])"
COPY_PATTERN = r"\(\d+\)"

# A page must show one of these financial-statement markers (lower-cased text).
MARKER_PATTERN = r"r['’]?000|r million|rm\b|note \d|notes to the|for the year ended|consolidated statement"

# Topic groups and the phrases (lower case) that tag a page with them.
KEYWORD_GROUPS = {
    "revenue_cos_opex": [
        "cost of sales",
        "revenue from contracts with customers",
        "disaggregation of revenue",
        "revenue by category",
    ],
    "receivables_payables": [
        "trade and other receivables",
        "trade and other payables",
        "trade receivables",
        "trade payables",
    ],
    "inventory_working_capital": [
        "inventories",
        "net working capital",
        "movement in working capital",
    ],
    "trade_imports_exports": [
        "letters of credit",
        "letter of credit",
        "documentary credit",
        "trade finance facilit",
        "import duties",
        "export sales",
    ],
    "geographic_foreign_revenue": [
        "geographical segment",
        "revenue by geography",
        "revenue by region",
        "revenue by geographic",
        "segmental information",
        "segment information",
    ],
    "fx_exposure": [
        "foreign currency risk",
        "currency risk management",
        "sensitivity to foreign currency",
        "foreign exchange gain",
        "foreign exchange loss",
        "net foreign exchange",
        "foreign currency translation",
    ],
}


def normalize_filename(c):
    """Separators (runs of ``-`` or ``_``) to spaces, and a space at each letter/digit edge."""
    spaced = F.regexp_replace(c, "[-_]+", " ")
    return F.regexp_replace(spaced, "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])", " ")


def classify_filenames(files: DataFrame) -> DataFrame:
    """Flag statements, annual reports and exclusions; detect year and copy marker."""
    raw = F.col("file_name")
    norm = normalize_filename(raw)
    years = F.transform(F.regexp_extract_all(raw, F.lit(YEAR_PATTERN), 1), lambda y: y.cast("int"))
    return files.select(
        "doc_id", "folder", "target_year", "file_name",
        norm.rlike(STATEMENT_PATTERN).alias("is_statement"),
        norm.rlike(REPORT_PATTERN).alias("is_report"),
        (norm.rlike(EXCLUDE_PATTERN) | raw.rlike(EXCLUDE_PATTERN)).alias("is_excluded"),
        F.array_max(years).alias("year_detected"),
        raw.rlike(COPY_PATTERN).alias("is_copy"),
    )


def select_report(classified: DataFrame) -> DataFrame:
    """One file per (folder, target year): statements first, newest, non-copy, then by name.

    Excluded files are skipped unless every file of the folder-year is
    excluded (``exclusion_relaxed``). The choice is a min over an ordering
    struct per group, so no group is sorted or collected.
    """
    keys = ["folder", "target_year"]
    flags = classified.groupBy(*keys).agg(F.bool_or(~F.col("is_excluded")).alias("_any_usable"))
    c = classified.join(flags, keys)
    usable = (~F.col("is_excluded")) | (~F.col("_any_usable"))
    c = c.withColumn("_usable", usable)
    tiers = c.groupBy(*keys).agg(
        F.bool_or(F.col("_usable") & F.col("is_statement")).alias("_has_stmt"),
        F.bool_or(F.col("_usable") & F.col("is_report")).alias("_has_rep"),
    )
    c = c.join(tiers, keys)
    cand = F.col("_usable") & F.when(F.col("_has_stmt"), F.col("is_statement")).when(
        F.col("_has_rep"), F.col("is_report")
    ).otherwise(F.lit(True))
    order = F.struct(
        (~cand).alias("_not_cand"),
        F.col("year_detected").isNull().alias("_no_year"),
        (-F.coalesce(F.col("year_detected"), F.lit(0))).alias("_neg_year"),
        F.col("is_copy").alias("_copy"),
        F.col("file_name").alias("_name"),
        F.col("doc_id").alias("_doc"),
        F.col("_has_stmt").alias("_stmt"),
        F.col("year_detected").alias("_year"),
        (~F.col("_any_usable")).alias("_relaxed"),
    )
    best = c.groupBy(*keys).agg(F.min(order).alias("_b"))
    return best.select(
        *keys,
        F.col("_b._doc").alias("doc_id"),
        F.col("_b._name").alias("file_name"),
        F.when(F.col("_b._stmt"), F.lit("afs_match")).otherwise(F.lit("fallback_no_afs_label")).alias("method"),
        F.col("_b._year").alias("year_detected"),
        F.col("_b._relaxed").alias("exclusion_relaxed"),
    )


def _topics():
    """Topics of a page's text; none without a financial marker."""
    t = F.lower(F.col("text"))
    groups = [F.when(_contains_any(t, phrases), F.lit(name)) for name, phrases in KEYWORD_GROUPS.items()]
    return F.when(t.rlike(MARKER_PATTERN), F.array_compact(F.array(*groups))).otherwise(F.array().cast("array<string>"))


def tag_pages(pages: DataFrame) -> DataFrame:
    """Pages with a financial marker and at least one topic phrase, with their sorted topics."""
    hits = pages.select("doc_id", "page_no", _topics().alias("_tags")).filter(F.size("_tags") > 0)
    return hits.groupBy("doc_id", "page_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_tags")))).alias("tags")
    )


def _contains_any(t, phrases):
    cond = None
    for ph in phrases:
        c = t.contains(ph)
        cond = c if cond is None else (cond | c)
    return cond


def expand_context(pages: DataFrame, tagged: DataFrame, radius: int = 1) -> DataFrame:
    """Tagged pages plus existing neighbours within ``radius`` in the same document, once each."""
    present = pages.select("doc_id", "page_no").distinct()
    near = tagged.select(
        "doc_id", F.explode(F.sequence(F.col("page_no") - radius, F.col("page_no") + radius)).alias("page_no")
    ).distinct()
    kept = near.join(present, ["doc_id", "page_no"], "inner")
    return kept.join(tagged, ["doc_id", "page_no"], "left").select(
        "doc_id", "page_no", F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags")
    )


def full_document_fallback(pages: DataFrame, expanded: DataFrame, min_pages: int = 15) -> DataFrame:
    """Whole documents whose narrowed page count is below ``min_pages``; narrowed pages otherwise."""
    present = pages.select("doc_id", "page_no").distinct()
    counts = pages.select("doc_id").distinct().join(
        expanded.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")), "doc_id", "left"
    ).select("doc_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("narrowed"))
    short = counts.filter(F.col("narrowed") < min_pages)
    full = present.join(short, "doc_id").withColumn("full_dump", F.lit(True))
    kept = expanded.select("doc_id", "page_no").join(
        counts.filter(F.col("narrowed") >= min_pages), "doc_id"
    ).withColumn("full_dump", F.lit(False))
    return full.unionByName(kept).select("doc_id", "page_no", "narrowed", "full_dump")


def narrow_reports(pages: DataFrame, radius: int = 1, min_pages: int = 15) -> DataFrame:
    """The pages that matter of each document, with their distinct texts and topics, in one pass over the text.

    Same pages as ``full_document_fallback`` of ``expand_context``. A document's pages are
    dealt together once; a window over page numbers then marks those near a tagged one.
    """
    near = Window.partitionBy("doc_id").orderBy("page_no").rangeBetween(-radius, radius)
    per_page = pages.repartition("doc_id").groupBy("doc_id", "page_no").agg(
        F.array_sort(F.collect_set("text")).alias("texts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(_topics())))).alias("tags"),
    )
    marked = per_page.withColumn("_near", F.max(F.size("tags") > 0).over(near))
    counted = marked.withColumn("narrowed", F.count_if("_near").over(Window.partitionBy("doc_id")))
    return counted.withColumn("full_dump", F.col("narrowed") < min_pages).where("full_dump OR _near").drop("_near")


def excerpt_pages(narrowed: DataFrame) -> DataFrame:
    """Excerpt lines of each page of ``narrow_reports``: a header naming its topics, ``context`` or ``full dump``."""
    header = F.when(F.col("full_dump"), F.lit("full dump")).when(
        F.size("tags") > 0, F.array_join("tags", ", ")
    ).otherwise(F.lit("context"))
    return narrowed.select(
        "doc_id", "page_no",
        F.concat(F.lit("=== Page "), F.col("page_no").cast("string"), F.lit(" ["), header, F.lit("] ===\n"),
                 F.coalesce(F.get("texts", F.lit(0)), F.lit(""))).alias("excerpt"),
    )


def excerpt_lines(narrowed: DataFrame) -> DataFrame:
    """Pages of ``narrow_reports`` as numbered lines per document: a header naming the page's topics, then its text.

    Outer white space of a page is dropped, inner blank lines stay. Different
    texts stored for one page number follow each other in ascending order.
    """
    trimmed = F.transform("texts", lambda t: F.regexp_replace(t, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""))
    texts = F.array_sort(F.array_distinct(F.filter(trimmed, lambda t: t != "")))
    topics = F.when(F.size("tags") > 0, F.array_join("tags", ", ")).otherwise(F.lit("context"))
    reason = F.when(F.col("full_dump"), F.lit("full dump")).otherwise(F.concat(F.lit("matched: "), topics))
    header = F.format_string("--- PAGE %d (%s) ---", "page_no", reason)
    lines = F.concat(F.array(header), F.flatten(F.transform(texts, lambda t: F.split(t, "\n"))))
    before = Window.partitionBy("doc_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    paged = narrowed.select("doc_id", "page_no", lines.alias("lines"))
    placed = paged.withColumn("done", F.coalesce(F.sum(F.size("lines")).over(before), F.lit(0)))
    split = placed.select("doc_id", "page_no", "done", F.posexplode("lines").alias("at", "line"))
    return split.select("doc_id", (F.col("done") + F.col("at") + 1).cast("int").alias("line_no"), "page_no", "line")


def report_caveats(files: DataFrame, selected: DataFrame, aliases: DataFrame) -> DataFrame:
    """Known caveats per report file: how it was chosen, how old it is, and whether it names another client.

    A file names another client when a word of its name is an alias of one;
    folders of unknown clients are not judged.
    """
    checks = [
        ("exclusion_relaxed", F.col("exclusion_relaxed")),
        ("no_statements", F.col("method") == "fallback_no_afs_label"),
        ("older_year", F.col("year_detected") < F.col("target_year")),
    ]
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in checks]))
    keys = ["folder", "target_year", "caveat", "doc_id", "file_name"]
    chosen = selected.withColumn("caveat", F.explode(found)).select(*keys)
    own = aliases.select(F.col("alias").alias("_folder_alias"), F.col("canonical").alias("_own"))
    named = aliases.select(F.col("alias").alias("_word"), F.col("canonical").alias("_named"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("file_name"), F.lit(r"\p{L}+"), F.lit(0))))
    in_name = files.join(own, F.lower("folder") == F.col("_folder_alias")).select("folder", "target_year", "doc_id", "file_name", "_own", words.alias("_word"))
    others = in_name.join(named, "_word").where("_named <> _own").withColumn("caveat", F.lit("other_client"))
    return chosen.unionByName(others.select(*keys).distinct())


def selection_audit(selected: DataFrame, canonical: DataFrame, narrowed: DataFrame) -> DataFrame:
    """One audit row per chosen file: canonical client, text presence, narrowing and kept pages."""
    per_doc = narrowed.groupBy("doc_id").agg(
        F.lit(True).alias("has_text"),
        F.first("narrowed").alias("narrowed"), F.first("full_dump").alias("full_dump"),
        F.array_sort(F.collect_list("page_no")).alias("pages"),
    )
    j = selected.join(canonical.select("doc_id", "canonical"), "doc_id", "left").join(per_doc, "doc_id", "left")
    has = F.coalesce(F.col("has_text"), F.lit(False))
    return j.select(
        "folder", "target_year", "doc_id", "canonical", has.alias("has_text"),
        F.when(has, F.col("narrowed")).otherwise(F.lit(0)).cast("bigint").alias("narrowed"),
        F.when(has, F.col("full_dump")).alias("full_dump"),
        F.when(has, F.col("pages")).otherwise(F.array().cast("array<int>")).alias("pages"),
    )
