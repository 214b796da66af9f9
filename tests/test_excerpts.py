"""The excerpt texts written by report selection: one per chosen document, pages in order."""

import re

from helpers import data_dir


def test_narrowing_in_one_pass_keeps_the_same_pages(spark):
    from walletscope.operators import reports as rp
    from walletscope.sources import read_table

    for name in ("odd", "sf0.01"):
        pages = read_table(spark, data_dir(name), "report_pages")
        expanded = rp.expand_context(pages, rp.tag_pages(pages))
        for least in (3, 15):
            want = {tuple(r) for r in rp.full_document_fallback(pages, expanded, least).collect()}
            got = rp.narrow_reports(pages, min_pages=least).select("doc_id", "page_no", "narrowed", "full_dump").collect()
            assert {tuple(r) for r in got} == want and len(got) == len(want)
