"""Changes between two deliveries, by hand. All rows are made up for the test."""

import datetime as dt

from walletscope.operators.deliveries import ledger_changes

MAY, JUNE = dt.date(2026, 5, 3), dt.date(2026, 6, 9)


def test_repeats_and_nulls_count(spark):
    schema = "date date, id string, zar double"
    before = [(MAY, "a", 5.0)] * 3 + [(MAY, None, 2.0), (JUNE, "b", -1.0), (JUNE, "c", None)]
    after = [(MAY, "a", 5.0)] * 5 + [(MAY, None, 2.0), (JUNE, "b", -1.0), (JUNE, "c", 4.0)]
    got = {r.month: tuple(r)[1:] for r in ledger_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "zar").collect()}
    assert got == {dt.date(2026, 5, 1): (4, 6, 2, 0, 10.0, 0.0), dt.date(2026, 6, 1): (2, 2, 1, 1, 4.0, 0.0)}


def test_equal_deliveries_have_no_changes(spark):
    same = spark.createDataFrame([(MAY, "a", 5.0)] * 2, "date date, id string, zar double")
    assert ledger_changes(same, same, "zar").count() == 0


def test_only_month_money_and_marks_are_shuffled(spark):
    schema = "date date, id string, note string, zar double"
    before, after = (spark.createDataFrame([(MAY, *texts, 5.0)], schema) for texts in ((None, "a"), ("a", None)))
    changes = ledger_changes(before, after, "zar")
    assert [tuple(r)[1:5] for r in changes.collect()] == [(1, 1, 1, 1)]
    shuffles = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("note#" in line or "id#" in line.replace("plan_id", "") for line in shuffles)
