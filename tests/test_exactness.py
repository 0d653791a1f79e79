"""Means stay exact for sums of any size; small reports on tables made for the test."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from campaignlens.functions.rounding import fine_mean2, round_ratio_half_even
from campaignlens.operators.insights import device_alias_groups, gold_row_changes, gold_snapshot_diff, segment_grouping_sets
from campaignlens.sources.tables import GOLD_HISTORY_SCHEMA
from campaignlens.config import GOLD_TABLES


def test_integer_means_of_a_trillion_rows(spark):
    n = 10**12
    cases = [(n * 7_199 + r, n) for r in (0, 1, n // 2 - 1, n // 2, n // 2 + 1, n - 1)] + [(-(n * 3 + n // 2), n), (999_999 * n + n - 1, n)]
    df = spark.createDataFrame(cases, "s long, n long").select("s", "n", round_ratio_half_even(F.col("s"), F.col("n")).alias("q"))
    for s, n, q in df.collect():
        assert q == int((Decimal(s) / n).quantize(Decimal(1), ROUND_HALF_EVEN))


@pytest.mark.parametrize("total", ["0.1234567890123456", "-2.675", "2.675", "0.125", "0.135", "123456789012.345", "500000000000.005"])
@pytest.mark.parametrize("n", [1, 3, 10**12])
def test_decimal_means_keep_every_digit(spark, total, n):
    df = spark.createDataFrame([(Decimal(total), n)], "t decimal(38,18), n long")
    expected = float((Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) + 0.0
    assert df.select(fine_mean2(F.col("t"), F.col("n"))).first()[0] == expected


def test_overall_row_of_an_empty_table(spark):
    silver = spark.createDataFrame(
        [], "user_id string, ad_platform string, device_type string, age_group string, amount_spent double, conversion_value double, roi_percentage double"
    )
    assert [tuple(r) for r in segment_grouping_sets(silver).collect()] == [("all", None, 0, 0.0, 0.0, None)]


def test_device_spellings(spark):
    # Made-up spellings: one group of three, one spelling on its own.
    rows = [("Mobile",), ("mobile",), ("Mobile ",), ("mobile",), ("Tablet",), (None,)]
    found = device_alias_groups(spark.createDataFrame(rows, "device_type string")).collect()
    assert {tuple(r) for r in found} == {("mobile", "Mobile", 1), ("mobile", "mobile", 2), ("mobile", "Mobile ", 1)}


def test_changes_between_the_newest_complete_runs(spark):
    # Made-up history: the newest run lacks eight tables and is passed over.
    def row(run, table, segment, spend=None):
        return (run, table, segment, *[None] * 4, spend, *[None] * 13)[: len(GOLD_HISTORY_SCHEMA)]

    rows = [row(run, table, "a", 1.0) for run in ("1", "2") for table in GOLD_TABLES] + [row("3", GOLD_TABLES[0], "a")]
    rows += [row("1", GOLD_TABLES[0], "gone"), row("2", GOLD_TABLES[0], "new"), row("1", GOLD_TABLES[0], "b"), row("2", GOLD_TABLES[0], "b", 2.0)]
    history = spark.createDataFrame(rows, GOLD_HISTORY_SCHEMA)
    found = {r["table_name"]: tuple(r)[1:] for r in gold_snapshot_diff(history).collect()}
    assert len(found) == 9 and found[GOLD_TABLES[0]] == ("1", "2", 1, 1, 1, 1) and found[GOLD_TABLES[1]] == ("1", "2", 0, 0, 0, 1)
    assert gold_snapshot_diff(history.where("run_stamp <> '1'")).count() == 0
    changed = gold_row_changes(history).where("change = 'changed'").first()
    assert (changed["segment"], changed["old"]["spend"], changed["new"]["spend"]) == ("b", None, 2.0)
