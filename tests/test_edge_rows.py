"""Worked answers for rows on every rounding, validation, bin and threshold edge."""

from __future__ import annotations

from campaignlens.operators import gold as G
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.silver import to_silver
from tests.edge_rows import EXPECTED_PLATFORMS, EXPECTED_SILVER, EXPECTED_SUMMARY, edge_frame, rate_card

_SILVER_COLUMNS = [
    "amount_spent", "ctr", "conversion_rate", "cost_per_click", "cost_per_conversion", "roas", "roi_percentage",
    "profit", "quality_score", "roi_category", "performance_category", "age_group", "spending_tier",
]


def _silver(spark):
    return to_silver(to_bronze(edge_frame(spark), rate_card(spark)))


def test_silver_rows_match_worked_answers(spark):
    rows = {r["line_no"]: r for r in _silver(spark).collect()}
    assert sorted(rows) == sorted(EXPECTED_SILVER)
    for line, expected in EXPECTED_SILVER.items():
        got = tuple(rows[line][c] for c in _SILVER_COLUMNS)
        assert got == expected, (line, got, expected)


def test_title_case_merges_platform_spellings(spark):
    platforms = {r["ad_platform"] for r in _silver(spark).collect()}
    assert platforms == {"Facebook", "Instagram", "Linkedin", "Tiktok", "Twitter", "Snapchat"}


def test_platform_table(spark):
    got = {
        r["ad_platform"]: (
            r["total_campaigns"], r["total_spend"], r["avg_roi"], r["budget_recommendation"],
            r["suggested_budget_allocation_pct"],
        )
        for r in G.platform_performance(_silver(spark)).collect()
    }
    assert got == EXPECTED_PLATFORMS


def test_executive_summary_uses_mean_of_row_roi(spark):
    silver = _silver(spark)
    rows = G.executive_summary(silver).orderBy("position").collect()
    assert [r["value"] for r in rows] == EXPECTED_SUMMARY
    assert [r["position"] for r in rows] == list(range(1, 12))


def test_empty_input_gives_zero_totals(spark):
    silver = _silver(spark).limit(0)
    rows = G.executive_summary(silver).orderBy("position").collect()
    values = [r["value"] for r in rows]
    assert values[0] == "0" and values[1] == "$0.00" and values[7] == "0"
    assert values[9] is None and values[10] is None
    assert G.best_platform(G.platform_performance(silver)).count() == 0
