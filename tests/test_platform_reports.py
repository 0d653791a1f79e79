"""Reports on platforms against plain Python over the same rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from campaignlens import entrypoints as E


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audience_overlap(spark, request, which):
    data_dir, users = request.getfixturevalue(which), {}
    for row in E.silver_rows(spark, data_dir).select("ad_platform", "user_id").dropna().collect():
        users.setdefault(row[0], set()).add(row[1])
    want = {
        (a, b): (len(users[a]), len(users[b]), len(users[a] & users[b]))
        for a, b in combinations(sorted(users), 2) if users[a] & users[b]
    }
    got = {tuple(r[:2]): tuple(r[2:5]) for r in E.platform_audience_overlap(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_advice_history(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows, tables, want, last = E.read_gold_history(spark, data_dir).collect(), {}, set(), {}
    for r in rows:
        tables.setdefault(r["run_stamp"], set()).add(r["table_name"])
    stored = {(r["run_stamp"], r["segment"]): r for r in rows if r["table_name"] == "platform_performance" and len(tables[r["run_stamp"]]) == 9}
    for (stamp, platform), r in sorted(stored.items()):
        before = last.get(platform)
        if before and before["budget_recommendation"] != r["budget_recommendation"]:
            want.add((platform, stamp, before["run_stamp"], before["budget_recommendation"], r["budget_recommendation"], before["avg_roi"], r["avg_roi"]))
        last[platform] = r
    assert {tuple(r) for r in E.platform_advice_history(spark, data_dir).collect()} == want


def test_budget_shift_and_insights_follow_the_platform_table(spark, small_dir):
    platforms = {r["ad_platform"]: r for r in E.gold_platform_performance(spark, small_dir).collect()}
    budget = sum(p["total_spend"] for p in platforms.values())
    factor = {"Increase Budget +30%": 1.3, "Increase Budget +15%": 1.15, "Maintain Budget": 1.0, "Reduce Budget -20%": 0.8}
    plan = E.budget_shift_plan(spark, small_dir).collect()
    assert len(plan) == len(platforms) and sum(r["current_share_pct"] for r in plan) == pytest.approx(100)
    for r in plan:
        p = platforms[r["ad_platform"]]
        assert r["spend_by_recommendation"] == pytest.approx(p["total_spend"] * factor[p["budget_recommendation"]])
        assert r["spend_by_allocation"] == pytest.approx(budget * p["suggested_budget_allocation_pct"] / 100)
    insights = E.gold_key_insights(spark, small_dir).collect()
    told = {r["name"]: r["avg_roi"] for r in insights if r["section"] == "platform"}
    assert told == {name: p["avg_roi"] for name, p in platforms.items()}
    sections = {r["section"] for r in insights}
    assert sections == {"summary", "platform", "device", "best_day", "best_age_group", "best_gender", "best_location"}
