"""Sketch-based answers against exact brute force: reach within 5%, quantiles within 1% of
their rank."""

from __future__ import annotations

import math

from campaignlens import entrypoints as E
from campaignlens.operators import insights as I


def test_approx_reach_within_five_percent(spark, odd_dir):
    silver = E.silver_rows(spark, odd_dir)
    exact = {r["ad_platform"]: (r["rows"], r["users"]) for r in I.user_reach_by_platform(silver).collect()}
    for r in I.approx_user_reach_by_platform(silver).collect():
        rows, users = exact[r["ad_platform"]]
        assert r["rows"] == rows
        assert abs(r["approx_users"] - users) <= 0.05 * users


def test_approx_quantiles_hold_a_value_near_the_rank(spark, odd_dir):
    silver = E.silver_rows(spark, odd_dir)
    values = {}
    for r in silver.select("ad_platform", "roi_percentage", "cost_per_conversion").collect():
        if r["ad_platform"] is None:
            continue
        roi, cpa = values.setdefault(r["ad_platform"], ([], []))
        if r["roi_percentage"] is not None:
            roi.append(r["roi_percentage"])
        if r["cost_per_conversion"] is not None:
            cpa.append(r["cost_per_conversion"])
    for r in I.approx_kpi_quantiles_by_platform(silver).collect():
        roi, cpa = (sorted(v) for v in values[r["ad_platform"]])
        assert r["values"] == len(roi)
        for got, column, q in ((r["roi_p50"], roi, 0.5), (r["roi_p90"], roi, 0.9), (r["cpa_p50"], cpa, 0.5),
                               (r["cpa_p90"], cpa, 0.9)):
            n = len(column)
            ranks = [i + 1 for i, v in enumerate(column) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= math.ceil(0.01 * n)
