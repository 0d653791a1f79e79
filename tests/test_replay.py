"""Replayed platform tables equal the gold layer over the drops landed by then."""

from __future__ import annotations

from datetime import datetime, timedelta

from campaignlens.operators import gold as G
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.replay import replay_platform_advice
from campaignlens.operators.silver import to_silver
from tests.edge_rows import edge_frame, rate_card


def test_each_landing_equals_a_refresh(spark):
    start = datetime(2026, 3, 1)
    # Made-up drops that share their pairs: (name, hours until it lands, changes of values).
    drops = [("d5", 0, {}), ("d3", 1, {"TikTok": "X"}), ("d4", 1, {"Facebook": "Y"}), ("d1", 5, {"Instagram": "facebook"}), ("d9", 7, {}), ("never", None, {})]
    raw = None
    for name, _, changed in drops:
        rows = edge_frame(spark, name)
        rows = rows.replace(changed, subset=["ad_platform"]) if changed else rows
        rows = rows.where("line_no % 3 > 0") if name in ("d3", "d1") else rows
        raw = rows if raw is None else raw.union(rows)
    landings = spark.createDataFrame([(n, start + timedelta(hours=h)) for n, h, _ in drops if h is not None] + [("other", start)], "export_file string, as_of timestamp")
    bronze = to_bronze(raw, rate_card(spark))
    columns = ["ad_platform", "total_campaigns", "total_profit", "avg_roi", "budget_recommendation", "suggested_budget_allocation_pct"]
    got = {}
    for r in replay_platform_advice(bronze, landings).collect():
        got.setdefault((r["as_of"], r["drops"]), set()).add(tuple(r[c] for c in columns))
    want = {}
    for hours in (0, 1, 5, 7):
        landed = [n for n, h, _ in drops if h is not None and h <= hours]
        table = G.platform_performance(to_silver(bronze.where(bronze["export_file"].isin(landed))))
        want[start + timedelta(hours=hours), len(landed)] = set(map(tuple, table.select(*columns).collect()))
    assert got == want
