"""Storage-listing analyses against brute force on made-up listings."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from campaignlens.sources import listing as L
from campaignlens.sources.tables import OBJECT_LISTING_SCHEMA

T0 = datetime(2026, 1, 1)


def _frame(spark, rows):
    return spark.createDataFrame(rows, OBJECT_LISTING_SCHEMA)


def test_late_drops_match_brute_force(spark):
    # Made-up drops: export stamps and landing times, some landing weeks late.
    rng = random.Random(11)
    rows, drops = [], []
    for folder, prefix in (("raw", "ad_export"), ("landing", "partner_export")):
        for _ in range(60):
            stamp = T0 + timedelta(seconds=rng.randrange(0, 200 * 86400))
            landed = stamp + timedelta(hours=rng.choice([0.1, 2, 30, 100, 700, rng.random() * 2000]))
            key = f"{folder}/{prefix}_{stamp:%Y%m%d_%H%M%S}.csv"
            if any(k == key for k, *_ in rows):
                continue
            rows.append((key, 100, landed))
            drops.append((folder, key, stamp, landed))
    rows += [("raw/README.txt", 10, T0), ("raw/", 0, T0), ("raw/ad_export_20260101_000000.csv.tmp", 5, T0)]
    got = {r["object_key"]: (r["delay_hours"], r["overtaken_by"]) for r in L.late_drops_report(_frame(spark, rows)).collect()}
    want = {}
    for folder, key, stamp, landed in drops:
        delay = (landed - stamp).total_seconds() / 3600
        if delay > 24:
            over = sum(1 for f, _, s, m in drops if f == folder and s > stamp and m < landed)
            want[key] = (delay, over)
    assert set(got) == set(want)
    for key, (delay, over) in want.items():
        assert abs(got[key][0] - delay) < 1e-6 and got[key][1] == over, key


def test_pick_latest_snapshot_prefers_newest_csv(spark):
    rows = [
        ("silver/z.csv", 10, T0),
        ("silver/a.csv", 10, T0 + timedelta(days=1)),
        ("silver/t.txt", 10, T0 + timedelta(days=2)),
        ("silver/empty.csv", 0, T0 + timedelta(days=3)),
        ("bronze/x.csv", 10, T0),
        ("bronze/y.csv", 10, T0),
    ]
    got = {r["prefix"]: (r["candidates"], r["object_key"]) for r in L.pick_latest_snapshot(_frame(spark, rows)).collect()}
    assert got["silver/"] == (2, "silver/a.csv")
    assert got["bronze/"] == (2, "bronze/y.csv")
    assert got["raw/"] == (0, None)
    assert len(got) == 13


def test_resume_points(spark):
    def at(h):
        return T0 + timedelta(hours=h)

    rows = [
        ("bronze/raw_campaigns_20260101_000000.csv", 10, at(0)),
        ("silver/clean_campaigns_20260101_000000.csv", 10, at(1)),
        ("gold/_SUCCESS_20260101_000000", 0, at(3)),
        ("bronze/raw_campaigns_20260102_000000.csv", 10, at(24)),
        ("silver/clean_campaigns_20260102_000000.csv", 0, at(25)),
        ("bronze/raw_campaigns_20260103_000000.csv", 0, at(48)),
    ]
    tables = ["platform_performance", "age_group_performance", "gender_performance", "location_performance",
              "device_performance", "day_of_week_performance", "category_performance", "ad_type_performance",
              "executive_summary"]
    rows += [(f"gold/{t}/{t}_20260101_000{i}00.csv", 5, at(2)) for i, t in enumerate(tables)]
    got = {r["run_stamp"]: (r["bronze_ok"], r["silver_ok"], r["gold_tables"], r["success_marker"], r["resume_from"])
           for r in L.resume_point_per_run(_frame(spark, rows)).collect()}
    assert got == {
        "20260101_000000": (True, True, 9, True, "done"),
        "20260102_000000": (True, False, 0, False, "silver"),
        "20260103_000000": (False, False, 0, False, "bronze"),
    }


def test_snapshot_inventory(spark):
    rows = [("raw/", 0, T0), ("raw/a.csv", 5, T0 + timedelta(days=1)), ("gold/x/y.csv", 7, T0)]
    got = {r["folder"]: tuple(r)[1:5] for r in L.snapshot_inventory(_frame(spark, rows)).collect()}
    assert got == {"raw": (2, 1, 1, 5), "gold": (1, 1, 0, 7)}


def test_snapshots_before_the_newest_finished_run_are_replaced(spark):
    gold = ("platform", "age_group", "gender", "location", "device", "day_of_week", "category", "ad_type")

    def run(stamp, at, tables=9):
        names = [f"{g}_performance" for g in gold] + ["executive_summary"]
        yield f"bronze/raw_campaigns_{stamp}.csv", 5, T0 + timedelta(hours=at)
        yield f"silver/clean_campaigns_{stamp}.csv", 5, T0 + timedelta(hours=at, minutes=1)
        yield from ((f"gold/{t}/{t}_{stamp}.csv", 5, T0 + timedelta(hours=at, minutes=2)) for t in names[:tables])
        yield f"gold/_SUCCESS_{stamp}", 0, T0 + timedelta(hours=at, minutes=3)

    old, base, broken = "20260101_000000", "20260102_000000", "20260103_000000"
    rows = [*run(old, 0), *run(base, 24), *run(broken, 48, tables=4), ("raw/ad_export_20260101_000000.csv", 5, T0), ("gold/notes.txt", 1, T0)]
    got = {r["object_key"]: r["keep"] for r in L.kept_snapshots(_frame(spark, rows)).collect()}
    assert len(got) == 12 + 12 + 7
    assert all(keep == (old not in key) for key, keep in got.items())
    kept = [r for r in rows if got.get(r[0], True)]
    assert all(r["keep"] for r in L.kept_snapshots(_frame(spark, kept)).collect())
    assert all(r["keep"] for r in L.kept_snapshots(_frame(spark, list(run(broken, 48, tables=4)))).collect())
