"""Layer snapshots, the refresh and SQL serving on a scratch storage folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campaignlens.operators.bronze import to_bronze
from campaignlens.plans import layers as LY
from campaignlens.plans import refresh as RF
from campaignlens.plans import serving as SV
from campaignlens.plans import storage as S
from campaignlens.sources.tables import AD_RECORDS_SCHEMA
from tests.edge_rows import edge_frame, rate_card


def _odd_rows(spark):
    # Made-up rows with awkward text: commas, quotes, non-ASCII, very long values and nulls.
    long_text = "Harbour Lane, " * 90
    rows = [
        ("raw/ad_export_20260101_000000.csv", 2, "U1", "AD1", 30, 'say "hi", ok', "Côte d'Ivoire", "Facebook",
         "Food, Drink", "Image", "Mobile", "Monday", 10, 2, 1, 0.5),
        ("raw/ad_export_20260101_000000.csv", 3, None, "AD2", None, None, long_text, "日本", None, None, None,
         "Holiday", None, None, None, None),
        ("raw/ad_export_20260101_000000.csv", 3, None, "AD2", None, None, long_text, "日本", None, None, None,
         "Holiday", None, None, None, None),
    ]
    return spark.createDataFrame(rows, AD_RECORDS_SCHEMA)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_snapshot_round_trip(spark, fmt):
    root = S.fresh_store(spark)
    bronze = to_bronze(_odd_rows(spark), rate_card(spark))
    path = S.write_snapshot(bronze, root, "bronze", "raw_campaigns", "20260101_000000", fmt)
    back = S.read_snapshot(spark, path, schema=bronze.schema, fmt=fmt)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, bronze.collect()))
    with pytest.raises(Exception):
        S.write_snapshot(bronze, root, "bronze", "raw_campaigns", "20260101_000000", fmt)


def test_latest_snapshot_skips_incomplete(spark):
    root = S.fresh_store(spark)
    df = spark.range(3)
    S.write_snapshot(df, root, "silver", "clean_campaigns", "20260101_000000")
    S.write_snapshot(df, root, "silver", "clean_campaigns", "20260102_000000")
    # An interrupted later write: files without the committer's _SUCCESS marker.
    df.write.parquet(f"{root}/silver/partial")
    incomplete = S.snapshot_path(root, "silver", "clean_campaigns", "20260103_000000")
    df.write.parquet(incomplete)
    fs, p = S._fs(spark, incomplete + "/_SUCCESS")
    fs.delete(p, False)
    assert S.latest_snapshot(spark, root, "silver", "clean_campaigns")[0] == "20260102_000000"
    with pytest.raises(FileNotFoundError):
        S.latest_snapshot(spark, root, "bronze", "raw_campaigns")


def test_refresh_serves_once_and_resumes(spark):
    root = S.fresh_store(spark)
    raw, rates = edge_frame(spark), rate_card(spark)
    first = RF.run_all_layers(spark, raw, rates, root, stamp="20260101_000000")
    counts = {r["table_name"]: r["row_count"] for r in first["served"].collect()}
    assert counts["platform_performance"] == 6 and counts["executive_summary"] == 11 and len(counts) == 9
    # A second refresh of the same input does not add served rows.
    second = RF.run_all_layers(spark, raw, rates, root, stamp="20260101_000001")
    assert {r["table_name"]: r["row_count"] for r in second["served"].collect()} == counts
    # A restart of a completed run redoes no stage.
    again = RF.run_all_layers(spark, raw, rates, root, stamp="20260101_000001")
    assert set(again) == {"served", "stamp"}
    summary = {r["metric"]: r["value"] for r in SV.sql_executive_summary(spark).collect()}
    assert summary["Total Ad Spend"] == "$107.80" and summary["Best Performing Platform"] == "Tiktok"
    served = SV.sql_platform_all(spark)
    assert dict(served.dtypes)["avg_engagement"] == "decimal(18,4)"
    assert dict(served.dtypes)["suggested_budget_allocation_pct"] == "decimal(18,1)"


def test_money_with_commas_and_large_amounts_survive_serving(spark):
    root = S.fresh_store(spark)
    # Made-up drop with one huge click count so that spend passes 100 million dollars.
    rows = [("raw/ad_export_20260101_000000.csv", 2, "U1", "AD1", 30, "M", "usa", "LinkedIn", "Tech", "Image",
             "Mobile", "Monday", 40_000_000, 30_000_000, 1, 0.5)]
    raw = spark.createDataFrame(rows, AD_RECORDS_SCHEMA)
    RF.run_all_layers(spark, raw, rate_card(spark), root, stamp="20260101_000000")
    platform = SV.sql_platform_all(spark).collect()[0]
    assert float(platform["total_spend"]) == 157_800_000.0
    summary = {r["metric"]: r["value"] for r in SV.sql_executive_summary(spark).collect()}
    assert summary["Total Ad Spend"] == "$157,800,000.00"


def test_bronze_stage_reports_totals(spark):
    root = S.fresh_store(spark)
    report = LY.ingest_raw_to_bronze(edge_frame(spark), rate_card(spark), root, "20260101_000000")
    assert report.metrics["rows"] == 16
    back = S.read_snapshot(spark, report.path)
    assert back.count() == 16 and back.where(F.col("amount_spent") < 0).count() == 1


def test_refresh_resumes_after_a_failed_stage(spark, monkeypatch):
    root = S.fresh_store(spark)
    raw, rates = edge_frame(spark), rate_card(spark)
    real_gold = RF.build_gold_layer

    def failing_gold(*args, **kwargs):
        raise RuntimeError("simulated failure while writing gold")

    monkeypatch.setattr(RF, "build_gold_layer", failing_gold)
    with pytest.raises(RuntimeError):
        RF.run_all_layers(spark, raw, rates, root, stamp="20260105_000000")
    assert RF.completed_layers(spark, root, "20260105_000000") == {"bronze": True, "silver": True, "gold": False}
    monkeypatch.setattr(RF, "build_gold_layer", real_gold)
    resumed = RF.run_all_layers(spark, raw, rates, root, stamp="20260105_000000")
    assert set(resumed) == {"gold", "served", "stamp"}
    summary = {r["metric"]: r["value"] for r in SV.sql_executive_summary(spark).collect()}
    assert summary["Total Profit"] == "$292.20"
