"""Users and drops leave every stored layer, stay out, and take nobody else's rows with them."""

from __future__ import annotations

import pytest

from campaignlens.operators import gold as G
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.cleaning import rejected_rows
from campaignlens.operators.silver import to_silver
from campaignlens.plans import layers as LY
from campaignlens.plans import refresh as RF
from campaignlens.plans import removal as RM
from campaignlens.plans import serving as SV
from campaignlens.plans import storage as S
from tests.edge_rows import edge_frame, rate_card

RUNS = ("20260105_000000", "20260106_000000")
FIRST, SECOND = "raw/ad_export_20260101_000000.csv", "raw/ad_export_20260102_000000.csv"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _drops(spark):
    """Two drops with the same pairs; in the second a pair that is invalid in the first is valid."""
    second = edge_frame(spark, SECOND)
    return edge_frame(spark, FIRST).union(second.replace(101, 40, ["age"])).union(second.limit(2))


def _layers(spark, root, stamp):
    names = (("bronze", "raw_campaigns"), ("silver", "clean_campaigns"), ("silver", "rejected_campaigns"))
    stored = [_rows(S.read_snapshot(spark, S.finished_snapshot(spark, root, *name, stamp))) for name in names]
    return [*stored, _rows(SV.read_gold_table(spark, root, "platform_performance", stamp))]


def _expected(spark, raw, rates):
    bronze, root = to_bronze(raw, rates), S.fresh_store(spark)
    folder = LY.write_gold_table(G.platform_performance(to_silver(bronze)), root, "platform_performance", RUNS[0])
    gold = S.read_snapshot(spark, folder, ", ".join(f"`{c}` {t}" for c, t in SV.SERVED_TABLES["platform_performance"][1]), "csv")
    return [_rows(bronze), _rows(to_silver(bronze)), _rows(rejected_rows(bronze)), _rows(gold)]


@pytest.mark.parametrize("job, column, value", [(RM.erase_users, "user_id", "U1"), (RM.withdraw_drops, "export_file", FIRST)])
def test_layers_are_as_if_the_rows_had_never_come(spark, monkeypatch, job, column, value):
    root, raw, rates = S.fresh_store(spark), _drops(spark), rate_card(spark)
    for stamp in RUNS:
        RF.run_all_layers(spark, raw, rates, root, stamp, database=None)
    listed, kept = spark.createDataFrame([(value,), (None,)], f"{column} string"), raw.where(raw[column] != value)
    want = _expected(spark, kept, rates)

    replace, calls = S.replace_snapshot, []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        return replace(*args, **kwargs)

    monkeypatch.setattr(S, "replace_snapshot", stopping)
    with pytest.raises(RuntimeError):
        job(spark, root, listed)
    monkeypatch.undo()
    removal = job(spark, root, listed)
    for stamp in RUNS:
        assert _layers(spark, root, stamp) == want
    # Old folders were written by this process, so they are gone.
    assert removal.left_over == [] == RM.superseded_folders(spark, root)
    again = job(spark, root, listed)
    assert all(r["rows_erased"] == 0 and r["rows_before"] == r["rows_after"] for r in again.layers.collect())
    # A later refresh of the same drops leaves them out.
    LY.ingest_raw_to_bronze(raw, rates, root, "20260107_000000")
    assert _rows(S.read_snapshot(spark, S.latest_snapshot(spark, root, "bronze", "raw_campaigns")[1])) == want[0]


def test_erasure_counts_and_served_tables(spark):
    root, database = S.fresh_store(spark), "erasure_test"
    RF.run_all_layers(spark, edge_frame(spark), rate_card(spark), root, RUNS[0], database)
    removal = RM.erase_users(spark, root, spark.createDataFrame([("U1",)], "user_id string"), database=database)
    assert _rows(removal.layers) == [("bronze", 16, 2, 14), ("quarantine", 8, 1, 7), ("silver", 8, 1, 7)]
    assert spark.sql(f"SELECT sum(total_campaigns) FROM {database}.platform_performance").first()[0] == 7


def test_folders_of_other_processes_are_only_reported(spark, monkeypatch):
    root = S.fresh_store(spark)
    RF.run_all_layers(spark, edge_frame(spark), rate_card(spark), root, RUNS[0], database=None)
    monkeypatch.setattr(S, "_written", set())
    removal = RM.erase_users(spark, root, spark.createDataFrame([("U1",)], "user_id string"))
    assert len(removal.left_over) == 12 and all(S.exists(spark, path) for path in removal.left_over)
