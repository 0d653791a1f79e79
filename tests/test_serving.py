"""Served tables switch to another gold run together."""

from __future__ import annotations

import pytest

from campaignlens import entrypoints as E
from campaignlens.plans import refresh as RF
from campaignlens.plans import serving as SV
from campaignlens.plans import storage as S
from tests.edge_rows import edge_frame, rate_card

OLD, NEW = "20260105_000000", "20260106_000000"


def _campaigns(spark, database):
    """Campaigns by platform and by device, read in one statement, and the summary's."""
    row = spark.sql(f"""SELECT (SELECT sum(total_campaigns) FROM {database}.platform_performance),
        (SELECT sum(campaigns) FROM {database}.device_performance),
        (SELECT value FROM {database}.executive_summary WHERE metric = 'Total Campaigns')""").first()
    return [int(v) for v in row]


def test_a_stop_between_tables_leaves_the_old_run_whole(spark, monkeypatch):
    root, raw, rates, database = S.fresh_store(spark), edge_frame(spark), rate_card(spark), "switch_test"
    RF.run_all_layers(spark, raw, rates, root, OLD, database)
    assert _campaigns(spark, database) == [8, 8, 8]
    fewer, sql, seen = raw.where("user_id <> 'U9'"), type(spark).sql, []

    def stopping(self, statement, *args, **kwargs):
        if statement.startswith("ALTER TABLE"):
            seen.append(_campaigns(spark, database))
            if len(seen) == 5:
                raise RuntimeError("stopped for the test")
        return sql(self, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(RuntimeError):
        RF.run_all_layers(spark, fewer, rates, root, NEW, database)
    monkeypatch.undo()
    assert seen == [[8, 8, 8]] * 5 and _campaigns(spark, database) == [8, 8, 8]
    RF.run_all_layers(spark, fewer, rates, root, NEW, database)
    assert _campaigns(spark, database) == [7, 7, 7]
    # An older run that is started again serves its own tables, not those of the newest run.
    RF.run_all_layers(spark, raw, rates, root, OLD, database)
    assert _campaigns(spark, database) == [8, 8, 8]


def test_only_the_current_run_is_read(spark):
    root, raw, rates, database = S.fresh_store(spark), edge_frame(spark), rate_card(spark), "pruned_test"
    for stamp in (OLD, NEW):
        RF.run_all_layers(spark, raw, rates, root, stamp, database)
    files = spark.table(f"{database}.platform_performance")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run" in files and "subquery" not in files.lower()


def test_queries_leave_served_tables_alone(spark, small_dir):
    root, database = S.fresh_store(spark), SV.DATABASE
    RF.run_all_layers(spark, edge_frame(spark), rate_card(spark), root, OLD)
    before = _campaigns(spark, database)
    assert E.sql_ages_by_roi(spark, small_dir).count() > 0
    assert E.sql_executive_summary(spark, small_dir).count() == 11
    assert _campaigns(spark, database) == before == [8, 8, 8]
