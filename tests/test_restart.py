"""A refresh that is stopped inside a layer's writes goes on with its own run."""

from __future__ import annotations

import pytest

from campaignlens.plans import refresh as RF
from campaignlens.plans import storage as S
from tests.edge_rows import edge_frame, rate_card

RUN, NEWER = "20260105_000000", "20260106_000000"


@pytest.mark.parametrize(
    "layer, name",
    [("bronze", "raw_campaigns"), ("silver", "clean_campaigns"), ("silver", "rejected_campaigns"), ("gold", "device_performance")],
)
def test_restart_after_a_half_written_snapshot(spark, monkeypatch, layer, name):
    root, raw, rates = S.fresh_store(spark), edge_frame(spark), rate_card(spark)
    write = S.write_snapshot

    def stopped(df, root, layer, own, stamp, fmt="parquet"):
        if own != name:
            return write(df, root, layer, own, stamp, fmt)
        df.limit(1).write.format(fmt).save(path := S.snapshot_path(root, layer, own, stamp))
        fs, marker = S._fs(df.sparkSession, path + "/_SUCCESS")
        fs.delete(marker, False)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(S, "write_snapshot", stopped)
    with pytest.raises(RuntimeError):
        RF.run_all_layers(spark, raw, rates, root, RUN)
    monkeypatch.setattr(S, "write_snapshot", write)
    # A newer run of an empty drop set stands beside it and must not be read.
    write(S.read_snapshot(spark, write(spark.range(0), root, "other", "empty", NEWER)), root, layer, name, NEWER)
    served = RF.run_all_layers(spark, raw, rates, root, RUN)["served"]
    counts = {r["table_name"]: r["row_count"] for r in served.collect()}
    assert counts["platform_performance"] == 6 and len(counts) == 9
    rejected = S.finished_snapshot(spark, root, "silver", "rejected_campaigns", RUN)
    silver = S.finished_snapshot(spark, root, "silver", "clean_campaigns", RUN)
    assert S.read_snapshot(spark, rejected).count() + S.read_snapshot(spark, silver).count() == raw.count()
