"""One refresh: raw drops → bronze → silver → gold → served tables under a single UTC run
stamp.  A restart with the same stamp resumes after the last complete layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.config import BRONZE_NAME, REJECTED_NAME, SILVER_NAME
from campaignlens.plans import storage as S
from campaignlens.plans.layers import build_gold_layer, ingest_own_and_partner_drops, ingest_raw_to_bronze, refine_bronze_to_silver
from campaignlens.plans.serving import DATABASE, serve_gold_tables


def completed_layers(spark: SparkSession, root: str, stamp: str) -> dict[str, bool]:
    """Which layers of the run ``stamp`` are complete in ``root``."""
    return {
        "bronze": S.finished_snapshot(spark, root, "bronze", BRONZE_NAME, stamp) is not None,
        "silver": all(S.finished_snapshot(spark, root, "silver", name, stamp) for name in (SILVER_NAME, REJECTED_NAME)),
        "gold": stamp in S.recorded_runs(spark, root, "gold"),
    }


def run_all_layers(spark: SparkSession, raw: DataFrame, rates: DataFrame, root: str, stamp: str | None = None,
                   database: str | None = DATABASE, partner_lines: DataFrame | None = None) -> dict:
    """Run every stage that the run ``stamp`` has not completed yet, then serve its gold.

    Each stage reads the snapshot its predecessor wrote in this run; a failing stage raises and
    stops the run; served tables switch only to the complete gold of this run.  With ``partner_lines`` (raw
    CSV lines) partner rows take part after all own rows.  Without a ``database`` nothing is served.
    """
    stamp = stamp or S.run_stamp()
    done = completed_layers(spark, root, stamp)
    reports = {}
    if not done["bronze"]:
        if partner_lines is None:
            reports["bronze"] = ingest_raw_to_bronze(raw, rates, root, stamp)
        else:
            reports["bronze"] = ingest_own_and_partner_drops(raw, partner_lines, rates, root, stamp)
    if not done["silver"]:
        reports["silver"] = refine_bronze_to_silver(spark, root, stamp, run=stamp)
    if not done["gold"]:
        reports["gold"] = build_gold_layer(spark, root, stamp, run=stamp)
    if database:
        reports["served"] = serve_gold_tables(spark, root, database, stamp)
    reports["stamp"] = stamp
    return reports
