"""The refresh jobs: raw drops → bronze → silver → gold, each landing a stamped
snapshot that the next stage reads.

The bronze totals are collected with ``DataFrame.observe`` on the write itself.  The cleaning
counts are those of the files that silver has committed, so tasks that ran twice count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import (
    BRONZE_NAME,
    CAMPAIGN_KEY,
    GOLD_TABLES,
    OWN_SOURCE,
    PARTNER_SOURCE,
    REJECTED_NAME,
    SILVER_NAME,
    SOURCE_COLUMN,
)
from campaignlens.functions import sum2, sum_int
from campaignlens.functions.lineage import cut_lineage
from campaignlens.operators import gold as G
from campaignlens.operators.bronze import BRONZE_COLUMNS, price, to_bronze
from campaignlens.operators.cleaning import broken_rule, with_reasons
from campaignlens.operators.insights import rank_platforms_by_roi, silver_summary
from campaignlens.operators.silver import silver_from_firsts
from campaignlens.plans import storage as S
from campaignlens.plans.exclusions import without_excluded
from campaignlens.plans.repeats import RepeatedKeys
from campaignlens.sources.partner_csv import land_partner_drops


@dataclass
class StageReport:
    stage: str
    path: str
    metrics: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)


def ingest_raw_to_bronze(raw: DataFrame, rates: DataFrame, root: str, stamp: str, fmt: str = "parquet") -> StageReport:
    """Price every drop row and land the bronze snapshot ``bronze/raw_campaigns_<stamp>``."""
    return land_bronze(to_bronze(raw, rates), root, stamp, fmt)


def ingest_own_and_partner_drops(raw: DataFrame, partner_lines: DataFrame, rates: DataFrame, root: str, stamp: str,
                                 fmt: str = "parquet") -> StageReport:
    """Land own and partner rows as one bronze snapshot with a ``source`` column.  The partner lines are
    parsed and stored first, with their malformed lines beside them."""
    parsed = S.read_snapshot(raw.sparkSession, land_partner_drops(partner_lines, root, stamp)["parsed"])
    partner = price(parsed.withColumnRenamed("file_name", "export_file"), rates).select(*BRONZE_COLUMNS)
    own = to_bronze(raw, rates).withColumn(SOURCE_COLUMN, F.lit(OWN_SOURCE))
    return land_bronze(own.union(partner.withColumn(SOURCE_COLUMN, F.lit(PARTNER_SOURCE))), root, stamp, fmt)


def land_bronze(bronze: DataFrame, root: str, stamp: str, fmt: str = "parquet") -> StageReport:
    """Land priced rows, but for users and drops that were taken out of the store."""
    totals = Observation("bronze_totals")
    bronze = without_excluded(bronze, root).observe(
        totals,
        F.count(F.lit(1)).alias("rows"),
        sum_int("impressions").alias("total_impressions"),
        sum_int("clicks").alias("total_clicks"),
        sum_int("conversion").alias("total_conversions"),
        sum2("amount_spent").alias("total_spend"),
        sum2("conversion_value").alias("total_conversion_value"),
    )
    path = S.write_snapshot(bronze, root, "bronze", BRONZE_NAME, stamp, fmt)
    return StageReport("bronze", path, dict(totals.get))


def source_folder(spark: SparkSession, root: str, layer: str, name: str, run: str | None) -> str:
    """Folder of the complete snapshot of a run, or of the newest one of any run."""
    if run is None:
        return S.latest_snapshot(spark, root, layer, name)[1]
    path = S.finished_snapshot(spark, root, layer, name, run)
    if path is None:
        raise FileNotFoundError(f"run {run} has no complete {name} in {root}/{layer}")
    return path


def cleaning_counts(silver: DataFrame, rejected: DataFrame) -> dict[str, int]:
    """The cleaning audit of a run from what it stored: each bronze row is in silver or was rejected."""
    removed, duplicates = rejected.agg(F.count(F.lit(1)), F.count_if(F.col("reason") == "duplicate")).first()
    remaining = silver.count()
    return {
        "rows_in": remaining + removed,
        "duplicate_rows": duplicates,
        "invalid_rows": removed - duplicates,
        "rows_removed": removed,
        "rows_remaining": remaining,
    }


@contextmanager
def cleaned(bronze: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Silver and the quarantined rows of ``bronze``, by snapshot name, to be written within the ``with`` block.

    Only rows whose key may occur again are brought together.  They are stored beside the checkpoints until
    the block ends: a compressed copy is much smaller than a second shuffle.
    """
    alone, several = RepeatedKeys(bronze, CAMPAIGN_KEY).split(bronze)
    with S.stored_copy(with_reasons(several)) as judged:
        judged = alone.withColumn("reason", broken_rule()).unionByName(judged)
        passed = judged.where("reason is null").drop("reason")
        yield {SILVER_NAME: silver_from_firsts(passed), REJECTED_NAME: judged.where("reason is not null")}


def refine_bronze_to_silver(spark: SparkSession, root: str, stamp: str, fmt: str = "parquet", run: str | None = None) -> StageReport:
    """Clean a bronze snapshot (of ``run``, else the newest complete one) and land
    ``silver/clean_campaigns_<stamp>`` with the quarantined rows beside it
    (``silver/rejected_campaigns_<stamp>``).  Of the two, what the stamp has already is kept."""
    bronze = S.read_snapshot(spark, source_folder(spark, root, "bronze", BRONZE_NAME, run), fmt=fmt)
    landed = {name: S.finished_snapshot(spark, root, "silver", name, stamp) for name in (SILVER_NAME, REJECTED_NAME)}
    if all(landed.values()):
        raise FileExistsError(f"{root}/silver is complete for {stamp}")
    # Silver and the quarantined rows are independent jobs over the same judged rows.
    with cleaned(bronze) as made, ThreadPoolExecutor(max_workers=2) as pool:
        jobs = {
            name: pool.submit(S.write_snapshot, rows, root, "silver", name, stamp, fmt)
            for name, rows in made.items()
            if not landed[name]
        }
        paths = landed | {name: job.result() for name, job in jobs.items()}
    path = paths[SILVER_NAME]
    metrics = cleaning_counts(S.read_snapshot(spark, path, fmt=fmt), S.read_snapshot(spark, paths[REJECTED_NAME], fmt=fmt))
    silver = S.read_snapshot(spark, path, fmt=fmt)
    tables = {"silver_summary": silver_summary(silver), "rank_platforms_by_roi": rank_platforms_by_roi(silver)}
    return StageReport("silver", path, metrics, tables)


# Decimal scales of served gold columns; other doubles are money or rates with two decimals.
SERVING_SCALES = {"avg_engagement": 4, "suggested_budget_allocation_pct": 1}
SERVING_PRECISION = 18


def serving_types(df: DataFrame) -> DataFrame:
    """Cast doubles to the served decimals so the CSV holds plain fixed-point text (no exponents)."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "double":
            scale = SERVING_SCALES.get(f.name, 2)
            cols.append(F.col(f.name).cast(f"decimal({SERVING_PRECISION},{scale})").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The nine gold tables of one silver snapshot, keyed by table name.  Silver is read once; the
    tables come from its stored segments."""
    segments = cut_lineage(G.all_segments(silver))
    return {name: G.table_from_segments(segments, name) for name in GOLD_TABLES}


def write_gold_table(table: DataFrame, root: str, name: str, stamp: str, replace: bool = False) -> str:
    """Store one gold table as CSV under ``gold/<name>/`` and return its folder."""
    write = S.replace_snapshot if replace else S.write_snapshot
    return write(serving_types(table.drop("position")), f"{root}/gold", name, name, stamp, "csv")


def build_gold_layer(spark: SparkSession, root: str, stamp: str, fmt: str = "parquet", run: str | None = None) -> StageReport:
    """Roll a silver snapshot (of ``run``, else the newest) into the nine gold tables, each in
    ``gold/<table>/``, as CSV under one stamp.  Tables that the stamp has already are kept; the run
    counts as complete (``gold/_SUCCESS_<stamp>``) only after all nine."""
    source = source_folder(spark, root, "silver", SILVER_NAME, run)
    tables = gold_tables(S.read_snapshot(spark, source, fmt=fmt))

    def write(name: str) -> str:
        done = S.finished_snapshot(spark, f"{root}/gold", name, name, stamp)
        return done or write_gold_table(tables[name], root, name, stamp)

    # The nine writes are independent small jobs over the stored segments; submitting them
    # together lets the scheduler overlap them.  Any failure propagates before the record.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        folders = dict(zip(GOLD_TABLES, pool.map(write, GOLD_TABLES)))
    S.record_run(spark, root, "gold", stamp, {**folders, SILVER_NAME: source})
    reports = {
        "best_demographics": G.best_demographics(
            tables["age_group_performance"], tables["gender_performance"], tables["location_performance"]
        ),
        "best_day": G.best_day(tables["day_of_week_performance"]),
        "device_returns": tables["device_performance"].select("device_type", "avg_roi", "avg_conversion_rate"),
    }
    return StageReport("gold", f"{root}/gold", {}, {"platform_performance": tables["platform_performance"], **reports})


def rebuild_stale_gold(spark: SparkSession, root: str, fmt: str = "parquet") -> list[str]:
    """Build the gold of every run again whose silver snapshot has been replaced since; returns the stamps.
    A run's nine new tables become readable together."""
    stale = []
    for stamp, folders in S.recorded_runs(spark, root, "gold").items():
        source = source_folder(spark, root, "silver", SILVER_NAME, S.stamp_of(folders[SILVER_NAME]))
        if source == folders[SILVER_NAME]:
            continue
        tables = gold_tables(S.read_snapshot(spark, source, fmt=fmt))
        again = {name: write_gold_table(tables[name], root, name, stamp, replace=True) for name in GOLD_TABLES}
        S.record_run(spark, root, "gold", stamp, {**again, SILVER_NAME: source})
        stale.append(stamp)
    return stale
