"""Serve one complete gold run as typed SQL tables in one database.

Each gold table is a typed CSV table (header skipped) with one partition per served run, in a
database of its own.  Readers use views that show the partition of the current run, and one more
view names that run.  All tables therefore switch together when that one view is replaced.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import GOLD_TABLES, SUMMARY_METRICS
from campaignlens.functions import with_position
from campaignlens.plans import storage as S

DATABASE = "campaign_analytics"
PREVIEWS = "campaign_previews"  # tables built for one query

_MONEY = "DECIMAL(18,2)"
# Served name and typed columns of each gold table (counts widened to BIGINT, decimals to 18 digits).
SERVED_TABLES = {
    "platform_performance": ("platform_performance", [
        ("ad_platform", "STRING"), ("total_campaigns", "BIGINT"), ("total_impressions", "BIGINT"),
        ("total_clicks", "BIGINT"), ("total_conversions", "BIGINT"), ("total_spend", _MONEY),
        ("total_revenue", _MONEY), ("avg_ctr", _MONEY), ("avg_conversion_rate", _MONEY), ("avg_cpc", _MONEY),
        ("avg_cpa", _MONEY), ("avg_roi", _MONEY), ("avg_roas", _MONEY), ("total_profit", _MONEY),
        ("avg_engagement", "DECIMAL(18,4)"), ("avg_quality_score", _MONEY), ("budget_recommendation", "STRING"),
        ("suggested_budget_allocation_pct", "DECIMAL(18,1)"),
    ]),
    "age_group_performance": ("age_performance", [
        ("age_group", "STRING"), ("campaigns", "BIGINT"), ("conversions", "BIGINT"), ("spend", _MONEY),
        ("revenue", _MONEY), ("avg_roi", _MONEY), ("avg_conversion_rate", _MONEY),
    ]),
    "gender_performance": ("gender_performance", [
        ("gender", "STRING"), ("campaigns", "BIGINT"), ("conversions", "BIGINT"), ("spend", _MONEY),
        ("revenue", _MONEY), ("avg_roi", _MONEY), ("avg_engagement", "DECIMAL(18,4)"),
    ]),
    "location_performance": ("location_performance", [
        ("location", "STRING"), ("campaigns", "BIGINT"), ("conversions", "BIGINT"), ("spend", _MONEY),
        ("revenue", _MONEY), ("avg_roi", _MONEY),
    ]),
    "device_performance": ("device_performance", [
        ("device_type", "STRING"), ("campaigns", "BIGINT"), ("total_clicks", "BIGINT"),
        ("total_conversions", "BIGINT"), ("total_spend", _MONEY), ("total_revenue", _MONEY), ("avg_ctr", _MONEY),
        ("avg_conversion_rate", _MONEY), ("avg_roi", _MONEY),
    ]),
    "day_of_week_performance": ("day_performance", [
        ("day_of_week", "STRING"), ("campaigns", "BIGINT"), ("total_clicks", "BIGINT"),
        ("total_conversions", "BIGINT"), ("total_spend", _MONEY), ("total_revenue", _MONEY), ("avg_roi", _MONEY),
        ("avg_engagement", "DECIMAL(18,4)"),
    ]),
    "category_performance": ("category_performance", [
        ("ad_category", "STRING"), ("campaigns", "BIGINT"), ("conversions", "BIGINT"), ("spend", _MONEY),
        ("revenue", _MONEY), ("avg_roi", _MONEY), ("avg_quality_score", _MONEY),
    ]),
    "ad_type_performance": ("ad_type_performance", [
        ("ad_type", "STRING"), ("campaigns", "BIGINT"), ("total_clicks", "BIGINT"),
        ("total_conversions", "BIGINT"), ("avg_ctr", _MONEY), ("avg_conversion_rate", _MONEY), ("avg_roi", _MONEY),
    ]),
    "executive_summary": ("executive_summary", [("metric", "STRING"), ("value", "STRING")]),
}


def _options_sql() -> str:
    """CSV options of the snapshots as a SQL OPTIONS list (quotes escaped for SQL)."""
    return ", ".join(f"{k} '{v}'".replace("'\"'", "'\\\"'") for k, v in S.CSV_OPTIONS.items())


def read_gold_table(spark: SparkSession, root: str, table: str, run: str | None = None) -> DataFrame:
    """A stored gold table of a run, else of the newest complete one, with its served types."""
    runs = S.recorded_runs(spark, root, "gold")
    schema = ", ".join(f"`{c}` {t}" for c, t in SERVED_TABLES[table][1])
    return S.read_snapshot(spark, runs[run or max(runs)][table], schema, "csv")


def serve_folders(spark: SparkSession, folders: dict[str, str], database: str = DATABASE) -> None:
    """Let ``database`` show the gold tables stored in ``folders`` (by gold table name), all at once.

    Until the last statement readers see what was served before, whole; so they do if it is never reached.
    """
    run = f"{zlib.crc32(repr(sorted(folders.items())).encode()):08x}"  # serving the same folders again adds nothing
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_runs")
    for table, location in folders.items():
        served, columns = SERVED_TABLES[table]
        typed = ", ".join(f"`{c}` {t}" for c, t in columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}_runs.{served} ({typed}, run STRING) USING csv "
                  f"OPTIONS ({_options_sql()}) PARTITIONED BY (run) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {database}_runs.{served} ADD IF NOT EXISTS PARTITION (run='{run}') LOCATION '{location}'")
    if not spark.catalog.tableExists(f"{database}_runs.current_run"):
        spark.sql(f"CREATE VIEW {database}_runs.current_run AS SELECT 'none' AS run")
    for table in folders:
        served, columns = SERVED_TABLES[table]
        names = ", ".join(f"`{c}`" for c, _ in columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.{served} AS SELECT {names} FROM {database}_runs.{served} "
                  f"WHERE run = (SELECT run FROM {database}_runs.current_run)")
    spark.sql(f"CREATE OR REPLACE VIEW {database}_runs.current_run AS SELECT '{run}' AS run")


def serve_gold_tables(spark: SparkSession, root: str, database: str = DATABASE, run: str | None = None) -> DataFrame:
    """Serve the nine tables of the gold run ``run``, else of the newest complete one, and list them with
    row and column counts."""
    runs = S.recorded_runs(spark, root, "gold")
    if not runs or run not in (None, *runs):
        raise FileNotFoundError(f"no complete gold run {run or ''} under {root}/gold: build the gold layer first")
    folders = runs[run or max(runs)]
    serve_folders(spark, {table: folders[table] for table in GOLD_TABLES}, database)
    listed = spark.sql(f"SHOW TABLES IN {database}").select(F.col("tableName").alias("table_name"))
    counts = None
    for table in GOLD_TABLES:
        served, columns = SERVED_TABLES[table]
        one = spark.table(f"{database}.{served}").agg(
            F.lit(served).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(columns)).cast("long").alias("column_count"),
        )
        counts = one if counts is None else counts.unionByName(one)
    return listed.join(counts, "table_name")


def sql_platform_all(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return spark.sql(f"SELECT * FROM {database}.platform_performance")


def sql_platform_recommendations(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return spark.sql(f"SELECT ad_platform, avg_roi, budget_recommendation FROM {database}.platform_performance")


def _ranked(df: DataFrame, key: str) -> DataFrame:
    """Rank by avg_roi, best first, nulls last, ties by key."""
    return with_position(df, [F.col("avg_roi").desc_nulls_last(), F.col(key)])


def sql_devices_by_roi(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    rows = spark.sql(f"SELECT device_type, avg_roi FROM {database}.device_performance")
    return _ranked(rows, "device_type")


def sql_days_by_roi(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    rows = spark.sql(f"SELECT day_of_week, total_conversions, avg_roi FROM {database}.day_performance")
    return _ranked(rows, "day_of_week")


def sql_ages_by_roi(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    rows = spark.sql(f"SELECT age_group, avg_roi FROM {database}.age_performance")
    return _ranked(rows, "age_group")


def sql_executive_summary(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    return spark.sql(f"SELECT * FROM {database}.executive_summary")


def served_executive_summary(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The served summary with each metric's position in the summary."""
    labels = F.array(*[F.lit(m) for m in SUMMARY_METRICS])
    return sql_executive_summary(spark, database).select(
        "metric", "value", F.array_position(labels, F.col("metric")).cast("long").alias("position")
    )
