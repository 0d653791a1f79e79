"""Readers of the raw tables, with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from campaignlens.config import AD_COLUMNS, TEXT_AD_COLUMNS
from campaignlens.functions.text import null_tokens

_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}

AD_RECORDS_SCHEMA = StructType(
    [StructField("export_file", StringType(), False), StructField("line_no", LongType(), False)]
    + [StructField(name, _TYPES[kind], True) for name, kind in AD_COLUMNS]
)
PLATFORM_RATES_SCHEMA = StructType(
    [StructField("ad_platform", StringType(), False), StructField("cost_per_click", DoubleType(), False)]
)
OBJECT_LISTING_SCHEMA = StructType(
    [
        StructField("object_key", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampType(), False),
    ]
)
GOLD_HISTORY_SCHEMA = StructType(
    [StructField(c, StringType(), False) for c in ("run_stamp", "table_name", "segment")]
    + [StructField(c, LongType(), True) for c in ("campaigns", "impressions", "clicks", "conversions")]
    + [StructField(c, DoubleType(), True) for c in (
        "spend", "revenue", "profit", "avg_ctr", "avg_conversion_rate", "avg_cpc", "avg_cpa", "avg_roi", "avg_roas",
        "avg_engagement", "avg_quality_score")]
    + [StructField("budget_recommendation", StringType(), True),
       StructField("suggested_budget_allocation_pct", DoubleType(), True), StructField("value", StringType(), True)]
)
EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the raw export drops, exactly as stored."""
    return spark.read.schema(AD_RECORDS_SCHEMA).parquet(table_path(data_dir, "ad_records"))


def read_platform_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost-per-click rate card."""
    return spark.read.schema(PLATFORM_RATES_SCHEMA).parquet(table_path(data_dir, "platform_rates"))


def read_object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object of the storage bucket with its size and last-modified time."""
    return spark.read.schema(OBJECT_LISTING_SCHEMA).parquet(table_path(data_dir, "object_listing"))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of partner CSV drops, as received."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(data_dir, "export_lines"))


def read_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the gold tables that past refreshes stored."""
    return spark.read.schema(GOLD_HISTORY_SCHEMA).parquet(table_path(data_dir, "gold_history"))


def map_missing_tokens(df: DataFrame, columns=TEXT_AD_COLUMNS) -> DataFrame:
    """Turn missing-value tokens in the text columns into nulls; nothing else changes."""
    return df.withColumns({c: null_tokens(c) for c in columns if c in df.columns})
