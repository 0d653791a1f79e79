"""Data-quality findings on the raw drops: identical repeats, keys repeated across drops,
and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import AD_COLUMN_NAMES, CAMPAIGN_KEY
from campaignlens.functions import r2


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in all 14 ad columns (null equals null) with more than one member."""
    # Few rows repeat, so grouping before they meet would hold and sort nearly all of them for nothing.
    met = raw.select(*AD_COLUMN_NAMES, "export_file").repartition(*AD_COLUMN_NAMES)
    pairs = met.groupBy(*AD_COLUMN_NAMES, "export_file").agg(F.count(F.lit(1)).alias("_n"))
    groups = pairs.groupBy(*AD_COLUMN_NAMES).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("drops")
    )
    return groups.where(F.col("copies") > 1)


_COMPARED = [c for c in AD_COLUMN_NAMES if c not in CAMPAIGN_KEY]


def cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """(user_id, ad_id) pairs found in two or more drops, with their first drop and whether
    any two of their rows differ.  Rows meet by key once; there they are first collapsed per
    (key, drop, content), so the per-key aggregate sees each distinct version once."""
    keyed = raw.where(F.col("user_id").isNotNull() & F.col("ad_id").isNotNull()).repartition(*CAMPAIGN_KEY)
    versions = keyed.groupBy(*CAMPAIGN_KEY, "export_file", *_COMPARED).agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_line")
    )
    per_key = versions.groupBy(*CAMPAIGN_KEY).agg(
        F.count_distinct("export_file").alias("files"),
        F.sum("_n").cast("long").alias("rows"),
        F.min(F.struct("export_file", "_line")).alias("_first"),
        # Differing when the versions disagree: compare the extreme versions column by column.
        F.min(F.struct(*_COMPARED)).alias("_lo"),
        F.max(F.struct(*_COMPARED)).alias("_hi"),
    )
    return per_key.where(F.col("files") >= 2).select(
        *CAMPAIGN_KEY,
        "files",
        "rows",
        F.col("_first.export_file").alias("first_file"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"),
    )


def ad_row_skew(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ads with the most raw rows and their share of all rows."""
    total = raw.select(F.count(F.lit(1))).scalar()
    per_ad = raw.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("ad_id")]
    top = per_ad.orderBy(*order).limit(k)
    # Numbering the k kept rows needs no distributed machinery: k is the report's size.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "ad_id", "rows", r2(F.col("rows") / total * 100.0).alias("share_pct"),
    )
