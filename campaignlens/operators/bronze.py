"""Bronze: price raw ad rows by platform cost per click and conversion value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import (
    AD_COLUMN_NAMES,
    CONVERSION_VALUE,
    DEFAULT_COST_PER_CLICK,
    ORDER_COLUMNS,
)
from campaignlens.functions import r2, sum2, sum_int, title_case, with_position
from campaignlens.sources.tables import map_missing_tokens

BRONZE_COLUMNS = ORDER_COLUMNS + AD_COLUMN_NAMES + ("amount_spent", "conversion_value")


def price(raw: DataFrame, rates: DataFrame, default_rate: float = DEFAULT_COST_PER_CLICK,
          conversion_value: float = CONVERSION_VALUE) -> DataFrame:
    """Add ``amount_spent`` = r2(clicks × rate) and ``conversion_value`` = conversion × value.

    The rate is looked up by the exact platform spelling; any other or null platform
    gets ``default_rate``.  Spark picks the join by the card's size.
    """
    card = rates.select(F.col("ad_platform").alias("_card_platform"), F.col("cost_per_click").alias("_rate"))
    joined = raw.join(card, raw["ad_platform"] == card["_card_platform"], "left")
    rate = F.coalesce(F.col("_rate"), F.lit(default_rate))
    return joined.withColumns(
        {
            "amount_spent": r2(F.col("clicks") * rate),
            "conversion_value": F.col("conversion") * F.lit(conversion_value),
        }
    ).drop("_card_platform", "_rate")


def rates_ignoring_case(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate card with one more row for each platform spelling in ``raw`` that differs from a card name only
    in letter case.  If several card names fit, the least one decides.  White space still counts."""
    card = rates.select("ad_platform", "cost_per_click")
    by_title = card.groupBy(title_case("ad_platform").alias("_title")).agg(F.min_by("cost_per_click", "ad_platform").alias("cost_per_click"))
    spelled = map_missing_tokens(raw.select("ad_platform")).where("ad_platform is not null").distinct().join(card, "ad_platform", "left_anti")
    missed = spelled.withColumn("_title", title_case("ad_platform")).join(by_title, "_title")
    return card.union(missed.select("ad_platform", "cost_per_click"))


def to_bronze(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Raw drop rows → bronze rows: tokens to null, priced, bronze column order."""
    return price(map_missing_tokens(raw), rates).select(*BRONZE_COLUMNS)


def bronze_totals(bronze: DataFrame) -> DataFrame:
    """Row count and totals of the priced drops, before cleaning (one row)."""
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        sum_int("impressions").alias("total_impressions"),
        sum_int("clicks").alias("total_clicks"),
        sum_int("conversion").alias("total_conversions"),
        sum2("amount_spent").alias("total_spend"),
        sum2("conversion_value").alias("total_conversion_value"),
    )


def bronze_distinct_platforms(bronze: DataFrame) -> DataFrame:
    """Distinct raw platform spellings (null included) numbered by first appearance in drop order."""
    firsts = bronze.groupBy("ad_platform").agg(F.min(F.struct(*ORDER_COLUMNS)).alias("_first"))
    ordered = with_position(firsts, [F.col("_first.export_file"), F.col("_first.line_no")])
    return ordered.select("ad_platform", "position")


def bronze_platform_breakdown(bronze: DataFrame) -> DataFrame:
    """Spend, clicks and conversions per exact raw platform spelling."""
    return (
        bronze.where(F.col("ad_platform").isNotNull())
        .groupBy("ad_platform")
        .agg(
            sum2("amount_spent").alias("amount_spent"),
            sum_int("clicks").alias("clicks"),
            sum_int("conversion").alias("conversion"),
        )
    )


def default_priced_rows(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Spend booked at the default rate because a card platform was spelled in another letter case.

    A spelling is a case miss when it matches no card name exactly but its title
    case equals the title case of one; both card lookups are joins
    against the rate card, so the drops are read once.
    """
    exact = rates.select(F.col("ad_platform").alias("_exact"))
    by_title = rates.select(
        F.col("ad_platform").alias("card_platform"),
        F.col("cost_per_click").alias("_card_rate"),
        title_case("ad_platform").alias("_title"),
    )
    rows = (
        bronze.where(F.col("ad_platform").isNotNull())
        .join(exact, F.col("ad_platform") == F.col("_exact"), "left_anti")
        .withColumn("_title", title_case("ad_platform"))
        .join(by_title, "_title")
    )
    return rows.groupBy("ad_platform", "card_platform").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_int("clicks").alias("total_clicks"),
        sum2("amount_spent").alias("spend_at_default"),
        sum2(r2(F.col("clicks") * F.col("_card_rate"))).alias("spend_at_card"),
    )
