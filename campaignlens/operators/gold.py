"""Gold: segment rollups of silver with budget advice, and the executive summary.

Every segment table is ``rollup(silver, key, measures)``: rows with a null key are
left out, then a partial + final hash aggregate.  Sums and means are exact
(integer cents), so a table never depends on how silver is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import SUMMARY_METRICS, WEEKDAYS
from campaignlens.functions import (
    budget_recommendation,
    mean2,
    money,
    percent,
    plain_money,
    r1,
    round_ratio_half_even,
    sum2,
    sum_int,
    with_position,
)

# Measure kinds: how a gold column is computed from one silver column.
def count_of(c):
    return F.count(c)


def whole_sum(c):
    return sum_int(c)


def money_sum(c):
    return sum2(c)


def rounded_mean(c):
    return mean2(c, precise=(c == "engagement_score"))


MEASURES = {
    "campaigns": (count_of, "user_id"),
    "total_campaigns": (count_of, "user_id"),
    "total_impressions": (whole_sum, "impressions"),
    "total_clicks": (whole_sum, "clicks"),
    "conversions": (whole_sum, "conversion"),
    "total_conversions": (whole_sum, "conversion"),
    "spend": (money_sum, "amount_spent"),
    "total_spend": (money_sum, "amount_spent"),
    "revenue": (money_sum, "conversion_value"),
    "total_revenue": (money_sum, "conversion_value"),
    "total_profit": (money_sum, "profit"),
    "avg_ctr": (rounded_mean, "ctr"),
    "avg_conversion_rate": (rounded_mean, "conversion_rate"),
    "avg_cpc": (rounded_mean, "cost_per_click"),
    "avg_cpa": (rounded_mean, "cost_per_conversion"),
    "avg_roi": (rounded_mean, "roi_percentage"),
    "avg_roas": (rounded_mean, "roas"),
    "avg_engagement": (rounded_mean, "engagement_score"),
    "avg_quality_score": (rounded_mean, "quality_score"),
}


def measure(name: str) -> Column:
    kind, source = MEASURES[name]
    return kind(source).alias(name)


# Gold tables: key column and measures in output order.
SEGMENT_TABLES = {
    "platform_performance": (
        "ad_platform",
        (
            "total_campaigns", "total_impressions", "total_clicks", "total_conversions", "total_spend",
            "total_revenue", "avg_ctr", "avg_conversion_rate", "avg_cpc", "avg_cpa", "avg_roi", "avg_roas",
            "total_profit", "avg_engagement", "avg_quality_score",
        ),
    ),
    "age_group_performance": (
        "age_group", ("campaigns", "conversions", "spend", "revenue", "avg_roi", "avg_conversion_rate")
    ),
    "gender_performance": ("gender", ("campaigns", "conversions", "spend", "revenue", "avg_roi", "avg_engagement")),
    "location_performance": ("location", ("campaigns", "conversions", "spend", "revenue", "avg_roi")),
    "device_performance": (
        "device_type",
        ("campaigns", "total_clicks", "total_conversions", "total_spend", "total_revenue", "avg_ctr",
         "avg_conversion_rate", "avg_roi"),
    ),
    "day_of_week_performance": (
        "day_of_week",
        ("campaigns", "total_clicks", "total_conversions", "total_spend", "total_revenue", "avg_roi",
         "avg_engagement"),
    ),
    "category_performance": (
        "ad_category", ("campaigns", "conversions", "spend", "revenue", "avg_roi", "avg_quality_score")
    ),
    "ad_type_performance": (
        "ad_type", ("campaigns", "total_clicks", "total_conversions", "avg_ctr", "avg_conversion_rate", "avg_roi")
    ),
}


def rollup(silver: DataFrame, keys: str | list[str], measures) -> DataFrame:
    """One row per combination of non-null key values with the named measures."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = silver
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*[measure(m) for m in measures])


def segment_table(silver: DataFrame, table: str) -> DataFrame:
    key, measures = SEGMENT_TABLES[table]
    return rollup(silver, key, measures)


def with_budget_advice(platforms: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Add the recommendation and each platform's share of the summed rounded average ROI (1 dp).

    The total is a window over the aggregated platform rows (one row per platform
    spelling), so only those rows meet in one task; the total is summed in exact cents.
    ``per`` names columns that tell several platform tables apart.
    """
    everything = Window.partitionBy(*per)
    total_cents = F.sum(F.rint(F.col("avg_roi") * 100.0).cast("long")).over(everything)
    total = total_cents / 100.0
    share = F.when((total_cents != 0) & F.col("avg_roi").isNotNull(), r1(F.col("avg_roi") / total * 100.0))
    return platforms.withColumns(
        {
            "budget_recommendation": budget_recommendation("avg_roi"),
            "suggested_budget_allocation_pct": share,
        }
    )


def platform_performance(silver: DataFrame) -> DataFrame:
    """The platform table: totals, averages, budget recommendation and suggested allocation."""
    return with_budget_advice(segment_table(silver, "platform_performance"))


def weekday_position(day: Column) -> Column:
    """1..7 for the exact weekday names Monday..Sunday, 8 for any other text."""
    idx = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day)
    return F.when(idx > 0, idx).otherwise(F.lit(len(WEEKDAYS) + 1))


def day_of_week_performance(silver: DataFrame) -> DataFrame:
    """Weekday table with ``position``: Monday..Sunday first, then other texts in code-point order."""
    return in_weekday_order(segment_table(silver, "day_of_week_performance"))


def in_weekday_order(days: DataFrame) -> DataFrame:
    return with_position(days, [weekday_position(F.col("day_of_week")), F.col("day_of_week")])


def argmax_row(df: DataFrame, score: str, payload: list[str], tie: list[Column]) -> DataFrame:
    """The row with the highest non-null ``score``; ties go to the smallest ``tie`` value.
    A global aggregate (partial per partition), never a sort of all rows.  No row when no score."""
    best = df.where(F.col(score).isNotNull()).agg(
        F.min_by(F.struct(*payload), F.struct((-F.col(score)).alias("_s"), *tie)).alias("_best")
    )
    return best.where(F.col("_best").isNotNull()).select("_best.*")


def best_platform(platforms: DataFrame) -> DataFrame:
    return argmax_row(platforms, "avg_roi", ["ad_platform", "avg_roi", "budget_recommendation"], [F.col("ad_platform")])


def best_demographics(age: DataFrame, gender: DataFrame, location: DataFrame) -> DataFrame:
    """Best age group, gender and location by rounded average ROI, ties to the smallest key."""
    parts = []
    for dimension, table in (("age_group", age), ("gender", gender), ("location", location)):
        best = argmax_row(table, "avg_roi", [dimension, "avg_roi"], [F.col(dimension)])
        parts.append(best.select(F.lit(dimension).alias("dimension"), F.col(dimension).alias("best_value"), "avg_roi"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def best_day(days: DataFrame) -> DataFrame:
    """Weekday with the highest rounded average ROI; ties to the earlier position."""
    return argmax_row(days, "avg_roi", ["day_of_week", "avg_roi", "total_conversions"], [F.col("position")])


def executive_summary(silver: DataFrame) -> DataFrame:
    """The eleven headline rows from one ``rollup`` of silver over the platform."""
    key, measures = SEGMENT_TABLES["platform_performance"]
    grouped = silver.rollup(key).agg(
        *[measure(m) for m in measures], F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")
    )
    platforms = grouped.where((F.col("_gid") == 0) & F.col(key).isNotNull()).select(key, *measures)
    return headlines(with_budget_advice(platforms), grouped.where(F.col("_gid") == 1))


def headlines(platforms: DataFrame, totals: DataFrame) -> DataFrame:
    """Eleven formatted headline rows (metric, value, position) from the platform table and the measures
    over all rows (one row, or none for an empty silver).  Sums and means are exact and rounded half
    to even only when formatted."""
    totals = totals.select(
        "rows",
        F.col("total_spend").alias("spend"),
        F.col("total_revenue").alias("revenue"),
        F.col("total_profit").alias("profit"),
        F.col("avg_roi").alias("roi"),
        F.col("avg_ctr").alias("ctr"),
        F.col("avg_conversion_rate").alias("conversion_rate"),
        F.col("total_conversions").alias("conversions"),
        F.col("avg_cpa").alias("cpa"),
    )
    # One totals row and at most one best-platform row, merged into one row without a join.
    best = best_platform(platforms).select(
        F.col("ad_platform").alias("best_name"), F.col("budget_recommendation").alias("best_advice")
    )
    merged = totals.unionByName(best, allowMissingColumns=True)
    # Empty silver has no grand-total group: counts and sums are then zero, means stay null.
    zero = {"rows": F.lit(0).cast("long"), "spend": F.lit(0.0), "revenue": F.lit(0.0), "profit": F.lit(0.0),
            "conversions": F.lit(0).cast("long")}
    totals = merged.agg(
        *[(F.coalesce(F.max(c), zero[c]) if c in zero else F.max(c)).alias(c) for c in merged.columns]
    )
    values = [
        F.col("rows").cast("string"),
        money(F.col("spend")),
        money(F.col("revenue")),
        money(F.col("profit")),
        percent(F.col("roi")),
        percent(F.col("ctr")),
        percent(F.col("conversion_rate")),
        F.col("conversions").cast("string"),
        plain_money(F.col("cpa")),
        F.col("best_name"),
        F.col("best_advice"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("metric"), v.alias("value"), F.lit(i).cast("long").alias("position"))
            for i, (label, v) in enumerate(zip(SUMMARY_METRICS, values), start=1)
        ]
    )
    return totals.select(F.inline(rows))


def gold_table(silver: DataFrame, name: str) -> DataFrame:
    """One of the nine gold tables, from silver."""
    special = {
        "platform_performance": platform_performance,
        "day_of_week_performance": day_of_week_performance,
        "executive_summary": executive_summary,
    }
    return special[name](silver) if name in special else segment_table(silver, name)


SEGMENT_KEYS = [key for key, _ in SEGMENT_TABLES.values()]
ALL_ROWS = (1 << len(SEGMENT_KEYS)) - 1  # grouping id with every key's bit set, that is, not grouped


SEGMENT_SETS = [[key] for key in SEGMENT_KEYS] + [[]]


def all_segments(silver: DataFrame) -> DataFrame:
    """Every measure for every value of every segment key, and over all rows, from one pass over silver.

    Grouping sets aggregate each row once per key before the shuffle, so only segments move.  Store the
    result before deriving several tables from it.
    """
    return silver.groupingSets(SEGMENT_SETS, *SEGMENT_KEYS).agg(
        *[measure(m) for m in MEASURES], F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")
    )


def segments_of(segments: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`all_segments` for one key, the null key included."""
    bit = 1 << (len(SEGMENT_KEYS) - 1 - SEGMENT_KEYS.index(key))
    return segments.where(F.col("_gid") == ALL_ROWS - bit)


def table_from_segments(segments: DataFrame, name: str) -> DataFrame:
    """One of the nine gold tables."""
    if name == "executive_summary":
        platforms = table_from_segments(segments, "platform_performance")
        return headlines(platforms, segments.where(F.col("_gid") == ALL_ROWS))
    key, measures = SEGMENT_TABLES[name]
    table = segments_of(segments, key).where(F.col(key).isNotNull()).select(key, *measures)
    if name == "platform_performance":
        return with_budget_advice(table)
    return in_weekday_order(table) if name == "day_of_week_performance" else table


def best_demographics_from_silver(silver: DataFrame) -> DataFrame:
    """Best age group, gender and location in one pass: grouping sets over the three keys give
    the three segment tables' average ROI at once."""
    keys = ("age_group", "gender", "location")
    grouped = silver.groupingSets([[k] for k in keys], *keys).agg(
        measure("avg_roi"), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: age_group (4), gender (2), location (1); a set bit means "not grouped".
    tables = {
        "age_group": grouped.where(F.col("_gid") == 3),
        "gender": grouped.where(F.col("_gid") == 5),
        "location": grouped.where(F.col("_gid") == 6),
    }
    parts = []
    for dimension in keys:
        table = tables[dimension].where(F.col(dimension).isNotNull())
        best = argmax_row(table, "avg_roi", [dimension, "avg_roi"], [F.col(dimension)])
        parts.append(best.select(F.lit(dimension).alias("dimension"), F.col(dimension).alias("best_value"), "avg_roi"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


__all__ = [
    "MEASURES",
    "SEGMENT_TABLES",
    "all_segments",
    "argmax_row",
    "best_day",
    "best_demographics",
    "best_demographics_from_silver",
    "best_platform",
    "day_of_week_performance",
    "executive_summary",
    "gold_table",
    "headlines",
    "measure",
    "platform_performance",
    "rollup",
    "round_ratio_half_even",
    "segment_table",
    "segments_of",
    "table_from_segments",
    "weekday_position",
    "with_budget_advice",
]
