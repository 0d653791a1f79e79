"""Silver insights beyond the nine gold tables: rankings, mixes, cross-segment rollups,
user and ad level rollups, reach and quantiles, anomalies and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import AD_COLUMN_NAMES, GOLD_TABLES, KPI_COLUMNS, LABEL_COLUMNS, PRICED_COLUMNS, RECOMMENDED_SPEND, WEEKDAYS
from campaignlens.functions import budget_recommendation, mean2, mean_exact, r2, sum2, sum_int, with_position
from campaignlens.operators.gold import (
    ALL_ROWS,
    SEGMENT_TABLES,
    best_day,
    best_demographics,
    rollup,
    segments_of,
    table_from_segments,
)


def silver_summary(silver: DataFrame) -> DataFrame:
    """Row count, data column count, columns added by silver, and mean ROI, CTR and conversion rate."""
    data_columns = len(AD_COLUMN_NAMES) + len(PRICED_COLUMNS) + len(KPI_COLUMNS) + len(LABEL_COLUMNS)
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(data_columns).cast("long").alias("data_columns"),
        F.lit(len(KPI_COLUMNS) + len(LABEL_COLUMNS)).cast("long").alias("columns_added"),
        mean2("roi_percentage").alias("avg_roi"),
        mean2("ctr").alias("avg_ctr"),
        mean2("conversion_rate").alias("avg_conversion_rate"),
    )


def rank_platforms_by_roi(silver: DataFrame) -> DataFrame:
    """Platforms by unrounded mean ROI, best first (nulls last, ties by name)."""
    means = silver.where(F.col("ad_platform").isNotNull()).groupBy("ad_platform").agg(
        mean_exact("roi_percentage").alias("mean_roi")
    )
    return with_position(means, [F.col("mean_roi").desc_nulls_last(), F.col("ad_platform")]).select(
        "ad_platform", "mean_roi", "position"
    )


def budget_advice_confidence(silver: DataFrame, width: float = 1.96) -> DataFrame:
    """Whether each platform's budget recommendation is the same at both ends of the range that its mean ROI
    lies in by chance: ``width`` standard errors to either side.  One campaign alone settles nothing."""
    roi = silver.where("ad_platform is not null and roi_percentage is not null")
    means = roi.groupBy("ad_platform").agg(
        F.count(F.lit(1)).alias("campaigns"), mean_exact("roi_percentage").alias("avg_roi"),
        (F.stddev_samp("roi_percentage") / F.sqrt(F.count(F.lit(1)))).alias("standard_error"),
    )
    ends = means.withColumn("low", F.col("avg_roi") - width * F.col("standard_error")).withColumn("high", F.col("avg_roi") + width * F.col("standard_error"))
    advice = lambda end: F.when(F.col(end).isNotNull(), budget_recommendation(end))
    return ends.withColumn("recommendation_low", advice("low")).withColumn("recommendation_high", advice("high")).withColumn(
        "settled", F.coalesce(F.col("recommendation_low") == F.col("recommendation_high"), F.lit(False))
    )


def category_mix(silver: DataFrame, group: str, category: str) -> DataFrame:
    """Share of each ``group`` value's rows in each ``category`` value (a null category is its own group).
    The per-group total is a second aggregate joined back, never a window over a whole group."""
    rows = silver.where(F.col(group).isNotNull())
    counts = rows.groupBy(group, category).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy(group).agg(F.sum("rows").alias("_total"))
    return counts.join(totals, group).select(
        group, category, "rows", r2(F.col("rows") / F.col("_total") * 100.0).alias("share_pct")
    )


def spending_tier_mix_by_device(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("device_type").isNotNull())
        .groupBy("device_type", "spending_tier")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum2("amount_spent").alias("total_spend"),
            mean2("roi_percentage").alias("avg_roi"),
        )
    )


def platform_by_age_group_performance(silver: DataFrame) -> DataFrame:
    return rollup(silver, ["ad_platform", "age_group"], ("campaigns", "conversions", "spend", "revenue", "avg_roi"))


def platform_by_device_performance(silver: DataFrame) -> DataFrame:
    return rollup(silver, ["ad_platform", "device_type"], ("campaigns", "total_clicks", "total_spend", "avg_ctr", "avg_roi"))


def age_gender_performance(silver: DataFrame) -> DataFrame:
    return rollup(silver, ["age_group", "gender"], ("campaigns", "conversions", "avg_roi", "avg_engagement"))


def platform_weekday_roi_pivot(silver: DataFrame) -> DataFrame:
    """Rounded mean ROI per platform, one column per exact weekday name."""
    rows = silver.where(F.col("ad_platform").isNotNull())
    pivot = {}
    for day in WEEKDAYS:
        in_day = F.when(F.col("day_of_week") == day, F.col("roi_percentage"))
        pivot[day.lower()] = mean2(in_day).alias(day.lower())
    return rows.groupBy("ad_platform").agg(*pivot.values())


def segment_grouping_sets(silver: DataFrame) -> DataFrame:
    """Results per platform, per device, per age group and overall from one aggregation with
    grouping sets (one scan, one shuffle of partial aggregates)."""
    dims = ("ad_platform", "device_type", "age_group")
    grouped = silver.groupingSets([[d] for d in dims] + [[]], *dims).agg(
        F.count("user_id").alias("campaigns"),
        sum2("amount_spent").alias("total_spend"),
        sum2("conversion_value").alias("total_revenue"),
        mean2("roi_percentage").alias("avg_roi"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: ad_platform (4), device_type (2), age_group (1); a set bit means "not grouped".
    dimension = (
        F.when(F.col("_gid") == 3, "ad_platform")
        .when(F.col("_gid") == 5, "device_type")
        .when(F.col("_gid") == 6, "age_group")
        .otherwise("all")
    )
    segment = (
        F.when(F.col("_gid") == 3, F.col("ad_platform"))
        .when(F.col("_gid") == 5, F.col("device_type"))
        .when(F.col("_gid") == 6, F.col("age_group"))
    )
    out = grouped.select(dimension.alias("dimension"), segment.alias("segment"), "campaigns", "total_spend",
                         "total_revenue", "avg_roi")
    rows = out.where((F.col("dimension") == "all") | F.col("segment").isNotNull())
    # Grouping sets give no grand total for an empty table: a row of zeros stands in when it is missing.
    zero = silver.sparkSession.range(1).select(
        F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("segment"), F.lit(0).cast("long").alias("campaigns"),
        F.lit(0.0).alias("total_spend"), F.lit(0.0).alias("total_revenue"), F.lit(None).cast("double").alias("avg_roi"),
    )
    both = rows.withColumn("_real", F.lit(1)).union(zero.withColumn("_real", F.lit(0)))
    best = F.max_by(F.struct("campaigns", "total_spend", "total_revenue", "avg_roi"), "_real")
    return both.groupBy("dimension", "segment").agg(best.alias("r")).select("dimension", "segment", "r.*")


def ad_level_performance(silver: DataFrame) -> DataFrame:
    """Per ad across all its users and platforms, in one pass.  Spark plans the distinct
    counts as an aggregate keyed by (ad, distinct value) before the one keyed by ad, so
    the hottest ad is spread over many tasks instead of one set in one task."""
    rows = silver.where(F.col("ad_id").isNotNull())
    return rows.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ad_platform").alias("platforms"),
        sum_int("impressions").alias("total_impressions"),
        sum_int("clicks").alias("total_clicks"),
        sum_int("conversion").alias("total_conversions"),
        sum2("amount_spent").alias("total_spend"),
        sum2("conversion_value").alias("total_revenue"),
        sum2("profit").alias("total_profit"),
        mean2("roi_percentage").alias("avg_roi"),
    )


def user_level_summary(silver: DataFrame) -> DataFrame:
    rows = silver.where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_distinct("ad_platform").alias("platforms"),
        sum_int("clicks").alias("total_clicks"),
        sum_int("conversion").alias("total_conversions"),
        sum2("amount_spent").alias("total_spend"),
        sum2("conversion_value").alias("total_revenue"),
        sum2("profit").alias("total_profit"),
    )


def top_users_by_conversions(users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most conversions (ties by user id): a global top-k, which Spark
    runs as a per-partition top-k and a merge of k rows per partition."""
    order = [F.col("total_conversions").desc(), F.col("user_id")]
    top = users.orderBy(*order).limit(k)
    # Numbering the k kept rows needs no distributed machinery: k is the report's size.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "user_id", "total_conversions", "total_spend",
    )


def top_ads_per_platform(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable ads on each platform.  Rows are rolled up per (platform, ad) first,
    and the rank uses a window whose group limit Spark applies before and after the shuffle."""
    per_ad = (
        silver.where(F.col("ad_platform").isNotNull() & F.col("ad_id").isNotNull())
        .groupBy("ad_platform", "ad_id")
        .agg(sum2("profit").alias("total_profit"), F.count(F.lit(1)).alias("campaigns"))
    )
    w = Window.partitionBy("ad_platform").orderBy(F.col("total_profit").desc(), F.col("ad_id"))
    return (
        per_ad.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("ad_platform", "rank", "ad_id", "total_profit", "campaigns")
    )


def user_reach_by_platform(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("ad_platform").isNotNull()).groupBy("ad_platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ad_id").alias("ads"),
    )


def approx_user_reach_by_platform(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per platform with HyperLogLog++ sketches (relative error ``rsd``)."""
    return silver.where(F.col("ad_platform").isNotNull()).groupBy("ad_platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"),
    )


def approx_kpi_quantiles_by_platform(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of ROI and cost per conversion per platform
    (Greenwald-Khanna sketches; rank error about 1/accuracy of the group size)."""
    q = F.array(F.lit(0.5), F.lit(0.9))
    out = silver.where(F.col("ad_platform").isNotNull()).groupBy("ad_platform").agg(
        F.count("roi_percentage").alias("values"),
        F.percentile_approx("roi_percentage", q, accuracy).alias("_roi"),
        F.percentile_approx("cost_per_conversion", q, accuracy).alias("_cpa"),
    )
    return out.select(
        "ad_platform",
        "values",
        F.col("_roi")[0].alias("roi_p50"),
        F.col("_roi")[1].alias("roi_p90"),
        F.col("_cpa")[0].alias("cpa_p50"),
        F.col("_cpa")[1].alias("cpa_p90"),
    )


def kpi_anomalies(silver: DataFrame) -> DataFrame:
    """One row per silver row and implausible KPI pattern it shows."""
    checks = [
        ("conversions_exceed_clicks", F.col("conversion") > F.col("clicks")),
        ("quality_above_100", F.col("quality_score") > 100),
        ("engagement_out_of_range", (F.col("engagement_score") < 0) | (F.col("engagement_score") > 1)),
        ("revenue_without_spend", (F.col("amount_spent") == 0) & (F.col("conversion_value") > 0)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (
        silver.select("user_id", "ad_id", "roi_percentage", "quality_score", F.explode(flags).alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
        .select("user_id", "ad_id", "anomaly", "roi_percentage", "quality_score")
    )


# Served names of the segment tables, with the column that keys them.
_RECONCILED = [(table, SEGMENT_TABLES[table][0]) for table in SEGMENT_TABLES]


def gold_reconciliation(segments: DataFrame) -> DataFrame:
    """Check per segment table that its campaigns plus the null-key campaigns equal all campaigns.

    ``segments`` are the rows of :func:`all_segments`, from which the gold tables are made.
    """
    # Every campaign is in exactly one row of each key, and once in the row over all.
    all_campaigns = segments.agg(
        F.coalesce(F.sum(F.when(F.col("_gid") == ALL_ROWS, F.col("campaigns"))), F.lit(0)).alias("all_campaigns")
    )
    parts = []
    for table, key in _RECONCILED:
        has_key = F.col(key).isNotNull()
        parts.append(segments_of(segments, key).agg(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.count_if(has_key).alias("segments"),
            F.coalesce(F.sum(F.when(has_key, F.col("campaigns"))), F.lit(0)).alias("campaigns_in_segments"),
            F.coalesce(F.sum(F.when(~has_key, F.col("campaigns"))), F.lit(0)).alias("null_key_campaigns"),
        ))
    # The right side is a single row.
    out = reduce(DataFrame.unionByName, parts).join(F.broadcast(all_campaigns))
    balanced = F.col("campaigns_in_segments") + F.col("null_key_campaigns") == F.col("all_campaigns")
    return out.withColumn("balanced", balanced)


def platform_roi_by_drop(silver: DataFrame) -> DataFrame:
    """Rounded mean ROI and campaigns per standardised platform per export drop, to see how a
    platform's return moves from drop to drop."""
    return rollup(silver, ["ad_platform", "export_file"], ("campaigns", "total_spend", "avg_roi"))


def device_alias_groups(raw: DataFrame) -> DataFrame:
    """Spellings of ``device_type`` that differ only in case or white space, with the rows of each: the
    gold tables keep them apart."""
    spellings = raw.where(F.col("device_type").isNotNull()).groupBy("device_type").agg(F.count(F.lit(1)).alias("rows"))
    keyed = spellings.withColumn("device_key", F.lower(F.regexp_replace("device_type", r"\p{IsWhite_Space}+", "")))
    shared = keyed.groupBy("device_key").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return keyed.join(shared, "device_key").select("device_key", "device_type", "rows")


def complete_runs(history: DataFrame) -> DataFrame:
    """``run_stamp`` of the runs that stored rows of all nine gold tables."""
    tables = history.where(F.col("table_name").isin(*GOLD_TABLES))
    found = tables.groupBy("run_stamp").agg(F.count_distinct("table_name").alias("n"))
    return found.where(F.col("n") == len(GOLD_TABLES)).select("run_stamp")


def platform_advice_history(history: DataFrame) -> DataFrame:
    """Complete runs whose budget recommendation for a platform differs from the one before, with the
    average ROI of both.  Runs without the platform are skipped, and its first run gives no row."""
    seen = (
        history.where("table_name = 'platform_performance'").join(complete_runs(history), "run_stamp")
        .select(F.col("segment").alias("ad_platform"), "run_stamp", "budget_recommendation", "avg_roi").distinct()
    )
    before = Window.partitionBy("ad_platform").orderBy("run_stamp")
    told = seen.withColumn("_last", F.lag(F.struct("run_stamp", "budget_recommendation", "avg_roi")).over(before))
    changed = F.col("_last").isNotNull() & ~F.col("_last.budget_recommendation").eqNullSafe(F.col("budget_recommendation"))
    return told.where(changed).select(
        "ad_platform",
        "run_stamp",
        F.col("_last.run_stamp").alias("previous_run_stamp"),
        F.col("_last.budget_recommendation").alias("previous_recommendation"),
        "budget_recommendation",
        F.col("_last.avg_roi").alias("previous_avg_roi"),
        "avg_roi",
    )


def platform_audience_overlap(silver: DataFrame) -> DataFrame:
    """Users reached on both of two platforms, per pair that shares any, also as a share of each side.

    Users are counted per set of platforms first, so pairs are made from the few different sets and
    not from users.
    """
    reached = silver.where(F.col("user_id").isNotNull() & F.col("ad_platform").isNotNull())
    sets = reached.groupBy("user_id").agg(F.sort_array(F.collect_set("ad_platform")).alias("platforms"))
    counted = sets.groupBy("platforms").agg(F.count(F.lit(1)).alias("users"))
    pairs = (
        counted.select("users", "platforms", F.posexplode("platforms").alias("_at", "platform_a"))
        .select("users", "platform_a", F.explode(F.expr("slice(platforms, _at + 1, size(platforms))")).alias("platform_b"))
        .groupBy("platform_a", "platform_b").agg(F.sum("users").alias("shared"))
    )
    # A platform paired with itself holds all of its users.
    alone = pairs.where("platform_a = platform_b")
    a, b = (alone.select(F.col("platform_a").alias(f"platform_{x}"), F.col("shared").alias(f"users_{x}")) for x in "ab")
    return pairs.where("platform_a <> platform_b").join(a, "platform_a").join(b, "platform_b").select(
        "platform_a", "platform_b", "users_a", "users_b", F.col("shared").alias("shared_users"),
        (F.col("shared") / F.col("users_a") * 100.0).alias("shared_pct_a"),
        (F.col("shared") / F.col("users_b") * 100.0).alias("shared_pct_b"),
    )


def budget_shift_plan(platforms: DataFrame) -> DataFrame:
    """What each platform of the platform table spends now, would spend under its recommendation, and
    would get under the suggested allocation.  A zero divisor or a null operand gives null."""
    cents = F.sum(F.rint(F.col("total_spend") * 100.0).cast("long")).over(Window.partitionBy())
    spend, budget = F.col("total_spend"), F.col("_budget")
    factor = F.create_map(*[F.lit(x) for advice in RECOMMENDED_SPEND.items() for x in advice])
    return platforms.withColumn("_budget", cents / 100.0).select(
        "ad_platform",
        spend.alias("current_spend"),
        F.when(budget != 0, spend / budget * 100.0).alias("current_share_pct"),
        (spend * factor[F.col("budget_recommendation")]).alias("spend_by_recommendation"),
        (budget * F.col("suggested_budget_allocation_pct") / 100.0).alias("spend_by_allocation"),
        "avg_roi",
        F.when(spend != 0, F.col("total_profit") / spend * 100.0).alias("return_on_spend_pct"),
    )


def gold_key_insights(segments: DataFrame) -> DataFrame:
    """The gold job's report in one table: headline figures, advice per platform, best audience, returns
    per device and best day, each under its ``section``."""
    table = {name: table_from_segments(segments, name) for name in GOLD_TABLES}

    def section(name, rows, label, *columns):
        return rows.select(F.lit(name).alias("section"), F.col(label).alias("name"), *columns)

    advice = ("avg_roi", "total_profit", "budget_recommendation", "suggested_budget_allocation_pct")
    parts = [
        section("summary", table["executive_summary"], "metric", "value"),
        section("platform", table["platform_performance"], "ad_platform", *advice),
        section("device", table["device_performance"], "device_type", "avg_roi", "avg_conversion_rate"),
        section("best_day", best_day(table["day_of_week_performance"]), "day_of_week", "avg_roi", "total_conversions"),
    ]
    best = best_demographics(*[table[f"{name}_performance"] for name in ("age_group", "gender", "location")])
    parts.append(best.select(F.concat(F.lit("best_"), "dimension").alias("section"), F.col("best_value").alias("name"), "avg_roi"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("section", "name", "value", "avg_roi", "avg_conversion_rate", "total_conversions", *advice[1:])


def gold_row_changes(history: DataFrame) -> DataFrame:
    """Each gold row of the two newest complete runs with its ``old`` and ``new`` values and whether it was
    ``added``, ``removed``, ``changed`` or ``unchanged``.  A run is complete with rows for all nine tables;
    with fewer than two complete runs there is no row."""
    tables = history.where(F.col("table_name").isin(*GOLD_TABLES))
    newest = complete_runs(history).orderBy(F.desc("run_stamp")).limit(2).agg(
        F.max("run_stamp").alias("new_run"), F.min("run_stamp").alias("old_run")
    ).where("new_run <> old_run")
    values = F.struct(*[c for c in history.columns if c not in ("run_stamp", "table_name", "segment")])
    rows = tables.join(newest, F.col("run_stamp").isin(F.col("old_run"), F.col("new_run")))
    paired = rows.groupBy("table_name", "segment", "old_run", "new_run").agg(
        F.max(F.when(F.col("run_stamp") == F.col("old_run"), values)).alias("old"),
        F.max(F.when(F.col("run_stamp") == F.col("new_run"), values)).alias("new"),
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed")
    )
    return paired.withColumn("change", change)


def gold_snapshot_diff(history: DataFrame) -> DataFrame:
    """Rows added, removed, changed and unchanged per gold table between the two newest complete runs."""
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "changed", "unchanged")]
    return gold_row_changes(history).groupBy("table_name", "old_run", "new_run").agg(*counts)


def location_alias_groups(normalized: DataFrame) -> DataFrame:
    """Raw spellings of standardised locations that several spellings collapse into: one row
    per (location, raw spelling) with its rows and the location's spelling count."""
    locations = normalized.where(F.col("column_name") == "location").select(
        F.col("normalized_value").alias("location"), "raw_value", "rows"
    )
    counts = locations.groupBy("location").agg(F.count(F.lit(1)).alias("spellings"))
    return locations.join(counts.where(F.col("spellings") > 1), "location").select(
        "location", "raw_value", "rows", "spellings"
    )
