"""DuckDB statements of what the ad-analytics queries return, over the input tables
registered as views under their own names (ad_records, platform_rates, ...).

They are an independent statement of the business rules, written without
Spark, and the test suite compares each query with its statement.  Exact
decimals are handled the same way on both sides: two-decimal values as integer
cents, ratios rounded half to even with integer arithmetic.
"""

from __future__ import annotations

from campaignlens.config import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _null_token(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _title(c: str) -> str:
    """Title case: a cased letter after a cased letter is lower-cased, others upper-cased."""
    cased = "regexp_matches(substr({c}, i - 1, 1), '[\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}]')".format(c=c)
    return (
        f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN '' ELSE array_to_string(list_transform(range(1, length({c}) + 1), "
        f"lambda i: CASE WHEN i > 1 AND {cased} THEN lower(substr({c}, i, 1)) ELSE upper(substr({c}, i, 1)) END), '') END"
    )


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0::DOUBLE)"


def _nz(x: str) -> str:
    return f"(CASE WHEN {x} = 0 THEN 1 ELSE {x} END)"


def _cents(x: str) -> str:
    return f"CAST(round_even(({x}) * 100, 0) AS BIGINT)"


def _ratio_half_even(s: str, n: str) -> str:
    """Integer nearest to s / n, ties to even (s, n integers, n > 0)."""
    r = f"((({s}) % ({n}) + ({n})) % ({n}))"
    q = f"((({s}) - {r}) // ({n}))"
    return (
        f"(CASE WHEN 2 * {r} > ({n}) THEN {q} + 1 WHEN 2 * {r} = ({n}) AND ({q}) % 2 <> 0 THEN {q} + 1 ELSE {q} END)"
    )


def sum2(x: str) -> str:
    return f"(CAST(coalesce(sum({_cents(x)}), 0) AS DOUBLE) / 100 + 0.0::DOUBLE)"


def mean2(x: str) -> str:
    s, n = f"sum({_cents(x)})", f"count({x})"
    return f"(CASE WHEN count({x}) > 0 THEN CAST({_ratio_half_even(s, n)} AS DOUBLE) / 100 + 0.0::DOUBLE END)"


def mean2_fine(x: str) -> str:
    """mean2 of values with up to six decimals (counted in millionths)."""
    s = f"sum(CAST(round_even(({x}) * 1000000, 0) AS BIGINT))"
    n = f"(count({x}) * 10000)"
    return f"(CASE WHEN count({x}) > 0 THEN CAST({_ratio_half_even(s, n)} AS DOUBLE) / 100 + 0.0::DOUBLE END)"


def isum(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS BIGINT)"


_TEXT = ("user_id", "ad_id", "gender", "location", "ad_platform", "ad_category", "ad_type", "device_type", "day_of_week")

BRONZE_SQL = f"""
bronze AS (
  SELECT r.export_file, r.line_no, r.user_id, r.ad_id, r.age, r.gender, r.location, r.ad_platform, r.ad_category,
         r.ad_type, r.device_type, r.day_of_week, r.impressions, r.clicks, r.conversion, r.engagement_score,
         {_r2("r.clicks * coalesce(p.cost_per_click, 1.5::DOUBLE)")} AS amount_spent,
         r.conversion * 50.0::DOUBLE AS conversion_value
  FROM (SELECT export_file, line_no, {", ".join(_null_token(c) for c in _TEXT)}, age, impressions, clicks,
               conversion, engagement_score FROM ad_records) r
  LEFT JOIN platform_rates p ON r.ad_platform = p.ad_platform
)"""

FIRSTS_SQL = """
firsts AS (
  SELECT *, coalesce(age >= 18 AND age <= 100 AND impressions > 0 AND clicks <= impressions AND amount_spent >= 0,
                     false) AS valid,
         count(*) OVER (PARTITION BY user_id, ad_id) AS key_rows
  FROM bronze
  QUALIFY row_number() OVER (PARTITION BY user_id, ad_id ORDER BY export_file, line_no) = 1
)"""

_VALID_NORMALIZED = f"""
valid AS (
  SELECT export_file, line_no, user_id, ad_id, age, upper(gender) AS gender, {_title("location")} AS location,
         {_title("ad_platform")} AS ad_platform, ad_category, ad_type, device_type, day_of_week, impressions, clicks,
         conversion, engagement_score, amount_spent, conversion_value
  FROM firsts WHERE valid
),
kpis AS (
  SELECT *,
    {_r2("CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 100")} AS ctr,
    {_r2("CAST(conversion AS DOUBLE) / CAST(" + _nz("clicks") + " AS DOUBLE) * 100")} AS conversion_rate,
    {_r2("amount_spent / CAST(" + _nz("clicks") + " AS DOUBLE)")} AS cost_per_click,
    {_r2("amount_spent / CAST(" + _nz("conversion") + " AS DOUBLE)")} AS cost_per_conversion,
    {_r2("conversion_value / " + _nz("amount_spent"))} AS roas,
    {_r2("(conversion_value - amount_spent) / " + _nz("amount_spent") + " * 100")} AS roi_percentage,
    {_r2("conversion_value - amount_spent")} AS profit
  FROM valid
),
scored AS (
  SELECT *, {_r2("ctr * 0.3::DOUBLE + conversion_rate * 0.4::DOUBLE + engagement_score * 100 * 0.3::DOUBLE")}
            AS quality_score
  FROM kpis
),
silver AS (
  SELECT *,
    CASE WHEN roi_percentage <= 0 THEN 'Loss' WHEN roi_percentage <= 100 THEN 'Low ROI'
         WHEN roi_percentage <= 300 THEN 'Good ROI' WHEN roi_percentage > 300 THEN 'Excellent ROI' END AS roi_category,
    CASE WHEN quality_score > 0 AND quality_score <= 20 THEN 'Poor' WHEN quality_score > 20 AND quality_score <= 40
         THEN 'Fair' WHEN quality_score > 40 AND quality_score <= 60 THEN 'Good'
         WHEN quality_score > 60 AND quality_score <= 100 THEN 'Excellent' END AS performance_category,
    CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
         WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 55 THEN '46-55'
         WHEN age > 55 AND age <= 100 THEN '56+' END AS age_group,
    CASE WHEN amount_spent > 0 AND amount_spent <= 5 THEN 'Low' WHEN amount_spent > 5 AND amount_spent <= 10
         THEN 'Medium' WHEN amount_spent > 10 AND amount_spent <= 20 THEN 'High'
         WHEN amount_spent > 20 THEN 'Very High' END AS spending_tier
  FROM scored
)"""

SILVER_CTES = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + ",\n" + _VALID_NORMALIZED.strip()


def _with_silver(select: str, extra_ctes: str = "") -> str:
    """A statement over the silver rows, with optional further CTEs (each starting with a comma)."""
    return SILVER_CTES + extra_ctes + "\n" + select


def _rollup(keys: str, measures: str) -> str:
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return _with_silver(f"SELECT {keys}, {measures} FROM silver WHERE {cond} GROUP BY {keys}")


_PLATFORM_MEASURES = f"""count(user_id) AS total_campaigns, {isum("impressions")} AS total_impressions,
    {isum("clicks")} AS total_clicks, {isum("conversion")} AS total_conversions,
    {sum2("amount_spent")} AS total_spend, {sum2("conversion_value")} AS total_revenue,
    {mean2("ctr")} AS avg_ctr, {mean2("conversion_rate")} AS avg_conversion_rate, {mean2("cost_per_click")} AS avg_cpc,
    {mean2("cost_per_conversion")} AS avg_cpa, {mean2("roi_percentage")} AS avg_roi, {mean2("roas")} AS avg_roas,
    {sum2("profit")} AS total_profit, {mean2_fine("engagement_score")} AS avg_engagement,
    {mean2("quality_score")} AS avg_quality_score"""

_PLATFORM_CTES = f""",
p AS (SELECT ad_platform, {_PLATFORM_MEASURES} FROM silver WHERE ad_platform IS NOT NULL GROUP BY ad_platform),
t AS (SELECT sum({_cents("avg_roi")}) AS total_cents FROM p),
platforms AS (
  SELECT p.*,
    CASE WHEN avg_roi > 200 THEN 'Increase Budget +30%' WHEN avg_roi > 100 THEN 'Increase Budget +15%'
         WHEN avg_roi > 50 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%' END AS budget_recommendation,
    CASE WHEN t.total_cents <> 0 AND avg_roi IS NOT NULL
         THEN round_even(avg_roi / (CAST(t.total_cents AS DOUBLE) / 100) * 100 * 10, 0) / 10 + 0.0::DOUBLE END
         AS suggested_budget_allocation_pct
  FROM p, t
),
best AS (
  SELECT ad_platform, avg_roi, budget_recommendation FROM platforms WHERE avg_roi IS NOT NULL
  ORDER BY avg_roi DESC, ad_platform LIMIT 1
)"""

PLATFORM_PERFORMANCE_SQL = _with_silver("SELECT * FROM platforms", _PLATFORM_CTES)
BEST_PLATFORM_SQL = _with_silver("SELECT * FROM best", _PLATFORM_CTES)

AGE_GROUP_PERFORMANCE_SQL = _rollup(
    "age_group",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {sum2("amount_spent")} AS spend,
    {sum2("conversion_value")} AS revenue, {mean2("roi_percentage")} AS avg_roi,
    {mean2("conversion_rate")} AS avg_conversion_rate""",
)
GENDER_PERFORMANCE_SQL = _rollup(
    "gender",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {sum2("amount_spent")} AS spend,
    {sum2("conversion_value")} AS revenue, {mean2("roi_percentage")} AS avg_roi,
    {mean2_fine("engagement_score")} AS avg_engagement""",
)
LOCATION_PERFORMANCE_SQL = _rollup(
    "location",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {sum2("amount_spent")} AS spend,
    {sum2("conversion_value")} AS revenue, {mean2("roi_percentage")} AS avg_roi""",
)
DEVICE_PERFORMANCE_SQL = _rollup(
    "device_type",
    f"""count(user_id) AS campaigns, {isum("clicks")} AS total_clicks, {isum("conversion")} AS total_conversions,
    {sum2("amount_spent")} AS total_spend, {sum2("conversion_value")} AS total_revenue, {mean2("ctr")} AS avg_ctr,
    {mean2("conversion_rate")} AS avg_conversion_rate, {mean2("roi_percentage")} AS avg_roi""",
)
_DAYS_CTE = f""",
days AS (
  SELECT day_of_week, count(user_id) AS campaigns, {isum("clicks")} AS total_clicks,
    {isum("conversion")} AS total_conversions, {sum2("amount_spent")} AS total_spend,
    {sum2("conversion_value")} AS total_revenue, {mean2("roi_percentage")} AS avg_roi,
    {mean2_fine("engagement_score")} AS avg_engagement
  FROM silver WHERE day_of_week IS NOT NULL GROUP BY day_of_week
),
days_ordered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY coalesce(nullif(list_position(
    ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week), 0), 8),
    day_of_week COLLATE "binary") AS BIGINT) AS position
  FROM days
)"""
DAY_OF_WEEK_PERFORMANCE_SQL = _with_silver("SELECT * FROM days_ordered", _DAYS_CTE)
BEST_DAY_SQL = _with_silver(
    "SELECT day_of_week, avg_roi, total_conversions FROM days_ordered WHERE avg_roi IS NOT NULL "
    "ORDER BY avg_roi DESC, position LIMIT 1",
    _DAYS_CTE,
)
CATEGORY_PERFORMANCE_SQL = _rollup(
    "ad_category",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {sum2("amount_spent")} AS spend,
    {sum2("conversion_value")} AS revenue, {mean2("roi_percentage")} AS avg_roi,
    {mean2("quality_score")} AS avg_quality_score""",
)
AD_TYPE_PERFORMANCE_SQL = _rollup(
    "ad_type",
    f"""count(user_id) AS campaigns, {isum("clicks")} AS total_clicks, {isum("conversion")} AS total_conversions,
    {mean2("ctr")} AS avg_ctr, {mean2("conversion_rate")} AS avg_conversion_rate,
    {mean2("roi_percentage")} AS avg_roi""",
)

_BEST_DEMO = """
SELECT 'age_group' AS dimension, age_group AS best_value, avg_roi FROM (
  SELECT * FROM ({age}) WHERE avg_roi IS NOT NULL ORDER BY avg_roi DESC, age_group COLLATE "binary" LIMIT 1)
UNION ALL
SELECT 'gender', gender, avg_roi FROM (
  SELECT * FROM ({gender}) WHERE avg_roi IS NOT NULL ORDER BY avg_roi DESC, gender COLLATE "binary" LIMIT 1)
UNION ALL
SELECT 'location', location, avg_roi FROM (
  SELECT * FROM ({location}) WHERE avg_roi IS NOT NULL ORDER BY avg_roi DESC, location COLLATE "binary" LIMIT 1)
"""


def _segment_select(key: str, measures: str) -> str:
    return f"SELECT {key}, {measures} FROM silver WHERE {key} IS NOT NULL GROUP BY {key}"


BEST_DEMOGRAPHICS_SQL = _with_silver(
    _BEST_DEMO.format(
        age=_segment_select("age_group", f"{mean2('roi_percentage')} AS avg_roi"),
        gender=_segment_select("gender", f"{mean2('roi_percentage')} AS avg_roi"),
        location=_segment_select("location", f"{mean2('roi_percentage')} AS avg_roi"),
    )
)


def _fmt_money(x: str) -> str:
    return f"'$' || format('{{:,.2f}}', {x})"


def _fmt_two(x: str) -> str:
    return f"format('{{:.2f}}', {x})"


EXECUTIVE_SUMMARY_SQL = _with_silver(
    f"""
SELECT metric, value, CAST(position AS BIGINT) AS position FROM (
  SELECT 'Total Campaigns' AS metric, CAST(n AS VARCHAR) AS value, 1 AS position FROM s
  UNION ALL SELECT 'Total Ad Spend', {_fmt_money("spend")}, 2 FROM s
  UNION ALL SELECT 'Total Revenue', {_fmt_money("revenue")}, 3 FROM s
  UNION ALL SELECT 'Total Profit', {_fmt_money("profit")}, 4 FROM s
  UNION ALL SELECT 'Overall ROI %', {_fmt_two("roi")} || '%', 5 FROM s
  UNION ALL SELECT 'Average CTR %', {_fmt_two("ctr")} || '%', 6 FROM s
  UNION ALL SELECT 'Average Conversion Rate %', {_fmt_two("cr")} || '%', 7 FROM s
  UNION ALL SELECT 'Total Conversions', CAST(conversions AS VARCHAR), 8 FROM s
  UNION ALL SELECT 'Cost Per Conversion', '$' || {_fmt_two("cpa")}, 9 FROM s
  UNION ALL SELECT 'Best Performing Platform', (SELECT ad_platform FROM best), 10
  UNION ALL SELECT 'Recommended Action', (SELECT budget_recommendation FROM best), 11
)""",
    _PLATFORM_CTES
    + f""",
s AS (
  SELECT count(*) AS n, {sum2("amount_spent")} AS spend, {sum2("conversion_value")} AS revenue,
    {sum2("profit")} AS profit, {mean2("roi_percentage")} AS roi, {mean2("ctr")} AS ctr,
    {mean2("conversion_rate")} AS cr, {isum("conversion")} AS conversions, {mean2("cost_per_conversion")} AS cpa
  FROM silver
)""",
)

SILVER_SUMMARY_SQL = _with_silver(
    f"""SELECT count(*) AS rows, CAST(28 AS BIGINT) AS data_columns, CAST(12 AS BIGINT) AS columns_added,
  {mean2("roi_percentage")} AS avg_roi, {mean2("ctr")} AS avg_ctr, {mean2("conversion_rate")} AS avg_conversion_rate
FROM silver"""
)

RANK_PLATFORMS_BY_ROI_SQL = _with_silver(
    f"""SELECT ad_platform, mean_roi, CAST(row_number() OVER (ORDER BY mean_roi DESC NULLS LAST,
  ad_platform COLLATE "binary") AS BIGINT) AS position
FROM (SELECT ad_platform, CASE WHEN count(roi_percentage) > 0 THEN CAST(sum({_cents("roi_percentage")}) AS DOUBLE)
  / (CAST(count(roi_percentage) AS DOUBLE) * 100) END AS mean_roi
  FROM silver WHERE ad_platform IS NOT NULL GROUP BY ad_platform)"""
)

CLEANING_AUDIT_SQL = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + """
SELECT rows_in, rows_in - pairs AS duplicate_rows, pairs - kept AS invalid_rows, rows_in - kept AS rows_removed,
       kept AS rows_remaining
FROM (SELECT (SELECT count(*) FROM bronze) AS rows_in, count(*) AS pairs, count(*) FILTER (WHERE valid) AS kept
      FROM firsts)"""

EXPORT_FILE_QUALITY_SQL = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + """
SELECT b.export_file, b.rows_in, b.rows_in - coalesce(f.kept, 0) - coalesce(f.invalid, 0) AS duplicate_rows,
       coalesce(f.invalid, 0) AS invalid_rows, coalesce(f.kept, 0) AS kept_rows
FROM (SELECT export_file, count(*) AS rows_in FROM bronze GROUP BY export_file) b
LEFT JOIN (SELECT export_file, count(*) FILTER (WHERE valid) AS kept, count(*) FILTER (WHERE NOT valid) AS invalid
           FROM firsts GROUP BY export_file) f USING (export_file)"""

BRONZE_TOTALS_SQL = "WITH " + BRONZE_SQL.strip() + f"""
SELECT count(*) AS rows, {isum("impressions")} AS total_impressions, {isum("clicks")} AS total_clicks,
  {isum("conversion")} AS total_conversions, {sum2("amount_spent")} AS total_spend,
  {sum2("conversion_value")} AS total_conversion_value
FROM bronze"""

BRONZE_PLATFORM_BREAKDOWN_SQL = "WITH " + BRONZE_SQL.strip() + f"""
SELECT ad_platform, {sum2("amount_spent")} AS amount_spent, {isum("clicks")} AS clicks,
  {isum("conversion")} AS conversion
FROM bronze WHERE ad_platform IS NOT NULL GROUP BY ad_platform"""

VALIDATION_RULE_FAILURES_SQL = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + """,
flags AS (
  SELECT NOT coalesce(age >= 18, false) AS f1, NOT coalesce(age <= 100, false) AS f2,
         NOT coalesce(impressions > 0, false) AS f3, NOT coalesce(clicks <= impressions, false) AS f4,
         NOT coalesce(amount_spent >= 0, false) AS f5
  FROM firsts
)
SELECT 'age_min' AS rule, CAST(1 AS BIGINT) AS position, count(*) FILTER (WHERE f1) AS failing_rows,
       count(*) FILTER (WHERE f1) AS first_failing_rows FROM flags
UNION ALL SELECT 'age_max', 2, count(*) FILTER (WHERE f2), count(*) FILTER (WHERE f2 AND NOT f1) FROM flags
UNION ALL SELECT 'impressions_positive', 3, count(*) FILTER (WHERE f3),
       count(*) FILTER (WHERE f3 AND NOT f1 AND NOT f2) FROM flags
UNION ALL SELECT 'clicks_within_impressions', 4, count(*) FILTER (WHERE f4),
       count(*) FILTER (WHERE f4 AND NOT f1 AND NOT f2 AND NOT f3) FROM flags
UNION ALL SELECT 'spend_not_negative', 5, count(*) FILTER (WHERE f5),
       count(*) FILTER (WHERE f5 AND NOT f1 AND NOT f2 AND NOT f3 AND NOT f4) FROM flags"""

USER_LEVEL_SUMMARY_SQL = _with_silver(
    f"""SELECT user_id, count(*) AS ads, count(DISTINCT ad_platform) AS platforms, {isum("clicks")} AS total_clicks,
  {isum("conversion")} AS total_conversions, {sum2("amount_spent")} AS total_spend,
  {sum2("conversion_value")} AS total_revenue, {sum2("profit")} AS total_profit
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id"""
)

AD_LEVEL_PERFORMANCE_SQL = _with_silver(
    f"""SELECT ad_id, count(*) AS campaigns, count(DISTINCT user_id) AS users, count(DISTINCT ad_platform) AS platforms,
  {isum("impressions")} AS total_impressions, {isum("clicks")} AS total_clicks,
  {isum("conversion")} AS total_conversions, {sum2("amount_spent")} AS total_spend,
  {sum2("conversion_value")} AS total_revenue, {sum2("profit")} AS total_profit,
  {mean2("roi_percentage")} AS avg_roi
FROM silver WHERE ad_id IS NOT NULL GROUP BY ad_id"""
)

USER_REACH_BY_PLATFORM_SQL = _with_silver(
    """SELECT ad_platform, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads
FROM silver WHERE ad_platform IS NOT NULL GROUP BY ad_platform"""
)


def _mix(group: str, category: str) -> str:
    return _with_silver(
        f"""SELECT {group}, {category}, rows, round_even(CAST(rows AS DOUBLE) / total * 100 * 100, 0) / 100
  + 0.0::DOUBLE AS share_pct
FROM (SELECT {group}, {category}, count(*) AS rows, sum(count(*)) OVER (PARTITION BY {group}) AS total
      FROM silver WHERE {group} IS NOT NULL GROUP BY {group}, {category})"""
    )


ROI_CATEGORY_MIX_BY_PLATFORM_SQL = _mix("ad_platform", "roi_category")
PERFORMANCE_CATEGORY_MIX_BY_PLATFORM_SQL = _mix("ad_platform", "performance_category")

SPENDING_TIER_MIX_BY_DEVICE_SQL = _with_silver(
    f"""SELECT device_type, spending_tier, count(*) AS rows, {sum2("amount_spent")} AS total_spend,
  {mean2("roi_percentage")} AS avg_roi
FROM silver WHERE device_type IS NOT NULL GROUP BY device_type, spending_tier"""
)

PLATFORM_BY_AGE_GROUP_PERFORMANCE_SQL = _rollup(
    "ad_platform, age_group",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {sum2("amount_spent")} AS spend,
    {sum2("conversion_value")} AS revenue, {mean2("roi_percentage")} AS avg_roi""",
)
PLATFORM_BY_DEVICE_PERFORMANCE_SQL = _rollup(
    "ad_platform, device_type",
    f"""count(user_id) AS campaigns, {isum("clicks")} AS total_clicks, {sum2("amount_spent")} AS total_spend,
    {mean2("ctr")} AS avg_ctr, {mean2("roi_percentage")} AS avg_roi""",
)
AGE_GENDER_PERFORMANCE_SQL = _rollup(
    "age_group, gender",
    f"""count(user_id) AS campaigns, {isum("conversion")} AS conversions, {mean2("roi_percentage")} AS avg_roi,
    {mean2_fine("engagement_score")} AS avg_engagement""",
)

_WEEKDAY_COLUMNS = ", ".join(
    mean2(f"CASE WHEN day_of_week = '{d}' THEN roi_percentage END") + f" AS {d.lower()}"
    for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
)
PLATFORM_WEEKDAY_ROI_PIVOT_SQL = _with_silver(
    f"SELECT ad_platform, {_WEEKDAY_COLUMNS} FROM silver WHERE ad_platform IS NOT NULL GROUP BY ad_platform"
)

_SEGMENT_MEASURES = f"""count(user_id) AS campaigns, {sum2("amount_spent")} AS total_spend,
  {sum2("conversion_value")} AS total_revenue, {mean2("roi_percentage")} AS avg_roi"""
SEGMENT_GROUPING_SETS_SQL = _with_silver(
    f"""SELECT 'ad_platform' AS dimension, ad_platform AS segment, {_SEGMENT_MEASURES} FROM silver
  WHERE ad_platform IS NOT NULL GROUP BY ad_platform
UNION ALL SELECT 'device_type', device_type, {_SEGMENT_MEASURES} FROM silver
  WHERE device_type IS NOT NULL GROUP BY device_type
UNION ALL SELECT 'age_group', age_group, {_SEGMENT_MEASURES} FROM silver WHERE age_group IS NOT NULL GROUP BY age_group
UNION ALL SELECT 'all', NULL, {_SEGMENT_MEASURES} FROM silver"""
)

TOP_USERS_BY_CONVERSIONS_SQL = _with_silver(
    f"""SELECT CAST(row_number() OVER (ORDER BY total_conversions DESC, user_id COLLATE "binary") AS BIGINT) AS rank,
  user_id, total_conversions, total_spend
FROM (SELECT user_id, {isum("conversion")} AS total_conversions, {sum2("amount_spent")} AS total_spend
      FROM silver WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 100"""
)

TOP_ADS_PER_PLATFORM_SQL = _with_silver(
    f"""SELECT ad_platform, CAST(row_number() OVER (PARTITION BY ad_platform ORDER BY total_profit DESC,
  ad_id COLLATE "binary") AS BIGINT) AS rank, ad_id, total_profit, campaigns
FROM (SELECT ad_platform, ad_id, {sum2("profit")} AS total_profit, count(*) AS campaigns
      FROM silver WHERE ad_platform IS NOT NULL AND ad_id IS NOT NULL GROUP BY ad_platform, ad_id)
QUALIFY rank <= 10"""
)

KPI_ANOMALIES_SQL = _with_silver(
    """SELECT user_id, ad_id, 'conversions_exceed_clicks' AS anomaly, roi_percentage, quality_score FROM silver
  WHERE conversion > clicks
UNION ALL SELECT user_id, ad_id, 'quality_above_100', roi_percentage, quality_score FROM silver
  WHERE quality_score > 100
UNION ALL SELECT user_id, ad_id, 'engagement_out_of_range', roi_percentage, quality_score FROM silver
  WHERE engagement_score < 0 OR engagement_score > 1
UNION ALL SELECT user_id, ad_id, 'revenue_without_spend', roi_percentage, quality_score FROM silver
  WHERE amount_spent = 0 AND conversion_value > 0"""
)

DEDUP_KEEP_FIRST_SQL = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + """
SELECT * EXCLUDE (valid, key_rows) FROM firsts"""

FILTER_VALID_ROWS_SQL = "WITH " + BRONZE_SQL.strip() + ",\n" + FIRSTS_SQL.strip() + """
SELECT * EXCLUDE (valid, key_rows) FROM firsts WHERE valid"""

REFINE_BRONZE_TO_SILVER_SQL = _with_silver("SELECT * FROM silver")

DERIVE_KPIS_SQL = _with_silver(
    "SELECT user_id, ad_id, ctr, conversion_rate, cost_per_click, cost_per_conversion, roas, roi_percentage, profit, "
    "quality_score FROM silver"
)
DERIVE_LABELS_SQL = _with_silver(
    "SELECT user_id, ad_id, roi_category, performance_category, age_group, spending_tier FROM silver"
)

INGEST_RAW_TO_BRONZE_SQL = "WITH " + BRONZE_SQL.strip() + "\nSELECT * FROM bronze"

# Query name → statement.
STATEMENTS = {
    "gold_platform_performance": PLATFORM_PERFORMANCE_SQL,
    "build_gold_layer": PLATFORM_PERFORMANCE_SQL,
    "best_platform": BEST_PLATFORM_SQL,
    "gold_age_group_performance": AGE_GROUP_PERFORMANCE_SQL,
    "gold_gender_performance": GENDER_PERFORMANCE_SQL,
    "gold_location_performance": LOCATION_PERFORMANCE_SQL,
    "gold_device_performance": DEVICE_PERFORMANCE_SQL,
    "gold_day_of_week_performance": DAY_OF_WEEK_PERFORMANCE_SQL,
    "gold_category_performance": CATEGORY_PERFORMANCE_SQL,
    "gold_ad_type_performance": AD_TYPE_PERFORMANCE_SQL,
    "gold_executive_summary": EXECUTIVE_SUMMARY_SQL,
    "best_day": BEST_DAY_SQL,
    "best_demographics": BEST_DEMOGRAPHICS_SQL,
    "silver_summary": SILVER_SUMMARY_SQL,
    "rank_platforms_by_roi": RANK_PLATFORMS_BY_ROI_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "export_file_quality": EXPORT_FILE_QUALITY_SQL,
    "bronze_totals": BRONZE_TOTALS_SQL,
    "bronze_platform_breakdown": BRONZE_PLATFORM_BREAKDOWN_SQL,
    "validation_rule_failures": VALIDATION_RULE_FAILURES_SQL,
    "user_level_summary": USER_LEVEL_SUMMARY_SQL,
    "ad_level_performance": AD_LEVEL_PERFORMANCE_SQL,
    "user_reach_by_platform": USER_REACH_BY_PLATFORM_SQL,
    "roi_category_mix_by_platform": ROI_CATEGORY_MIX_BY_PLATFORM_SQL,
    "performance_category_mix_by_platform": PERFORMANCE_CATEGORY_MIX_BY_PLATFORM_SQL,
    "spending_tier_mix_by_device": SPENDING_TIER_MIX_BY_DEVICE_SQL,
    "platform_by_age_group_performance": PLATFORM_BY_AGE_GROUP_PERFORMANCE_SQL,
    "platform_by_device_performance": PLATFORM_BY_DEVICE_PERFORMANCE_SQL,
    "age_gender_performance": AGE_GENDER_PERFORMANCE_SQL,
    "platform_weekday_roi_pivot": PLATFORM_WEEKDAY_ROI_PIVOT_SQL,
    "segment_grouping_sets": SEGMENT_GROUPING_SETS_SQL,
    "top_users_by_conversions": TOP_USERS_BY_CONVERSIONS_SQL,
    "top_ads_per_platform": TOP_ADS_PER_PLATFORM_SQL,
    "kpi_anomalies": KPI_ANOMALIES_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "filter_valid_rows": FILTER_VALID_ROWS_SQL,
    "refine_bronze_to_silver": REFINE_BRONZE_TO_SILVER_SQL,
    "derive_kpis": DERIVE_KPIS_SQL,
    "derive_labels": DERIVE_LABELS_SQL,
    "ingest_raw_to_bronze": INGEST_RAW_TO_BRONZE_SQL,
    "write_layer_snapshot": INGEST_RAW_TO_BRONZE_SQL,
}


# Raw-drop profiles and quality ---------------------------------------------------------------

RAW_CTE = "WITH raw AS (SELECT export_file, line_no, " + ", ".join(_null_token(c) for c in _TEXT) + (
    ", age, impressions, clicks, conversion, engagement_score FROM ad_records)"
)

NORMALIZE_TEXT_SQL = RAW_CTE + f""",
cells AS (
  SELECT 'gender' AS column_name, gender AS raw_value FROM raw
  UNION ALL SELECT 'location', location FROM raw
  UNION ALL SELECT 'ad_platform', ad_platform FROM raw
)
SELECT column_name, raw_value,
  CASE WHEN column_name = 'gender' THEN upper(raw_value) ELSE {_title("raw_value")} END AS normalized_value,
  count(*) AS rows
FROM cells WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value"""

BRONZE_DISTINCT_PLATFORMS_SQL = RAW_CTE + """,
firsts AS (
  SELECT ad_platform, export_file, line_no FROM raw
  QUALIFY row_number() OVER (PARTITION BY ad_platform ORDER BY export_file, line_no) = 1
)
SELECT ad_platform, CAST(row_number() OVER (ORDER BY export_file, line_no) AS BIGINT) AS position FROM firsts"""

DEFAULT_PRICED_ROWS_SQL = "WITH " + BRONZE_SQL.strip() + f""",
card AS (SELECT ad_platform AS card_platform, cost_per_click, {_title("ad_platform")} AS t FROM platform_rates)
SELECT b.ad_platform, c.card_platform, count(*) AS rows, {isum("b.clicks")} AS total_clicks,
  {sum2("b.amount_spent")} AS spend_at_default, {sum2(_r2("b.clicks * c.cost_per_click"))} AS spend_at_card
FROM bronze b JOIN card c ON {_title("b.ad_platform")} = c.t
WHERE b.ad_platform IS NOT NULL AND b.ad_platform NOT IN (SELECT ad_platform FROM platform_rates)
GROUP BY b.ad_platform, c.card_platform"""

_CENSUS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM ad_records" for c in _TEXT
)
NULL_TOKEN_CENSUS_SQL = f"""
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value IN ({_TOKENS})) AS token_values,
  count(*) FILTER (WHERE value IS NOT NULL AND regexp_matches(value, '^[ \\t]|[ \\t]$')) AS padded_values,
  count(DISTINCT value) FILTER (WHERE value NOT IN ({_TOKENS})) AS distinct_values
FROM ({_CENSUS}) GROUP BY column_name"""

_AD_TYPES = (
    ("user_id", "string"), ("ad_id", "string"), ("age", "bigint"), ("gender", "string"), ("location", "string"),
    ("ad_platform", "string"), ("ad_category", "string"), ("ad_type", "string"), ("device_type", "string"),
    ("day_of_week", "string"), ("impressions", "bigint"), ("clicks", "bigint"), ("conversion", "bigint"),
    ("engagement_score", "double"),
)
PROFILE_RAW_COLUMNS_SQL = RAW_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS BIGINT) AS position, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing FROM raw"
    for i, (c, t) in enumerate(_AD_TYPES, start=1)
)

PREVIEW_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY export_file, line_no) AS BIGINT) AS position, *
FROM (SELECT * FROM ad_records ORDER BY export_file, line_no LIMIT 5)"""

_AD_COLS = ", ".join(c for c, _ in _AD_TYPES)
EXACT_DUPLICATE_ROWS_SQL = RAW_CTE + f"""
SELECT {_AD_COLS}, count(*) AS copies, count(DISTINCT export_file) AS drops
FROM raw GROUP BY ALL HAVING count(*) > 1"""

_COMPARED = [c for c, _ in _AD_TYPES if c not in ("user_id", "ad_id")]
CROSS_FILE_DUPLICATES_SQL = RAW_CTE + f"""
SELECT user_id, ad_id, count(DISTINCT export_file) AS files, count(*) AS rows,
  arg_min(export_file, (export_file, line_no)) AS first_file,
  count(DISTINCT ({", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in _COMPARED)})) > 1 AS differing
FROM raw WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
GROUP BY user_id, ad_id HAVING count(DISTINCT export_file) >= 2"""

AD_ROW_SKEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, ad_id) AS BIGINT) AS rank, ad_id, rows,
  round_even(CAST(rows AS DOUBLE) / (SELECT count(*) FROM ad_records) * 100 * 100, 0) / 100 + 0.0::DOUBLE
  AS share_pct
FROM (SELECT ad_id, count(*) AS rows FROM ad_records WHERE ad_id IS NOT NULL GROUP BY ad_id)
QUALIFY rank <= 10"""

REJECTED_ROWS_QUARANTINE_SQL = "WITH " + BRONZE_SQL.strip() + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY export_file, line_no) AS rn FROM bronze
)
SELECT export_file, line_no, user_id, ad_id,
  CASE WHEN rn > 1 THEN 'duplicate'
       WHEN NOT coalesce(age >= 18 AND age <= 100, false) THEN 'age'
       WHEN NOT coalesce(impressions > 0, false) THEN 'impressions'
       WHEN NOT coalesce(clicks <= impressions, false) THEN 'clicks'
       ELSE 'spend' END AS reason
FROM ranked
WHERE rn > 1 OR NOT coalesce(age >= 18 AND age <= 100 AND impressions > 0 AND clicks <= impressions
                             AND amount_spent >= 0, false)"""

# Storage listing -----------------------------------------------------------------------------

SNAPSHOT_INVENTORY_SQL = """
SELECT split_part(object_key, '/', 1) AS folder, count(*) AS objects,
  count(*) FILTER (WHERE suffix(object_key, '.csv')) AS csv_objects,
  count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
  CAST(min(modified_at) AS TIMESTAMP) AS oldest_modified_at, CAST(max(modified_at) AS TIMESTAMP) AS newest_modified_at
FROM object_listing GROUP BY 1"""

_PREFIXES = ["raw/", "landing/", "bronze/", "silver/"] + [
    f"gold/{t}/" for t in (
        "platform_performance", "age_group_performance", "gender_performance", "location_performance",
        "device_performance", "day_of_week_performance", "category_performance", "ad_type_performance",
        "executive_summary",
    )
]
PICK_LATEST_SNAPSHOT_SQL = f"""
WITH prefixes AS (SELECT unnest([{", ".join(f"'{p}'" for p in _PREFIXES)}]) AS prefix),
c AS (
  SELECT p.prefix, o.object_key, CAST(o.modified_at AS TIMESTAMP) AS modified_at
  FROM prefixes p JOIN object_listing o
    ON starts_with(o.object_key, p.prefix) AND o.object_key <> p.prefix
  WHERE suffix(o.object_key, '.csv') AND o.size_bytes > 0
)
SELECT p.prefix, CAST(count(c.object_key) AS BIGINT) AS candidates,
  arg_max(c.object_key, (c.modified_at, c.object_key)) AS object_key, max(c.modified_at) AS modified_at
FROM prefixes p LEFT JOIN c USING (prefix) GROUP BY p.prefix"""

LATE_DROPS_REPORT_SQL = """
WITH drops AS (
  SELECT object_key, regexp_extract(object_key, '^(raw|landing)/', 1) AS folder,
    try_strptime(regexp_extract(object_key, '_(\\d{8}_\\d{6})\\.csv$', 1), '%Y%m%d_%H%M%S') AS name_stamp,
    CAST(modified_at AS TIMESTAMP) AS modified_at
  FROM object_listing WHERE regexp_matches(object_key, '^(raw|landing)/[^/]*_\\d{8}_\\d{6}\\.csv$')
)
SELECT d.object_key, d.name_stamp, d.modified_at,
  (epoch_us(d.modified_at) - epoch_us(d.name_stamp)) / 3600000000.0 AS delay_hours,
  (SELECT count(*) FROM drops o WHERE o.folder = d.folder AND o.name_stamp > d.name_stamp
     AND o.modified_at < d.modified_at) AS overtaken_by
FROM drops d WHERE d.name_stamp IS NOT NULL
  AND (epoch_us(d.modified_at) - epoch_us(d.name_stamp)) / 3600000000.0 > 24"""

# Partner CSV lines ---------------------------------------------------------------------------

_EXPECTED = ("user_id", "ad_id", "age", "gender", "location", "ad_platform", "ad_category", "ad_type", "device_type",
             "day_of_week", "impressions", "clicks", "conversion", "engagement_score")
_EXPECTED_LIST = "[" + ", ".join(f"'{c}'" for c in _EXPECTED) + "]"
CSV_SCHEMA_DRIFT_SQL = f"""
WITH h AS (
  SELECT file_name, regexp_replace(line, '\\r$', '') AS l FROM export_lines WHERE line_no = 1
), n AS (
  SELECT file_name, starts_with(l, chr(65279)) AS has_bom,
    string_split(CASE WHEN starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END, ',') AS names
  FROM h
)
SELECT file_name, CAST(len(names) AS BIGINT) AS header_fields,
  list_filter({_EXPECTED_LIST}, lambda x: NOT list_contains(names, x)) AS missing,
  list_filter(names, lambda x: NOT list_contains({_EXPECTED_LIST}, x)) AS extra,
  list_filter(names, lambda x: list_contains({_EXPECTED_LIST}, x))
    <> list_filter({_EXPECTED_LIST}, lambda x: list_contains(names, x)) AS reordered,
  has_bom
FROM n"""

_FIELD_RE = ',("(?:[^"]|"")*"|[^,]*)'
_UNQUOTE = (
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND suffix(f, '\"') "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"
)
_SPLIT_LINES = f"""
WITH heads AS (
  SELECT file_name, list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\\r$', ''),
    '^' || chr(65279), ''), '{_FIELD_RE}', 1), {_UNQUOTE}) AS names
  FROM export_lines WHERE line_no = 1
), data AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM export_lines WHERE line_no > 1
), split AS (
  SELECT d.file_name, d.line_no, d.line, h.names,
    list_transform(regexp_extract_all(',' || d.text, '{_FIELD_RE}', 1), {_UNQUOTE}) AS fields
  FROM data d JOIN heads h USING (file_name) WHERE d.text <> ''
)"""

MALFORMED_LINES_QUARANTINE_SQL = _SPLIT_LINES + """
SELECT file_name, line_no, CAST(len(names) AS BIGINT) AS expected_fields, CAST(len(fields) AS BIGINT) AS found_fields,
  line
FROM split WHERE len(fields) <> len(names)"""


def _bound(c: str, kind: str) -> str:
    raw = f"(CASE WHEN list_position(names, '{c}') > 0 THEN fields[list_position(names, '{c}')] END)"
    val = f"(CASE WHEN {raw} IN ({_TOKENS}) THEN NULL ELSE {raw} END)"
    if kind == "bigint":
        return (f"CASE WHEN regexp_full_match({val}, '-?[0-9]+(\\.0+)?') "
                f"THEN TRY_CAST(regexp_extract({val}, '^(-?[0-9]+)', 1) AS BIGINT) END AS {c}")
    if kind == "double":
        return f"TRY_CAST({val} AS DOUBLE) AS {c}"
    return f"{val} AS {c}"


PARSE_PARTNER_CSV_DROPS_SQL = _SPLIT_LINES + "\nSELECT file_name, line_no, " + ", ".join(
    _bound(c, k) for c, k in _AD_TYPES
) + "\nFROM split WHERE len(fields) = len(names)"

STATEMENTS.update(
    {
        "normalize_text": NORMALIZE_TEXT_SQL,
        "bronze_distinct_platforms": BRONZE_DISTINCT_PLATFORMS_SQL,
        "default_priced_rows": DEFAULT_PRICED_ROWS_SQL,
        "null_token_census": NULL_TOKEN_CENSUS_SQL,
        "profile_raw_columns": PROFILE_RAW_COLUMNS_SQL,
        "preview_head": PREVIEW_HEAD_SQL,
        "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
        "cross_file_duplicates": CROSS_FILE_DUPLICATES_SQL,
        "ad_row_skew": AD_ROW_SKEW_SQL,
        "rejected_rows_quarantine": REJECTED_ROWS_QUARANTINE_SQL,
        "snapshot_inventory": SNAPSHOT_INVENTORY_SQL,
        "pick_latest_snapshot": PICK_LATEST_SNAPSHOT_SQL,
        "late_drops_report": LATE_DROPS_REPORT_SQL,
        "csv_schema_drift": CSV_SCHEMA_DRIFT_SQL,
        "malformed_lines_quarantine": MALFORMED_LINES_QUARANTINE_SQL,
        "parse_partner_csv_drops": PARSE_PARTNER_CSV_DROPS_SQL,
    }
)

PLATFORM_ROI_BY_DROP_SQL = _rollup(
    "ad_platform, export_file",
    f"count(user_id) AS campaigns, {sum2('amount_spent')} AS total_spend, {mean2('roi_percentage')} AS avg_roi",
)

LOCATION_ALIAS_GROUPS_SQL = f"""
WITH n AS ({NORMALIZE_TEXT_SQL}),
l AS (SELECT normalized_value AS location, raw_value, rows FROM n WHERE column_name = 'location'),
c AS (SELECT location, count(*) AS spellings FROM l GROUP BY location HAVING count(*) > 1)
SELECT l.location, l.raw_value, l.rows, c.spellings FROM l JOIN c USING (location)"""

STATEMENTS.update(
    {"platform_roi_by_drop": PLATFORM_ROI_BY_DROP_SQL, "location_alias_groups": LOCATION_ALIAS_GROUPS_SQL}
)

_RECONCILED_KEYS = (
    ("platform_performance", "ad_platform"), ("age_group_performance", "age_group"),
    ("gender_performance", "gender"), ("location_performance", "location"),
    ("device_performance", "device_type"), ("day_of_week_performance", "day_of_week"),
    ("category_performance", "ad_category"), ("ad_type_performance", "ad_type"),
)
GOLD_RECONCILIATION_SQL = _with_silver(
    " UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(DISTINCT {k}) AS segments,
  count(user_id) FILTER (WHERE {k} IS NOT NULL) AS campaigns_in_segments,
  count(user_id) FILTER (WHERE {k} IS NULL) AS null_key_campaigns, count(user_id) AS all_campaigns,
  count(user_id) FILTER (WHERE {k} IS NOT NULL) + count(user_id) FILTER (WHERE {k} IS NULL) = count(user_id)
    AS balanced
FROM silver"""
        for t, k in _RECONCILED_KEYS
    )
)

RESUME_POINT_PER_RUN_SQL = r"""
WITH runs AS (
  SELECT regexp_extract(object_key, '^bronze/raw_campaigns_(\d{8}_\d{6})\.csv$', 1) AS run_stamp,
         size_bytes > 0 AS bronze_ok, modified_at AS bronze_at
  FROM object_listing WHERE regexp_matches(object_key, '^bronze/raw_campaigns_\d{8}_\d{6}\.csv$')
), silver AS (
  SELECT regexp_extract(object_key, '^silver/clean_campaigns_(\d{8}_\d{6})\.csv$', 1) AS run_stamp,
         bool_or(size_bytes > 0) AS silver_ok, min(modified_at) AS silver_at
  FROM object_listing WHERE regexp_matches(object_key, '^silver/clean_campaigns_\d{8}_\d{6}\.csv$') GROUP BY 1
), markers AS (
  SELECT DISTINCT regexp_extract(object_key, '^gold/_SUCCESS_(\d{8}_\d{6})$', 1) AS run_stamp
  FROM object_listing WHERE regexp_matches(object_key, '^gold/_SUCCESS_\d{8}_\d{6}$')
), gold AS (
  SELECT regexp_extract(object_key, '^gold/([^/]+)/([^/]+)_\d{8}_\d{6}\.csv$', 1) AS tbl,
         regexp_extract(object_key, '^gold/([^/]+)/([^/]+)_\d{8}_\d{6}\.csv$', 2) AS file_tbl, modified_at AS t
  FROM object_listing
  WHERE regexp_matches(object_key, '^gold/([^/]+)/([^/]+)_\d{8}_\d{6}\.csv$') AND size_bytes > 0
), ordered AS (
  SELECT run_stamp, bronze_at,
         lead(bronze_at) OVER (ORDER BY bronze_at, run_stamp) AS next_at
  FROM runs
), owned AS (
  SELECT o.run_stamp, count(DISTINCT g.tbl) AS gold_tables
  FROM ordered o JOIN silver s USING (run_stamp) JOIN gold g
    ON g.tbl = g.file_tbl AND g.t >= s.silver_at AND (o.next_at IS NULL OR g.t < o.next_at)
  GROUP BY o.run_stamp
)
SELECT r.run_stamp, r.bronze_ok, coalesce(s.silver_ok, false) AS silver_ok,
  CAST(coalesce(w.gold_tables, 0) AS BIGINT) AS gold_tables, m.run_stamp IS NOT NULL AS success_marker,
  CASE WHEN NOT r.bronze_ok THEN 'bronze' WHEN NOT coalesce(s.silver_ok, false) THEN 'silver'
       WHEN coalesce(w.gold_tables, 0) < 9 THEN 'gold' ELSE 'done' END AS resume_from
FROM runs r LEFT JOIN silver s USING (run_stamp) LEFT JOIN owned w USING (run_stamp)
LEFT JOIN markers m USING (run_stamp)"""

STATEMENTS.update({"gold_reconciliation": GOLD_RECONCILIATION_SQL, "resume_point_per_run": RESUME_POINT_PER_RUN_SQL})

# Served tables: the gold rows read back with their serving types ------------------------------

_D2, _D4, _D1 = "DECIMAL(18,2)", "DECIMAL(18,4)", "DECIMAL(18,1)"

SQL_PLATFORM_ALL_SQL = _with_silver(
    f"""SELECT ad_platform, total_campaigns, total_impressions, total_clicks, total_conversions,
  CAST(total_spend AS {_D2}) AS total_spend, CAST(total_revenue AS {_D2}) AS total_revenue,
  CAST(avg_ctr AS {_D2}) AS avg_ctr, CAST(avg_conversion_rate AS {_D2}) AS avg_conversion_rate,
  CAST(avg_cpc AS {_D2}) AS avg_cpc, CAST(avg_cpa AS {_D2}) AS avg_cpa, CAST(avg_roi AS {_D2}) AS avg_roi,
  CAST(avg_roas AS {_D2}) AS avg_roas, CAST(total_profit AS {_D2}) AS total_profit,
  CAST(avg_engagement AS {_D4}) AS avg_engagement, CAST(avg_quality_score AS {_D2}) AS avg_quality_score,
  budget_recommendation, CAST(suggested_budget_allocation_pct AS {_D1}) AS suggested_budget_allocation_pct
FROM platforms""",
    _PLATFORM_CTES,
)

SQL_PLATFORM_RECOMMENDATIONS_SQL = _with_silver(
    f"SELECT ad_platform, CAST(avg_roi AS {_D2}) AS avg_roi, budget_recommendation FROM platforms", _PLATFORM_CTES
)


def _ranked_sql(key: str, extra: str = "") -> str:
    return _with_silver(
        f"""SELECT {key}, {extra}CAST(avg_roi AS {_D2}) AS avg_roi,
  CAST(row_number() OVER (ORDER BY avg_roi DESC NULLS LAST, {key} COLLATE "binary") AS BIGINT) AS position
FROM (SELECT {key}, {isum("conversion")} AS total_conversions, {mean2("roi_percentage")} AS avg_roi
      FROM silver WHERE {key} IS NOT NULL GROUP BY {key})"""
    )


SQL_DEVICES_BY_ROI_SQL = _ranked_sql("device_type")
SQL_DAYS_BY_ROI_SQL = _ranked_sql("day_of_week", "total_conversions, ")
SQL_AGES_BY_ROI_SQL = _ranked_sql("age_group")
SQL_EXECUTIVE_SUMMARY_SQL = f"SELECT metric, value FROM ({EXECUTIVE_SUMMARY_SQL})"

STATEMENTS.update(
    {
        "sql_platform_all": SQL_PLATFORM_ALL_SQL,
        "sql_platform_recommendations": SQL_PLATFORM_RECOMMENDATIONS_SQL,
        "sql_devices_by_roi": SQL_DEVICES_BY_ROI_SQL,
        "sql_days_by_roi": SQL_DAYS_BY_ROI_SQL,
        "sql_ages_by_roi": SQL_AGES_BY_ROI_SQL,
        "sql_executive_summary": SQL_EXECUTIVE_SUMMARY_SQL,
        "run_all_layers": EXECUTIVE_SUMMARY_SQL,
    }
)
