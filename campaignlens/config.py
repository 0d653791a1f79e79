"""Business constants of the ad-analytics jobs.

These values decide computed results, so they are kept in one place and passed
as defaults; a caller can override any of them per job.
"""

from __future__ import annotations

# Text values that the raw exports use for "missing"; matched exactly (no trim, case counts).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Cost per click charged when a platform has no exact row in the rate card.
DEFAULT_COST_PER_CLICK = 1.50

# Revenue booked per conversion, in dollars.
CONVERSION_VALUE = 50.0

# The fourteen ad columns of a raw export, in export order, with their types.
AD_COLUMNS = (
    ("user_id", "string"),
    ("ad_id", "string"),
    ("age", "bigint"),
    ("gender", "string"),
    ("location", "string"),
    ("ad_platform", "string"),
    ("ad_category", "string"),
    ("ad_type", "string"),
    ("device_type", "string"),
    ("day_of_week", "string"),
    ("impressions", "bigint"),
    ("clicks", "bigint"),
    ("conversion", "bigint"),
    ("engagement_score", "double"),
)
AD_COLUMN_NAMES = tuple(name for name, _ in AD_COLUMNS)
TEXT_AD_COLUMNS = tuple(name for name, kind in AD_COLUMNS if kind == "string")
NUMERIC_AD_COLUMNS = tuple(name for name, kind in AD_COLUMNS if kind != "string")

# Bookkeeping columns that carry drop order: the drop's object key and the line in it.
ORDER_COLUMNS = ("export_file", "line_no")

# Where a drop comes from, in stores that hold both; own rows come before partner rows.
SOURCE_COLUMN = "source"
OWN_SOURCE, PARTNER_SOURCE = "own", "partner"

# Key of one campaign after cleaning.
CAMPAIGN_KEY = ("user_id", "ad_id")

PRICED_COLUMNS = ("amount_spent", "conversion_value")
KPI_COLUMNS = (
    "ctr",
    "conversion_rate",
    "cost_per_click",
    "cost_per_conversion",
    "roas",
    "roi_percentage",
    "profit",
    "quality_score",
)
LABEL_COLUMNS = ("roi_category", "performance_category", "age_group", "spending_tier")

# Quality score blend: weights of CTR, conversion rate and engagement (engagement is scaled by 100 first).
QUALITY_WEIGHTS = (0.3, 0.4, 0.3)

# Right-closed bins (lower bound exclusive, upper bound inclusive); None is unbounded.
ROI_BINS = ((None, 0.0, "Loss"), (0.0, 100.0, "Low ROI"), (100.0, 300.0, "Good ROI"), (300.0, None, "Excellent ROI"))
PERFORMANCE_BINS = ((0.0, 20.0, "Poor"), (20.0, 40.0, "Fair"), (40.0, 60.0, "Good"), (60.0, 100.0, "Excellent"))
AGE_BINS = ((0, 25, "18-25"), (25, 35, "26-35"), (35, 45, "36-45"), (45, 55, "46-55"), (55, 100, "56+"))
SPEND_BINS = ((0.0, 5.0, "Low"), (5.0, 10.0, "Medium"), (10.0, 20.0, "High"), (20.0, None, "Very High"))

# Budget advice on the rounded average ROI: (exclusive lower threshold, advice); the last entry is the fallback.
BUDGET_RULES = ((200.0, "Increase Budget +30%"), (100.0, "Increase Budget +15%"), (50.0, "Maintain Budget"))
BUDGET_FALLBACK = "Reduce Budget -20%"
# What each advice does to a platform's spend.
RECOMMENDED_SPEND = {
    "Increase Budget +30%": 1.30,
    "Increase Budget +15%": 1.15,
    "Maintain Budget": 1.00,
    "Reduce Budget -20%": 0.80,
}

# Calendar order of weekday names used by the weekday table.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Validation rules applied after de-duplication, in order: (name, SQL predicate that a valid row satisfies).
VALIDATION_RULES = (
    ("age_min", "age >= 18"),
    ("age_max", "age <= 100"),
    ("impressions_positive", "impressions > 0"),
    ("clicks_within_impressions", "clicks <= impressions"),
    ("spend_not_negative", "amount_spent >= 0"),
)

# The nine gold tables, in the order the gold job writes them.
GOLD_TABLES = (
    "platform_performance",
    "age_group_performance",
    "gender_performance",
    "location_performance",
    "device_performance",
    "day_of_week_performance",
    "category_performance",
    "ad_type_performance",
    "executive_summary",
)

# Labels of the executive summary rows, in order.
SUMMARY_METRICS = (
    "Total Campaigns",
    "Total Ad Spend",
    "Total Revenue",
    "Total Profit",
    "Overall ROI %",
    "Average CTR %",
    "Average Conversion Rate %",
    "Total Conversions",
    "Cost Per Conversion",
    "Best Performing Platform",
    "Recommended Action",
)

# Layer snapshot names: <layer>/<name>_<YYYYMMDD_HHMMSS>.
BRONZE_NAME = "raw_campaigns"
SILVER_NAME = "clean_campaigns"
REJECTED_NAME = "rejected_campaigns"
