"""Hand-made ad rows that sit on every rule's edge, with their worked answers.

All values are made up for the tests.
"""

from __future__ import annotations

from campaignlens.sources.tables import AD_RECORDS_SCHEMA

# (line_no, user_id, ad_id, age, ad_platform, impressions, clicks, conversion, engagement_score)
EDGE_ROWS = [
    (1, "U1", "A1", 18, "Facebook", 10, 2, 1, 0.5),
    (2, "U1", "A1", 30, "Instagram", 10, 5, 0, 0.5),
    (3, "U3", "A1", 25, "Instagram", 8, 0, 0, 0.0),
    (4, "U4", "A1", 26, "Instagram", 5, 0, 1, 0.2),
    (5, "U5", "A1", 35, "LinkedIn", 32, 1, 0, 0.1),
    (6, "U6", "A1", 45, "facebook", 20, 10, 1, 0.8),
    (7, "U7", "A1", 55, "TikTok", 1, 1, 2, 1.0),
    (8, "U8", "A1", 56, "Twitter", 40, 20, 0, None),
    (9, "U9", "A1", 100, "Snapchat", 50, 50, 3, 0.4),
    (10, "U10", "A1", 17, "Facebook", 10, 1, 0, 0.5),
    (11, "U10", "A1", 30, "Facebook", 10, 1, 0, 0.5),
    (12, "U12", "A1", 101, "Facebook", 10, 1, 0, 0.5),
    (13, "U13", "A1", 30, "Facebook", 0, 0, 0, 0.5),
    (14, "U14", "A1", 30, "Facebook", 3, 4, 0, 0.5),
    (15, "U15", "A1", 30, "Facebook", 3, -1, 0, 0.5),
    (16, "U16", "A1", None, "Facebook", 10, 1, 0, 0.5),
]

# line_no → amount_spent, ctr, conversion_rate, cost_per_click, cost_per_conversion, roas, roi_percentage,
# profit, quality_score, roi_category, performance_category, age_group, spending_tier
EXPECTED_SILVER = {
    1: (3.44, 20, 50, 1.72, 3.44, 14.53, 1353.49, 46.56, 41, "Excellent ROI", "Good", "18-25", "Low"),
    3: (0, 0, 0, 0, 0, 0, 0, 0, 0, "Loss", None, "18-25", None),
    4: (0, 0, 100, 0, 0, 50, 5000, 50, 46, "Excellent ROI", "Good", "26-35", None),
    5: (5.26, 3.12, 0, 5.26, 5.26, 0, -100, -5.26, 3.94, "Loss", "Poor", "26-35", "Medium"),
    6: (15, 50, 10, 1.5, 15, 3.33, 233.33, 35, 43, "Good ROI", "Good", "36-45", "High"),
    7: (1.5, 100, 200, 1.5, 0.75, 66.67, 6566.67, 98.5, 140, "Excellent ROI", None, "46-55", "Low"),
    8: (7.6, 50, 0, 0.38, 7.6, 0, -100, -7.6, None, "Loss", None, "56+", "Medium"),
    9: (75, 100, 6, 1.5, 25, 2, 100, 75, 44.4, "Low ROI", "Good", "56+", "Very High"),
}

# ad_platform → total_campaigns, total_spend, avg_roi, budget_recommendation, suggested_budget_allocation_pct
EXPECTED_PLATFORMS = {
    "Facebook": (2, 18.44, 793.41, "Increase Budget +30%", 8.1),
    "Instagram": (2, 0.0, 2500.0, "Increase Budget +30%", 25.6),
    "Linkedin": (1, 5.26, -100.0, "Reduce Budget -20%", -1.0),
    "Snapchat": (1, 75.0, 100.0, "Maintain Budget", 1.0),
    "Tiktok": (1, 1.5, 6566.67, "Increase Budget +30%", 67.3),
    "Twitter": (1, 7.6, -100.0, "Reduce Budget -20%", -1.0),
}

EXPECTED_SUMMARY = [
    "8", "$107.80", "$400.00", "$292.20", "1631.69%", "40.39%", "45.75%", "8", "$7.13", "Tiktok",
    "Increase Budget +30%",
]


def edge_frame(spark, export_file: str = "raw/ad_export_20260101_000000.csv"):
    rows = [
        (export_file, line, user, ad, age, "m", "usa", platform, "Food, Drink", "Image", "Mobile", "Monday",
         impressions, clicks, conversion, engagement)
        for line, user, ad, age, platform, impressions, clicks, conversion, engagement in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, AD_RECORDS_SCHEMA)


def rate_card(spark):
    # The rate card of the business rules: dollars per click by exact platform name.
    return spark.createDataFrame(
        [("Facebook", 1.72), ("Instagram", 1.20), ("Twitter", 0.38), ("LinkedIn", 5.26)],
        "ad_platform string, cost_per_click double",
    )
