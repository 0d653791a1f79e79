"""Per-row marketing KPIs and business labels of silver rows.

Arithmetic is on doubles, left to right, in the same form the business rules
state it, because rounding of the results depends on operand order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import (
    AGE_BINS,
    PERFORMANCE_BINS,
    QUALITY_WEIGHTS,
    ROI_BINS,
    SPEND_BINS,
)
from campaignlens.functions import cut, nz, r2


def add_kpis(df: DataFrame, weights=QUALITY_WEIGHTS) -> DataFrame:
    """CTR, conversion rate, CPC, CPA, ROAS, ROI %, profit and the quality score."""
    clicks, impressions, conversion = F.col("clicks"), F.col("impressions"), F.col("conversion")
    spent, value = F.col("amount_spent"), F.col("conversion_value")
    w_ctr, w_conv, w_eng = weights
    df = df.withColumns(
        {
            # Validation guarantees impressions > 0; try_divide keeps unvalidated rows from failing the job.
            "ctr": r2(F.try_divide(clicks.cast("double"), impressions.cast("double")) * 100.0),
            "conversion_rate": r2(conversion.cast("double") / nz(clicks).cast("double") * 100.0),
            "cost_per_click": r2(spent / nz(clicks).cast("double")),
            "cost_per_conversion": r2(spent / nz(conversion).cast("double")),
            "roas": r2(value / nz(spent)),
            "roi_percentage": r2((value - spent) / nz(spent) * 100.0),
            "profit": r2(value - spent),
        }
    )
    # The quality score blends the already rounded CTR and conversion rate.
    return df.withColumn(
        "quality_score",
        r2(
            F.col("ctr") * F.lit(w_ctr)
            + F.col("conversion_rate") * F.lit(w_conv)
            + F.col("engagement_score") * F.lit(100.0) * F.lit(w_eng)
        ),
    )


def add_labels(df: DataFrame) -> DataFrame:
    """ROI category, performance category, age group and spending tier (right-closed bins)."""
    return df.withColumns(
        {
            "roi_category": cut("roi_percentage", ROI_BINS),
            "performance_category": cut("quality_score", PERFORMANCE_BINS),
            "age_group": cut("age", AGE_BINS),
            "spending_tier": cut("amount_spent", SPEND_BINS),
        }
    )
