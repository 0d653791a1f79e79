"""Own and partner drops side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import CAMPAIGN_KEY, PARTNER_SOURCE, SOURCE_COLUMN
from campaignlens.operators.cleaning import dedup_keep_first

FIGURES = ("impressions", "clicks", "conversion")


def with_partner_campaigns(platforms: DataFrame, silver: DataFrame) -> DataFrame:
    """Add to a platform table how many of its campaigns come from partner rows."""
    partner = silver.where(F.col(SOURCE_COLUMN) == PARTNER_SOURCE).groupBy("ad_platform").agg(F.count("user_id").alias("_n"))
    return platforms.join(partner, "ad_platform", "left").withColumn("partner_campaigns", F.coalesce("_n", F.lit(0).cast("long"))).drop("_n")


def partner_discrepancies(own: DataFrame, partner: DataFrame) -> DataFrame:
    """Pairs of user and ad for which the first own and the first partner row report different figures.

    Both inputs are priced rows with ``export_file`` and ``line_no``; a null figure equals a null only.
    """
    def firsts(rows: DataFrame, prefix: str, file: str, line: str) -> DataFrame:
        figures = {**{c: f"{prefix}_{c}" for c in FIGURES}, "amount_spent": f"{prefix}_spend", "export_file": file, "line_no": line}
        paired = rows.select(*CAMPAIGN_KEY, *figures).where(F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
        return dedup_keep_first(paired).withColumnsRenamed(figures)

    both = firsts(own, "own", "export_file", "export_line_no").join(firsts(partner, "partner", "partner_file", "partner_line_no"), list(CAMPAIGN_KEY))
    same = F.lit(True)
    for c in FIGURES:
        same = same & F.col(f"own_{c}").eqNullSafe(F.col(f"partner_{c}"))
    sides = [f"{side}_{c}" for c in (*FIGURES, "spend") for side in ("own", "partner")]
    return both.where(~same).select(*CAMPAIGN_KEY, "export_file", "export_line_no", "partner_file", "partner_line_no", *sides)
