"""campaignlens: social-media advertising analytics on Spark.

Raw ad export drops are priced (bronze), de-duplicated, validated and enriched
with marketing KPIs (silver), and rolled up into budget-advice tables (gold)
that are served through Spark SQL.  Every job is a lazy DataFrame plan; the
only Python that runs per row is none at all.
"""

__all__ = ["config"]
