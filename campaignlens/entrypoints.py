"""Every query of the library as a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``.  Queries that land
snapshots write under the storage root of the session (see
:func:`campaignlens.plans.storage.storage_root`), in a folder of their own.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.operators import bronze as B
from campaignlens.operators import cleaning as C
from campaignlens.operators import drivers as DR
from campaignlens.operators import gold as G
from campaignlens.operators.kpis import add_kpis, add_labels
from campaignlens.operators.silver import to_silver
from campaignlens.operators import insights as I
from campaignlens.operators import partners as PA
from campaignlens.operators import profile as P
from campaignlens.operators import quality as Q
from campaignlens.operators import replay as RP
from campaignlens.sources import listing as L
from campaignlens.sources import partner_csv as CSV
from campaignlens.sources.tables import read_export_lines, read_gold_history, read_object_listing
from campaignlens.plans import layers as LY
from campaignlens.plans import refresh as RF
from campaignlens.plans import serving as SV
from campaignlens.plans import storage as ST
from campaignlens.functions.lineage import cut_lineage
from campaignlens.sources.tables import (
    map_missing_tokens,
    read_ad_records,
    read_platform_rates,
)


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drop rows priced as bronze (not written)."""
    return B.to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from all drops (not written)."""
    return to_silver(bronze_rows(spark, data_dir))


def shared_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every gold segment, stored once for queries that derive several tables."""
    return cut_lineage(G.all_segments(silver_rows(spark, data_dir)))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with missing-value tokens as nulls, not priced."""
    return map_missing_tokens(read_ad_records(spark, data_dir))


# Bronze reports -------------------------------------------------------------------------------

def bronze_totals(spark, data_dir):
    return B.bronze_totals(bronze_rows(spark, data_dir))


def bronze_distinct_platforms(spark, data_dir):
    return B.bronze_distinct_platforms(raw_rows(spark, data_dir))


def bronze_platform_breakdown(spark, data_dir):
    return B.bronze_platform_breakdown(bronze_rows(spark, data_dir))


def default_priced_rows(spark, data_dir):
    return B.default_priced_rows(bronze_rows(spark, data_dir), read_platform_rates(spark, data_dir))


# Cleaning -------------------------------------------------------------------------------------

def dedup_keep_first(spark, data_dir):
    return C.dedup_keep_first(bronze_rows(spark, data_dir))


def filter_valid_rows(spark, data_dir):
    return C.filter_valid_rows(C.dedup_keep_first(bronze_rows(spark, data_dir)))


def normalize_text(spark, data_dir):
    return C.normalize_text(raw_rows(spark, data_dir))


def cleaning_audit(spark, data_dir):
    return C.cleaning_audit(C.first_rows(bronze_rows(spark, data_dir)))


def validation_rule_failures(spark, data_dir):
    return C.validation_rule_failures(C.dedup_keep_first(bronze_rows(spark, data_dir)))


def rejected_rows_quarantine(spark, data_dir):
    return C.rejected_rows(bronze_rows(spark, data_dir)).select(
        "export_file", "line_no", "user_id", "ad_id", "reason"
    )


def export_file_quality(spark, data_dir):
    return C.export_file_quality(bronze_rows(spark, data_dir))


def derive_kpis(spark, data_dir):
    valid = C.filter_valid_rows(C.dedup_keep_first(bronze_rows(spark, data_dir)))
    return add_kpis(valid).select(
        "user_id", "ad_id", "ctr", "conversion_rate", "cost_per_click", "cost_per_conversion",
        "roas", "roi_percentage", "profit", "quality_score",
    )


def derive_labels(spark, data_dir):
    valid = C.filter_valid_rows(C.dedup_keep_first(bronze_rows(spark, data_dir)))
    return add_labels(add_kpis(valid)).select(
        "user_id", "ad_id", "roi_category", "performance_category", "age_group", "spending_tier"
    )


# Gold ----------------------------------------------------------------------------------------

def gold_platform_performance(spark, data_dir):
    return G.platform_performance(silver_rows(spark, data_dir))


def gold_age_group_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "age_group_performance")


def gold_gender_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "gender_performance")


def gold_location_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "location_performance")


def gold_device_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "device_performance")


def gold_day_of_week_performance(spark, data_dir):
    return G.day_of_week_performance(silver_rows(spark, data_dir))


def gold_category_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "category_performance")


def gold_ad_type_performance(spark, data_dir):
    return G.segment_table(silver_rows(spark, data_dir), "ad_type_performance")


def gold_executive_summary(spark, data_dir):
    return G.executive_summary(silver_rows(spark, data_dir))


def best_platform(spark, data_dir):
    return G.best_platform(G.platform_performance(silver_rows(spark, data_dir)))


def best_demographics(spark, data_dir):
    return G.best_demographics_from_silver(silver_rows(spark, data_dir))


def best_day(spark, data_dir):
    return G.best_day(G.day_of_week_performance(silver_rows(spark, data_dir)))


# Silver insights ------------------------------------------------------------------------------



def silver_summary(spark, data_dir):
    return I.silver_summary(silver_rows(spark, data_dir))


def rank_platforms_by_roi(spark, data_dir):
    return I.rank_platforms_by_roi(silver_rows(spark, data_dir))


def gold_reconciliation(spark, data_dir):
    return I.gold_reconciliation(shared_segments(spark, data_dir))


def gold_key_insights(spark, data_dir):
    return I.gold_key_insights(shared_segments(spark, data_dir))


def budget_shift_plan(spark, data_dir):
    return I.budget_shift_plan(G.platform_performance(silver_rows(spark, data_dir)))


def platform_audience_overlap(spark, data_dir):
    return I.platform_audience_overlap(silver_rows(spark, data_dir))


def platform_advice_history(spark, data_dir):
    return I.platform_advice_history(read_gold_history(spark, data_dir))


def budget_advice_confidence(spark, data_dir):
    return I.budget_advice_confidence(silver_rows(spark, data_dir))


def conversion_drivers(spark, data_dir):
    return DR.conversion_drivers(silver_rows(spark, data_dir))


def kpi_anomalies(spark, data_dir):
    return I.kpi_anomalies(silver_rows(spark, data_dir))


def roi_category_mix_by_platform(spark, data_dir):
    return I.category_mix(silver_rows(spark, data_dir), "ad_platform", "roi_category")


def performance_category_mix_by_platform(spark, data_dir):
    return I.category_mix(silver_rows(spark, data_dir), "ad_platform", "performance_category")


def spending_tier_mix_by_device(spark, data_dir):
    return I.spending_tier_mix_by_device(silver_rows(spark, data_dir))


def platform_by_age_group_performance(spark, data_dir):
    return I.platform_by_age_group_performance(silver_rows(spark, data_dir))


def platform_by_device_performance(spark, data_dir):
    return I.platform_by_device_performance(silver_rows(spark, data_dir))


def age_gender_performance(spark, data_dir):
    return I.age_gender_performance(silver_rows(spark, data_dir))


def platform_weekday_roi_pivot(spark, data_dir):
    return I.platform_weekday_roi_pivot(silver_rows(spark, data_dir))


def segment_grouping_sets(spark, data_dir):
    return I.segment_grouping_sets(silver_rows(spark, data_dir))


def ad_level_performance(spark, data_dir):
    return I.ad_level_performance(silver_rows(spark, data_dir))


def user_level_summary(spark, data_dir):
    return I.user_level_summary(silver_rows(spark, data_dir))


def top_users_by_conversions(spark, data_dir):
    return I.top_users_by_conversions(I.user_level_summary(silver_rows(spark, data_dir)))


def top_ads_per_platform(spark, data_dir):
    return I.top_ads_per_platform(silver_rows(spark, data_dir))


def user_reach_by_platform(spark, data_dir):
    return I.user_reach_by_platform(silver_rows(spark, data_dir))


def approx_user_reach_by_platform(spark, data_dir):
    return I.approx_user_reach_by_platform(silver_rows(spark, data_dir))


def approx_kpi_quantiles_by_platform(spark, data_dir):
    return I.approx_kpi_quantiles_by_platform(silver_rows(spark, data_dir))


def platform_roi_by_drop(spark, data_dir):
    return I.platform_roi_by_drop(silver_rows(spark, data_dir))


def device_alias_groups(spark, data_dir):
    return I.device_alias_groups(raw_rows(spark, data_dir))


def gold_snapshot_diff(spark, data_dir):
    return I.gold_snapshot_diff(read_gold_history(spark, data_dir))


def location_alias_groups(spark, data_dir):
    return I.location_alias_groups(C.normalize_text(raw_rows(spark, data_dir)))


# Raw profiles and quality --------------------------------------------------------------------

def profile_raw_columns(spark, data_dir):
    return P.profile_raw_columns(raw_rows(spark, data_dir))


def profile_describe(spark, data_dir):
    return P.profile_describe(read_ad_records(spark, data_dir))


def profile_describe_approx(spark, data_dir):
    return P.profile_describe_approx(read_ad_records(spark, data_dir))


def null_token_census(spark, data_dir):
    return P.null_token_census(read_ad_records(spark, data_dir))


def preview_head(spark, data_dir):
    return P.preview_head(read_ad_records(spark, data_dir))


def exact_duplicate_rows(spark, data_dir):
    return Q.exact_duplicate_rows(raw_rows(spark, data_dir))


def cross_file_duplicates(spark, data_dir):
    return Q.cross_file_duplicates(raw_rows(spark, data_dir))


def ad_row_skew(spark, data_dir):
    return Q.ad_row_skew(read_ad_records(spark, data_dir))


# Storage listing -----------------------------------------------------------------------------

def pick_latest_snapshot(spark, data_dir):
    return L.pick_latest_snapshot(read_object_listing(spark, data_dir))


def snapshot_inventory(spark, data_dir):
    return L.snapshot_inventory(read_object_listing(spark, data_dir))


def late_drops_report(spark, data_dir):
    return L.late_drops_report(read_object_listing(spark, data_dir))


def resume_point_per_run(spark, data_dir):
    return L.resume_point_per_run(read_object_listing(spark, data_dir))


def clean_up_old_snapshots(spark, data_dir):
    return L.kept_snapshots(read_object_listing(spark, data_dir))


# Partner CSV drops ---------------------------------------------------------------------------

def parse_partner_csv_drops(spark, data_dir):
    """Land the parsed rows, with their extra columns, and the quarantined lines; return the rows."""
    landed = CSV.land_partner_drops(read_export_lines(spark, data_dir), ST.fresh_store(spark), ST.run_stamp())
    return ST.read_snapshot(spark, landed["parsed"]).drop("extra_fields")


def malformed_lines_quarantine(spark, data_dir):
    return CSV.malformed_lines(read_export_lines(spark, data_dir))


def infer_partner_column_types(spark, data_dir):
    return CSV.infer_column_types(read_export_lines(spark, data_dir))


def partner_discrepancies(spark, data_dir):
    parsed = CSV.parse_partner_lines(read_export_lines(spark, data_dir)).withColumnRenamed("file_name", "export_file")
    return PA.partner_discrepancies(bronze_rows(spark, data_dir), B.price(parsed, read_platform_rates(spark, data_dir)))


def csv_schema_drift(spark, data_dir):
    return CSV.csv_schema_drift(read_export_lines(spark, data_dir))


# Layer jobs and serving ----------------------------------------------------------------------



def ingest_raw_to_bronze(spark, data_dir):
    """Land a bronze snapshot in a fresh store and return the rows read back from it."""
    root, stamp = ST.fresh_store(spark), ST.run_stamp()
    report = LY.ingest_raw_to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root, stamp)
    return ST.read_snapshot(spark, report.path)


def write_layer_snapshot(spark, data_dir):
    """Write bronze rows as a stamped snapshot and read that snapshot alone back."""
    root, stamp = ST.fresh_store(spark), ST.run_stamp()
    path = ST.write_snapshot(bronze_rows(spark, data_dir), root, "bronze", "raw_campaigns", stamp)
    return ST.read_snapshot(spark, path)


def refine_bronze_to_silver(spark, data_dir):
    root, stamp = ST.fresh_store(spark), ST.run_stamp()
    LY.ingest_raw_to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root, stamp)
    report = LY.refine_bronze_to_silver(spark, root, stamp)
    return ST.read_snapshot(spark, report.path)


def build_gold_layer(spark, data_dir):
    root, stamp = ST.fresh_store(spark), ST.run_stamp()
    LY.ingest_raw_to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root, stamp)
    LY.refine_bronze_to_silver(spark, root, stamp)
    return LY.build_gold_layer(spark, root, stamp).tables["platform_performance"]


def refresh_with_partner_drops(spark, data_dir):
    """A refresh of own and partner drops together; returns the platform table and the partners' part in it."""
    root, stamp = ST.fresh_store(spark), ST.run_stamp()
    reports = RF.run_all_layers(spark, read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root, stamp,
                                database=None, partner_lines=read_export_lines(spark, data_dir))
    silver = ST.read_snapshot(spark, reports["silver"].path)
    return PA.with_partner_campaigns(reports["gold"].tables["platform_performance"], silver).select(
        "ad_platform", "total_campaigns", "partner_campaigns", "total_spend", "total_revenue", "total_profit", "avg_roi",
        "budget_recommendation", "suggested_budget_allocation_pct",
    )


def reprice_layers(spark, data_dir):
    """Two refreshes into one store, the second with letter case ignored in pricing, and their platform tables
    side by side."""
    root, raw, rates = ST.fresh_store(spark), read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir)
    now, sides = datetime.now(timezone.utc), []
    for side, card, at in (("old", rates, now), ("new", B.rates_ignoring_case(raw, rates), now + timedelta(seconds=1))):
        table = RF.run_all_layers(spark, raw, card, root, ST.run_stamp(at), database=None)["gold"].tables["platform_performance"]
        names = {"total_spend": "spend", "avg_roi": "avg_roi", "budget_recommendation": "recommendation", "suggested_budget_allocation_pct": "allocation_pct"}
        sides.append(table.select("ad_platform", *[F.col(c).alias(f"{side}_{name}") for c, name in names.items()]))
    columns = [f"{side}_{name}" for name in names.values() for side in ("old", "new")]
    return sides[0].join(sides[1], "ad_platform", "full").select("ad_platform", *columns)


def replay_platform_advice(spark, data_dir):
    landings = read_object_listing(spark, data_dir).select(F.col("object_key").alias("export_file"), F.col("modified_at").alias("as_of"))
    return RP.replay_platform_advice(bronze_rows(spark, data_dir), landings)


def _served(spark, data_dir, table):
    """Build and serve the one gold table that a SELECT reads, apart from the tables that refreshes serve;
    returns the database name."""
    built = G.gold_table(silver_rows(spark, data_dir), table)
    folder = LY.write_gold_table(built, ST.fresh_store(spark), table, ST.run_stamp())
    SV.serve_folders(spark, {table: folder}, SV.PREVIEWS)
    return SV.PREVIEWS


def serve_gold_tables(spark, data_dir):
    root = ST.fresh_store(spark)
    return RF.run_all_layers(spark, read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root)[
        "served"
    ]


def run_all_layers(spark, data_dir):
    root = ST.fresh_store(spark)
    RF.run_all_layers(spark, read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir), root)
    return SV.served_executive_summary(spark)


def sql_platform_all(spark, data_dir):
    return SV.sql_platform_all(spark, _served(spark, data_dir, "platform_performance"))


def sql_platform_recommendations(spark, data_dir):
    return SV.sql_platform_recommendations(spark, _served(spark, data_dir, "platform_performance"))


def sql_devices_by_roi(spark, data_dir):
    return SV.sql_devices_by_roi(spark, _served(spark, data_dir, "device_performance"))


def sql_days_by_roi(spark, data_dir):
    return SV.sql_days_by_roi(spark, _served(spark, data_dir, "day_of_week_performance"))


def sql_ages_by_roi(spark, data_dir):
    return SV.sql_ages_by_roi(spark, _served(spark, data_dir, "age_group_performance"))


def sql_executive_summary(spark, data_dir):
    return SV.sql_executive_summary(spark, _served(spark, data_dir, "executive_summary"))
