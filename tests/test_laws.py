"""Laws the cleaning and gold jobs keep whatever the data: counts add up, keys are unique,
results do not depend on partitioning or storage order."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaignlens.operators import cleaning as C
from campaignlens.operators import gold as G
from campaignlens.operators import insights as I
from campaignlens.operators.bronze import to_bronze
from campaignlens.operators.silver import to_silver
from campaignlens.sources.tables import read_ad_records, read_platform_rates


def _bronze(spark, data_dir):
    return to_bronze(read_ad_records(spark, data_dir), read_platform_rates(spark, data_dir))


def test_audit_laws(spark, odd_dir):
    bronze = _bronze(spark, odd_dir)
    audit = C.cleaning_audit(C.first_rows(bronze)).collect()[0]
    assert audit["rows_in"] == bronze.count()
    assert audit["rows_in"] == audit["rows_removed"] + audit["rows_remaining"]
    assert audit["rows_removed"] == audit["duplicate_rows"] + audit["invalid_rows"]
    assert C.rejected_rows(bronze).count() == audit["rows_removed"]
    quality = C.export_file_quality(bronze).agg(
        F.sum("rows_in"), F.sum("duplicate_rows"), F.sum("invalid_rows"), F.sum("kept_rows")
    ).collect()[0]
    assert tuple(quality) == (audit["rows_in"], audit["duplicate_rows"], audit["invalid_rows"], audit["rows_remaining"])
    failures = C.validation_rule_failures(C.dedup_keep_first(bronze)).agg(F.sum("first_failing_rows")).collect()[0][0]
    assert failures == audit["invalid_rows"]


def test_silver_keys_unique_and_valid(spark, odd_dir):
    silver = to_silver(_bronze(spark, odd_dir))
    assert silver.count() == silver.select("user_id", "ad_id").distinct().count()
    bad = silver.where(
        ~((F.col("age").between(18, 100)) & (F.col("impressions") > 0) & (F.col("clicks") <= F.col("impressions"))
          & (F.col("amount_spent") >= 0))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    bronze = _bronze(spark, odd_dir)
    shuffled = bronze.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(5))
    a = G.platform_performance(to_silver(bronze)).collect()
    b = G.platform_performance(to_silver(shuffled)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    first_a = C.dedup_keep_first(bronze).collect()
    first_b = C.dedup_keep_first(shuffled).collect()
    assert sorted(map(repr, first_a)) == sorted(map(repr, first_b))


def test_reconciliation_balanced(spark, odd_dir):
    rows = I.gold_reconciliation(G.all_segments(to_silver(_bronze(spark, odd_dir)))).collect()
    assert len(rows) == 8 and all(r["balanced"] for r in rows)


def test_invalid_first_row_hides_later_valid_row(spark):
    from tests.edge_rows import edge_frame, rate_card

    silver = to_silver(to_bronze(edge_frame(spark), rate_card(spark)))
    assert silver.where(F.col("user_id") == "U10").count() == 0


def test_normalized_values_are_fixed_points(spark, odd_dir):
    from campaignlens.functions import title_case

    norm = C.normalize_text(read_ad_records(spark, odd_dir))
    again = norm.where(F.col("column_name") != "gender").select(
        "normalized_value", title_case("normalized_value").alias("twice")
    )
    assert again.where(F.col("normalized_value") != F.col("twice")).count() == 0


def test_cleaning_is_idempotent(spark, odd_dir):
    from campaignlens.operators.bronze import BRONZE_COLUMNS

    silver = to_silver(_bronze(spark, odd_dir))
    again = to_silver(silver.select(*BRONZE_COLUMNS))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, silver.collect()))
