"""Gapless numbers within groups of any size.

Rows of a group are dealt over buckets and numbered there; the bucket sizes of a group give each
bucket its first number.  No task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.lineage import cut_lineage


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name`` = 0, 1, ... within each value of ``group``.  ``order`` lists enough columns that
    rows equal in all of them are interchangeable.  The input is computed once and stored."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = cut_lineage(df).withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")
    )
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        bucketed.withColumn("_local", local)
        .join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
        .withColumn(name, F.col("_first") + F.col("_local"))
        .drop("_bucket", "_group", "_of", "_first", "_local")
    )
