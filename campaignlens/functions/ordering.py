"""Global row numbering without a single-partition window.

Rows are range-partitioned on the order, sorted within each partition and
numbered locally; per-partition counts (one row per partition, a bound known
in advance) give each partition its offset.  No task ever holds more than its
own range, so the numbering scales with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from campaignlens.functions.lineage import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """The rows in ranges of ``order``, with ``_pid``, the number of a row's range, and ``_row``, its place there.

    They are stored in this form.  Ranges come from a sample of the rows, and one that is drawn again for the
    offsets would cut elsewhere than the one for the numbering.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return cut_lineage(ranged.withColumns({"_pid": F.spark_partition_id(), "_row": row}))


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order of the rows."""
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        ranged.join(F.broadcast(_offsets(sizes, "_rows")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_pid", "_row", "_offset")
    )


def _offsets(per_partition: DataFrame, value: str) -> DataFrame:
    """Exclusive prefix over partitions of a per-partition value (one row per partition)."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select("_pid", F.coalesce(F.sum(value).over(before), F.lit(0)).alias("_offset"))


def running_sum(df: DataFrame, order: list[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` along the total order ``order``."""
    ranged = _ranged(df, order, partitions)
    upto = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(upto))
    totals = local.groupBy("_pid").agg(F.sum(value).alias("_total"))
    return (
        local.join(F.broadcast(_offsets(totals, "_total")), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_row", "_local", "_offset")
    )


def carry_forward(df: DataFrame, order: list[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row along the total order ``order``."""
    ranged = _ranged(df, order, partitions)
    upto = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(upto))
    lasts = local.groupBy("_pid").agg(F.max_by("_local", F.struct(*order)).alias("_last"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_pid", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (
        local.join(F.broadcast(carried), "_pid")
        .withColumn(name, F.coalesce("_local", "_carried"))
        .drop("_pid", "_row", "_local", "_carried")
    )
