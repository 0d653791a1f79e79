"""Profiles of the raw drop set: schema and missing values, numeric summaries,
missing-value token census and a preview in drop order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.ordering import running_sum
from campaignlens.functions.rounding import FINE
from campaignlens.config import AD_COLUMNS, MISSING_TOKENS, NUMERIC_AD_COLUMNS, ORDER_COLUMNS, TEXT_AD_COLUMNS, AD_COLUMN_NAMES


def _stack(df: DataFrame, rows: list[str], columns: str) -> DataFrame:
    return df.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) as ({columns})")


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Position, type, row count and missing values of each of the 14 ad columns (one pass)."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in AD_COLUMN_NAMES],
    )
    rows = [f"'{name}', {i}L, '{kind}', _rows, m_{name}" for i, (name, kind) in enumerate(AD_COLUMNS, start=1)]
    return _stack(counts, rows, "column_name, position, data_type, rows, missing")


QUARTILES = (0.25, 0.5, 0.75)


def _describe_aggs(c: str):
    x = F.col(c).cast("double")
    # The mean divides an exact sum (integers, or decimals for fractional columns), so it does
    # not depend on how rows are split into partitions.
    exact = F.col(c) if dict(AD_COLUMNS)[c] == "bigint" else F.col(c).cast(FINE)
    mean = F.when(F.count(x) > 0, F.sum(exact).cast("double") / F.count(x))
    return [
        F.count(x).alias(f"n_{c}"),
        mean.alias(f"mean_{c}"),
        F.stddev_samp(x).alias(f"std_{c}"),
        F.min(x).alias(f"min_{c}"),
        F.max(x).alias(f"max_{c}"),
    ]


def _describe(raw: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Summaries joined with ``column_name``, ``p25``, ``p50`` and ``p75``."""
    stats = raw.agg(*[a for c in NUMERIC_AD_COLUMNS for a in _describe_aggs(c)])
    rows = [f"'{c}', n_{c}, mean_{c}, std_{c}, min_{c}, max_{c}" for c in NUMERIC_AD_COLUMNS]
    out = _stack(stats, rows, "column_name, value_count, mean, std, min, max").join(quartiles, "column_name", "left")
    # Sample standard deviation is undefined below two values; nothing is defined with none.
    std = F.when(F.col("value_count") >= 2, F.col("std")).alias("std")
    return out.select("column_name", "value_count", "mean", std, "min", "p25", "p50", "p75", "max")


def exact_quartiles(raw: DataFrame) -> DataFrame:
    """Interpolated quartiles per numeric column from the ranks of its different values, which are spread
    over all tasks: the counts of equal values are summed up along (column, value)."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in NUMERIC_AD_COLUMNS
    ]))
    counts = (
        raw.select(cells.alias("c")).select("c.*").where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = running_sum(counts, [F.col("column_name"), F.col("value")], "n", "upto")
    sizes = ranked.groupBy("column_name").agg(F.min(F.col("upto") - F.col("n")).alias("before"), F.sum("n").alias("size"))
    # One row per numeric column.
    placed = ranked.join(F.broadcast(sizes), "column_name").withColumn("upto", F.col("upto") - F.col("before"))
    aggs = [F.any_value("size").alias("size")]
    for i, q in enumerate(QUARTILES):
        at = (F.col("size") - 1) * q
        aggs.append(F.min(F.when(F.col("upto") > F.floor(at), F.col("value"))).alias(f"low_{i}"))
        aggs.append(F.min(F.when(F.col("upto") > F.ceil(at), F.col("value"))).alias(f"high_{i}"))

    def between(i: int, q: float):
        at = (F.col("size") - 1) * q
        share = at - F.floor(at)
        low, high = F.col(f"low_{i}"), F.col(f"high_{i}")
        return F.when(low == high, low).otherwise(low * (1 - share) + high * share)

    found = placed.groupBy("column_name").agg(*aggs)
    return found.select("column_name", *[between(i, q).alias(f"p{q * 100:.0f}") for i, q in enumerate(QUARTILES)])


def profile_describe(raw: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    return _describe(raw, exact_quartiles(raw))


def profile_describe_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`profile_describe` with quartiles from bounded-memory sketches (rank error ~1/accuracy)."""
    sketches = raw.agg(*[
        F.percentile_approx(F.col(c).cast("double"), F.array(*map(F.lit, QUARTILES)), accuracy).alias(f"q_{c}")
        for c in NUMERIC_AD_COLUMNS
    ])
    rows = [f"'{c}', q_{c}[0], q_{c}[1], q_{c}[2]" for c in NUMERIC_AD_COLUMNS]
    return _describe(raw, _stack(sketches, rows, "column_name, p25, p50, p75"))


def null_token_census(stored: DataFrame) -> DataFrame:
    """Per text column of the drops as stored: nulls, missing-value tokens, padded values and
    distinct real values.  Distinct values are counted by a (column, value) aggregate, so no
    task holds a column's whole value set."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_AD_COLUMNS])
    )
    cells = stored.select(pairs.alias("p")).select("p.column_name", "p.value")
    is_token = F.col("value").isin(*MISSING_TOKENS)
    padded = F.col("value").rlike(r"^[ \t]|[ \t]$")
    # Pre-aggregate per (column, value): repeated values collapse on the map side.
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum(F.when(is_token, F.col("_n"))), F.lit(0)).cast("long").alias("token_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & padded, F.col("_n"))), F.lit(0)).cast("long").alias(
            "padded_values"
        ),
        F.count_if(F.col("value").isNotNull() & ~is_token).alias("distinct_values"),
    )


def preview_head(stored: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in drop order (a top-k, not a sort of everything), numbered from 1."""
    order = [F.col(c) for c in ORDER_COLUMNS]
    head = stored.orderBy(*order).limit(n)
    # Identical copies share (export_file, line_no); positions among them are interchangeable.
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *ORDER_COLUMNS, *AD_COLUMN_NAMES
    )
