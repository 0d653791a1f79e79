"""Silver cleaning: keep-first de-duplication, validation, text standardisation and
the audit, quarantine and per-drop quality reports built on them.

Keep-first takes ``row_number() = 1`` over (user_id, ad_id) ordered by (export_file,
line_no).  The rows are shuffled by key first and sorted only then, in partitions that
Spark sizes by what was shuffled.  Few rows repeat a key, so sorting each input partition
to drop some of them earlier would spill nearly all rows to disk.  Unused columns are
pruned below the window.  The reports only need each key's first position and validity,
which a partial + final aggregate of a narrow struct gives, together with the key's row count.

All rows of a key meet, also for the quarantine.  A task passes through them in order, so a
key with many rows takes time, not memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import CAMPAIGN_KEY, ORDER_COLUMNS, SOURCE_COLUMN, VALIDATION_RULES
from campaignlens.functions import title_case
from campaignlens.operators.bronze import BRONZE_COLUMNS


def rule_passes(predicate: str) -> Column:
    """True when the row satisfies the rule; a null operand fails it."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def is_valid(rules=VALIDATION_RULES) -> Column:
    cond = F.lit(True)
    for _, predicate in rules:
        cond = cond & rule_passes(predicate)
    return cond


def first_failed_rule(rules=VALIDATION_RULES) -> Column:
    """Name of the first rule the row breaks, null for a valid row."""
    expr = None
    for name, predicate in rules:
        broken = ~rule_passes(predicate)
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


# Columns the validation rules read.
RULE_COLUMNS = ("age", "impressions", "clicks", "amount_spent")


def drop_order(bronze: DataFrame) -> tuple[str, ...]:
    """Columns that put rows in drop order: the source first, where rows have one."""
    return (SOURCE_COLUMN, *ORDER_COLUMNS) if SOURCE_COLUMN in bronze.columns else ORDER_COLUMNS


def first_rows(bronze: DataFrame, columns=RULE_COLUMNS) -> DataFrame:
    """One row per (user_id, ad_id) — null matching null — with the key's first position
    (export_file, line_no), the given ``columns`` of that first row, and ``_key_rows``,
    the number of bronze rows of the key."""
    order = drop_order(bronze)
    rest = [c for c in columns if c not in CAMPAIGN_KEY and c not in order]
    grouped = bronze.groupBy(*CAMPAIGN_KEY).agg(
        F.min(F.struct(*order, *rest)).alias("_first"),
        F.count(F.lit(1)).alias("_key_rows"),
    )
    cols = [F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]
    return grouped.select(*CAMPAIGN_KEY, *cols, "_key_rows")


def dedup_keep_first(bronze: DataFrame) -> DataFrame:
    """The first bronze row of every (user_id, ad_id) pair by (export_file, line_no), validity
    ignored.  Identical copies tie; any one of them is the same row."""
    first = Window.partitionBy(*CAMPAIGN_KEY).orderBy(*drop_order(bronze))
    met = bronze.repartition(*CAMPAIGN_KEY)
    return met.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def filter_valid_rows(deduped: DataFrame) -> DataFrame:
    """Rows with age 18..100, impressions > 0, clicks <= impressions and spend >= 0."""
    return deduped.where(is_valid())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case gender; title-case location and platform.  Nothing is trimmed."""
    return df.withColumns(
        {
            "gender": F.upper("gender"),
            "location": title_case("location"),
            "ad_platform": title_case("ad_platform"),
        }
    )


def cleaning_audit(firsts: DataFrame) -> DataFrame:
    """Rows in, duplicates, invalid rows and rows remaining, from the keep-first aggregate alone."""
    totals = firsts.agg(
        F.coalesce(F.sum("_key_rows"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(is_valid()).alias("rows_remaining"),
    )
    return totals.select(
        "rows_in",
        (F.col("rows_in") - F.col("_pairs")).alias("duplicate_rows"),
        (F.col("_pairs") - F.col("rows_remaining")).alias("invalid_rows"),
        (F.col("rows_in") - F.col("rows_remaining")).alias("rows_removed"),
        "rows_remaining",
    )


def validation_rule_failures(deduped: DataFrame, rules=VALIDATION_RULES) -> DataFrame:
    """Per rule: rows breaking it, and rows for which it is the first broken rule."""
    first = first_failed_rule(rules)
    aggs = []
    for name, predicate in rules:
        aggs.append(F.count_if(~rule_passes(predicate)).alias(f"f_{name}"))
        aggs.append(F.count_if(first == F.lit(name)).alias(f"ff_{name}"))
    counts = deduped.agg(*aggs)
    rows = ", ".join(
        f"'{name}', {i}L, f_{name}, ff_{name}" for i, (name, _) in enumerate(rules, start=1)
    )
    return counts.selectExpr(
        f"stack({len(rules)}, {rows}) as (rule, position, failing_rows, first_failing_rows)"
    )


# What a broken validation rule is called in the quarantine.
REASONS = {
    "age_min": "age",
    "age_max": "age",
    "impressions_positive": "impressions",
    "clicks_within_impressions": "clicks",
    "spend_not_negative": "spend",
}


def broken_rule() -> Column:
    """The first rule that a row breaks, as it is called in the quarantine; null for a valid row."""
    names = F.create_map(*[F.lit(text) for pair in REASONS.items() for text in pair])
    return names[first_failed_rule()]


def with_reasons(bronze: DataFrame) -> DataFrame:
    """Add ``reason``, why a row does not reach silver: 'duplicate', or the first broken rule as 'age',
    'impressions', 'clicks' or 'spend'.  It is null for the rows that do."""
    first = Window.partitionBy(*CAMPAIGN_KEY).orderBy(*drop_order(bronze))
    reason = F.when(F.col("_rank") == 1, broken_rule()).otherwise("duplicate")
    return bronze.withColumn("_rank", F.row_number().over(first)).withColumn("reason", reason).drop("_rank")


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Every bronze row that does not reach silver, with all bronze columns and its ``reason``."""
    return with_reasons(bronze).where("reason is not null")


def export_file_quality(bronze: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Per drop: rows received, duplicates dropped, invalid rows dropped and rows kept.
    De-duplication runs over all drops, so a drop's duplicates may be copies of another drop's rows."""
    firsts = first_rows(bronze) if firsts is None else firsts
    received = bronze.groupBy("export_file").agg(F.count(F.lit(1)).alias("rows_in"))
    outcome = firsts.groupBy("export_file").agg(
        F.count_if(is_valid()).alias("kept_rows"), F.count_if(~is_valid()).alias("invalid_rows")
    )
    return received.join(outcome, "export_file", "left").select(
        "export_file",
        "rows_in",
        (F.col("rows_in") - F.coalesce("kept_rows", F.lit(0)) - F.coalesce("invalid_rows", F.lit(0))).alias(
            "duplicate_rows"
        ),
        F.coalesce("invalid_rows", F.lit(0)).cast("long").alias("invalid_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
    )


def normalize_text(bronze: DataFrame) -> DataFrame:
    """Each distinct raw gender, location and platform spelling, its standard form and row count.
    Spellings are counted first (map-side combined), so the case rules run once per spelling."""
    pairs = F.explode(
        F.array(
            F.struct(F.lit("gender").alias("column_name"), F.col("gender").alias("raw_value")),
            F.struct(F.lit("location").alias("column_name"), F.col("location").alias("raw_value")),
            F.struct(F.lit("ad_platform").alias("column_name"), F.col("ad_platform").alias("raw_value")),
        )
    )
    counted = (
        bronze.select(pairs.alias("p"))
        .select("p.column_name", "p.raw_value")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    normalized = F.when(F.col("column_name") == "gender", F.upper("raw_value")).otherwise(title_case("raw_value"))
    return counted.select("column_name", "raw_value", normalized.alias("normalized_value"), "rows")


__all__ = [
    "BRONZE_COLUMNS",
    "broken_rule",
    "cleaning_audit",
    "dedup_keep_first",
    "export_file_quality",
    "filter_valid_rows",
    "first_rows",
    "is_valid",
    "normalize_columns",
    "normalize_text",
    "rejected_rows",
    "validation_rule_failures",
    "with_reasons",
]
