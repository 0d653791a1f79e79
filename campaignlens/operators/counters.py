"""Additive counters behind the gold measures.

Every gold measure follows from sums and counts that can be added and taken back, so gold can be kept
current from the silver rows that came and went.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.rounding import FINE, cents, fine_mean2, round_ratio_half_even
from campaignlens.operators.gold import MEASURES, SEGMENT_KEYS, SEGMENT_SETS, count_of, rounded_mean, whole_sum

COUNTER_KEYS = (*SEGMENT_KEYS, "_gid")
_WHOLE = {source for kind, source in MEASURES.values() if kind is whole_sum}
_FINE = {"engagement_score"}  # values with more than two decimals
_SOURCES = sorted({source for _, source in MEASURES.values()})
_SUMMED = sorted({source for kind, source in MEASURES.values() if kind is not count_of})


def _amount(source: str) -> Column:
    """The value of a row as it is summed: a whole number, cents or an exact decimal."""
    if source in _WHOLE:
        return F.col(source)
    return F.col(source).cast(FINE) if source in _FINE else cents(source)


def count_changes(changes: DataFrame) -> DataFrame:
    """Counters of every segment over silver rows that came (``_sign`` 1) or went (-1)."""
    signed = lambda value: F.when(F.col("_sign") < 0, -value).otherwise(value)
    sums = [F.sum(signed(F.col(c).isNotNull().cast("long"))).alias(f"n_{c}") for c in _SOURCES]
    sums += [F.coalesce(F.sum(signed(_amount(c))), F.lit(0)).alias(f"sum_{c}") for c in _SUMMED]
    grouped = changes.groupingSets(SEGMENT_SETS, *SEGMENT_KEYS)
    return grouped.agg(F.sum("_sign").cast("long").alias("rows"), *sums, F.grouping_id().alias("_gid"))


def _measure(name: str) -> Column:
    kind, source = MEASURES[name]
    n, total = F.col(f"n_{source}"), F.col(f"sum_{source}")
    if kind is count_of:
        return n
    if kind is whole_sum:
        return total
    if kind is not rounded_mean:
        return total / 100.0 + 0.0
    mean = fine_mean2(total, n) if source in _FINE else round_ratio_half_even(total, n) / 100.0 + 0.0
    return F.when(n > 0, mean)


def segments_from_counters(counters: DataFrame) -> DataFrame:
    """The segments that still have rows, with their measures, as one pass over silver gives them."""
    measures = [_measure(name).alias(name) for name in MEASURES]
    return counters.where("rows > 0").select(*COUNTER_KEYS, "rows", *measures)
