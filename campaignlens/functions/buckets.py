"""Right-closed labelled bins and the budget advice thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.config import BUDGET_FALLBACK, BUDGET_RULES


def cut(c: Column | str, bins) -> Column:
    """Label of the bin (lower, upper] holding the value; null outside every bin or for null.

    ``bins`` is a sequence of (lower, upper, label) with None for an open end.
    """
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lower, upper, label in bins:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (c > F.lit(lower))
        if upper is not None:
            cond = cond & (c <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def budget_recommendation(avg_roi: Column | str, rules=BUDGET_RULES, fallback=BUDGET_FALLBACK) -> Column:
    """Advice from the rounded average ROI; a null ROI gets the fallback."""
    c = F.col(avg_roi) if isinstance(avg_roi, str) else avg_roi
    expr = None
    for threshold, advice in rules:
        cond = c > F.lit(threshold)
        expr = F.when(cond, F.lit(advice)) if expr is None else expr.when(cond, F.lit(advice))
    return expr.otherwise(F.lit(fallback))
