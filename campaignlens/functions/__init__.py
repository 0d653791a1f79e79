"""Column expressions shared by the jobs: exact rounding and sums, text case rules,
bins, formatting and distributed row numbering."""

from campaignlens.functions.rounding import (
    cents,
    mean2,
    mean_exact,
    nz,
    r1,
    r2,
    round_ratio_half_even,
    sum2,
    sum_int,
)
from campaignlens.functions.text import null_tokens, title_case
from campaignlens.functions.buckets import cut, budget_recommendation
from campaignlens.functions.formatting import money, percent, plain_money
from campaignlens.functions.ordering import with_position

__all__ = [
    "budget_recommendation",
    "cents",
    "cut",
    "mean2",
    "mean_exact",
    "money",
    "null_tokens",
    "nz",
    "percent",
    "plain_money",
    "r1",
    "r2",
    "round_ratio_half_even",
    "sum2",
    "sum_int",
    "title_case",
    "with_position",
]
