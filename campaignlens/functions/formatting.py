"""Display formats of the executive summary (values are rounded exactly before formatting)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column) -> Column:
    """'$1,234.50'; a loss is '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def _two_decimals(c: Column) -> Column:
    """'1234.50': two decimals, no thousands separators."""
    return F.call_function("format_number", c, F.lit("0.00"))


def plain_money(c: Column) -> Column:
    """'$1234.50', without thousands separators."""
    return F.concat(F.lit("$"), _two_decimals(c))


def percent(c: Column) -> Column:
    """'12.50%', without thousands separators."""
    return F.concat(_two_decimals(c), F.lit("%"))
