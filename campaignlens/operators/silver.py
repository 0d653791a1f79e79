"""Silver: bronze rows de-duplicated, validated, standardised and enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame

from campaignlens.config import KPI_COLUMNS, LABEL_COLUMNS, SOURCE_COLUMN
from campaignlens.operators.cleaning import dedup_keep_first, filter_valid_rows, normalize_columns
from campaignlens.operators.kpis import add_kpis, add_labels
from campaignlens.operators.bronze import BRONZE_COLUMNS

SILVER_COLUMNS = BRONZE_COLUMNS + KPI_COLUMNS + LABEL_COLUMNS


def silver_from_firsts(firsts: DataFrame) -> DataFrame:
    """Keep-first bronze rows → silver: validate, standardise text, add KPIs and labels.  The source of
    a row is kept where it has one."""
    valid = filter_valid_rows(firsts)
    source = [SOURCE_COLUMN] * (SOURCE_COLUMN in firsts.columns)
    return add_labels(add_kpis(normalize_columns(valid))).select(*SILVER_COLUMNS, *source)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze → silver in the business order: keep first per (user_id, ad_id), then validate,
    then standardise text, then KPIs and labels.  Pricing is not redone after title-casing."""
    return silver_from_firsts(dedup_keep_first(bronze))
