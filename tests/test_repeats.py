"""Only rows whose key may occur again are brought together."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from campaignlens.config import CAMPAIGN_KEY
from campaignlens.operators.bronze import to_bronze
from campaignlens.plans import storage as S
from campaignlens.plans.layers import cleaned
from campaignlens.plans.merge import FirstRowTable
from campaignlens.plans.repeats import RepeatedKeys


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_repeated_key_is_found_and_few_others(spark):
    single = [(f"u{i}", f"a{i % 7}", i) for i in range(3000)]
    twice = [(f"r{i}", None if i % 2 else "a", i) for i in range(500)] * 2
    nulls = [(None, None, 1), (None, None, 2), (None, "only", 3), ("only", None, 4)]
    rows = spark.createDataFrame(single + twice + nulls, "user_id string, ad_id string, n long")
    alone, several = RepeatedKeys(rows.select(*CAMPAIGN_KEY), CAMPAIGN_KEY).split(rows)
    assert _rows(alone.union(several)) == _rows(rows) and alone.columns == several.columns == rows.columns
    assert {r[:2] for r in twice + nulls[:2]} <= {tuple(r)[:2] for r in several.collect()}
    assert 1002 <= several.count() < 1002 + 150


@pytest.fixture
def bronze(spark):
    """Priced rows made up for these tests: 400 keys with one row each and 20 keys with two."""
    n = F.col("id")
    key = F.when(n >= 420, n - 420).otherwise(n).cast("string")
    raw = spark.range(440).select(
        F.concat(F.lit("drop"), n % 3).alias("export_file"), n.alias("line_no"), key.alias("user_id"), F.lit("ad").alias("ad_id"),
        (n % 90 + 15).alias("age"), *[F.lit("x").alias(c) for c in ("gender", "location", "ad_platform", "ad_category", "ad_type", "device_type", "day_of_week")],
        F.lit(100).cast("long").alias("impressions"), (n % 9).alias("clicks"), (n % 2).alias("conversion"), F.lit(0.5).alias("engagement_score"),
    )
    return to_bronze(raw, spark.createDataFrame([("x", 2.0)], "ad_platform string, cost_per_click double"))


@pytest.fixture
def brought_together(monkeypatch):
    """Number of rows in every copy that a job stores after it has compared rows."""
    counts, store = [], S.stored_copy

    @contextmanager
    def counted(df):
        with store(df) as copy:
            counts.append(copy.count())
            yield copy

    monkeypatch.setattr(S, "stored_copy", counted)
    return counts


def test_cleaning_leaves_single_rows_where_they_are(bronze, brought_together):
    with cleaned(bronze) as made:
        silver, rejected = (rows.count() for rows in made.values())
        duplicates = made["rejected_campaigns"].where("reason = 'duplicate'").count()
    assert silver + rejected == 440 and duplicates == 20
    assert 40 <= brought_together[0] < 80


def test_merging_leaves_single_rows_where_they_are(spark, bronze, brought_together):
    table = FirstRowTable(spark, S.fresh_store(spark))
    table.merge(bronze.where("line_no >= 200"))
    table.merge(bronze.where("line_no < 200"))
    assert table.read().count() == 420 and table.read().where("line_no >= 420").isEmpty()
    assert brought_together[0] < 20 and brought_together[1] < 40
