"""Each query with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from campaignlens import entrypoints as E
from campaignlens.operators.statements import STATEMENTS
from tests.compare import assert_same, duck

# Layer jobs that land snapshots are checked in the storage tests; the rest here.
_CHEAP = sorted(n for n in STATEMENTS if n not in ("build_gold_layer", "refine_bronze_to_silver", "write_layer_snapshot",
                                                   "ingest_raw_to_bronze"))


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", _CHEAP)
def test_small_tables(spark, small_dir, small_duck, name):
    assert_same(getattr(E, name)(spark, small_dir), small_duck, STATEMENTS[name])


@pytest.mark.parametrize("name", ["gold_platform_performance", "gold_executive_summary", "dedup_keep_first",
                                  "export_file_quality", "gold_location_performance", "top_ads_per_platform"])
def test_odd_tables(spark, odd_dir, odd_duck, name):
    assert_same(getattr(E, name)(spark, odd_dir), odd_duck, STATEMENTS[name])
