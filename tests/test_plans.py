"""Physical plans: no Python evaluation, pruned scans, no sort before the shuffle by key, and no
single-partition exchange over the drop rows."""

from __future__ import annotations

import pytest

from campaignlens import entrypoints as E


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["gold_platform_performance", "dedup_keep_first", "rejected_rows_quarantine", "parse_partner_csv_drops",
     "ad_level_performance", "user_level_summary", "normalize_text", "cross_file_duplicates"],
)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(E, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_keep_first_limits_groups_before_the_shuffle(spark, small_dir):
    """The limit needs sorted rows, so it comes after the shuffle: before it, large input partitions would spill."""
    df = E.dedup_keep_first(spark, small_dir)
    plan = _plan(df)
    limit, shuffle = plan.rindex("WindowGroupLimit"), plan.rindex("Exchange hashpartitioning(user_id")
    assert plan.count("Exchange hashpartitioning") == 1 and limit < shuffle  # children are printed below
    assert "Sort [" not in plan[shuffle:]


@pytest.mark.parametrize("name", ["rejected_rows_quarantine", "cross_file_duplicates", "exact_duplicate_rows"])
def test_whole_rows_are_shuffled_once(spark, small_dir, name):
    assert _plan(getattr(E, name)(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_gold_scan_reads_only_needed_columns(spark, small_dir):
    df = E.gold_device_performance(spark, small_dir)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan_schema = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "export_file" in line]
    assert scan_schema
    for unused in ("location", "gender", "ad_category", "ad_type", "day_of_week"):
        assert all(unused not in line for line in scan_schema)


def _single_partition_children(formatted: str) -> list[str]:
    """Operators directly below each exchange into a single partition."""
    import re

    sections = re.split(r"\n\((\d+)\) ", "\n" + formatted)
    single = {sections[i] for i in range(1, len(sections) - 1, 2) if "SinglePartition" in sections[i + 1]}
    tree = [line for line in formatted.splitlines() if re.search(r"\(\d+\)$", line.strip())]
    children = []
    for i, line in enumerate(tree):
        node = re.search(r"\((\d+)\)$", line.strip()).group(1)
        if node in single:
            below = [t.strip() for t in tree[i + 1:] if not re.search(r"(Project|Filter) \(\d+\)$", t.strip())]
            if below:
                children.append(below[0])
    return children


@pytest.mark.parametrize("name", ["gold_platform_performance", "dedup_keep_first", "user_level_summary",
                                  "export_file_quality", "cleaning_audit", "bronze_totals"])
def test_single_partition_only_over_aggregates(spark, small_dir, name):
    df = getattr(E, name)(spark, small_dir)
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    for child in _single_partition_children(formatted):
        assert "HashAggregate" in child or "Aggregate" in child, child
