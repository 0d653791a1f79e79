"""Numeric summaries against DuckDB (interpolated quartiles), and sketch quartiles within their
rank tolerance."""

from __future__ import annotations

import math

import pytest

from campaignlens import entrypoints as E
from tests.compare import duck

_NUMERIC = ("age", "impressions", "clicks", "conversion", "engagement_score")


def _duck_describe(con):
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS mn, "
        f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
        f"max({c}) AS mx FROM ad_records"
        for c in _NUMERIC
    ]
    return {r[0]: r[1:] for r in con.execute(" UNION ALL ".join(parts)).fetchall()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_describe_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _duck_describe(duck(data_dir))
    for row in E.profile_describe(spark, data_dir).collect():
        expected = want[row["column_name"]]
        got = (row["value_count"], row["mean"], row["std"], row["min"], row["p25"], row["p50"], row["p75"], row["max"])
        assert all(_close(g, e) for g, e in zip(got, expected)), (row["column_name"], got, expected)


def test_approx_quartiles_within_rank_tolerance(spark, odd_dir):
    con = duck(odd_dir)
    for row in E.profile_describe_approx(spark, odd_dir).collect():
        c = row["column_name"]
        values = sorted(v for (v,) in con.execute(f"SELECT {c} FROM ad_records WHERE {c} IS NOT NULL").fetchall())
        n = len(values)
        for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (c, q, got)
