"""Advice confidence and conversion drivers against direct calculations on made-up rows."""

from __future__ import annotations

import random
import statistics

import numpy as np
from campaignlens.operators.insights import budget_advice_confidence


def test_advice_confidence(spark):
    roi = {"A": [10.0, 90.0, 20.0, 130.5], "B": [400.0, 401.0], "C": [75.0], "D": [None]}
    silver = spark.createDataFrame([(p, v) for p, values in roi.items() for v in values] + [(None, 5.0)], "ad_platform string, roi_percentage double")
    got = {r["ad_platform"]: r for r in budget_advice_confidence(silver).collect()}
    error = statistics.stdev(roi["A"]) / 2
    assert abs(got["A"]["low"] - (62.625 - 1.96 * error)) < 1e-9 and abs(got["A"]["standard_error"] - error) < 1e-9
    assert (got["A"]["recommendation_low"], got["A"]["recommendation_high"], got["A"]["settled"]) == ("Reduce Budget -20%", "Increase Budget +15%", False)
    assert got["B"]["settled"] and got["B"]["campaigns"] == 2
    assert tuple(got["C"]) == ("C", 1, 75.0, None, None, None, None, None, False)
    assert set(got) == {"A", "B", "C"}
