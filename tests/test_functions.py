"""Rounding, title case, bins, thresholds and tie rules as column expressions."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from campaignlens.functions import budget_recommendation, r2, round_ratio_half_even, title_case, with_position
from campaignlens.functions.ordering import running_sum
from campaignlens.operators import gold as G


def test_title_case_matches_python(spark):
    # Made-up place and platform spellings, including non-ASCII and odd separators.
    samples = [
        "USA", "guinea-bissau", "cote d'ivoire", "3rd st", "LinkedIn", " LinkedIn", "straße", "İstanbul",
        "日本abc", "", "x", "ǆungla", "o'NEIL-smith jr.", "ŁÓDŹ", "été 2024", "ßtraße", "a1b2c3", "ﬁnland", "ŉa", "ᾳβ", "ǰ x", "և",
    ]
    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", title_case("s").alias("t")).collect()}
    for s in samples:
        assert got[s] == s.title(), (s, got[s], s.title())
    assert got[None] is None


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("guinea-bissau",), ("NEW  york",), ("cote d'ivoire",)], "s string")
    once = df.select(title_case("s").alias("t"))
    twice = once.select("t", title_case("t").alias("tt")).collect()
    assert all(r["t"] == r["tt"] for r in twice)


def test_r2_rounds_half_to_even_like_numpy(spark):
    import numpy as np

    values = [i / 1000 for i in range(-20000, 20001, 7)] + [1 / 32, 2.675, 0.125, -0.125, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["y"] for r in df.select(r2("x").alias("y")).collect()]
    want = [float(np.round(v, 2)) + 0.0 for v in values]
    assert got == want


def test_round_ratio_half_even_is_exact(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(2000)]
    pairs += [(5, 2), (7, 2), (-5, 2), (-7, 2), (1, 2), (-1, 2), (0, 3), (15, 10), (25, 10), (-25, 10)]
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r["q"] for r in df.select(round_ratio_half_even(F.col("s"), F.col("n")).alias("q")).collect()]
    want = [round(Fraction(s, n)) for s, n in pairs]  # Python rounds Fractions half to even
    assert got == want


def test_budget_thresholds(spark):
    df = spark.createDataFrame([(200.0,), (100.0,), (50.0,), (None,), (200.01,)], "avg_roi double")
    got = [r["b"] for r in df.select(budget_recommendation("avg_roi").alias("b")).collect()]
    assert got == [
        "Increase Budget +15%", "Maintain Budget", "Reduce Budget -20%", "Reduce Budget -20%", "Increase Budget +30%",
    ]


def test_platform_tie_goes_to_smallest_name(spark):
    df = spark.createDataFrame(
        [("Instagram", 10.0, "x"), ("Facebook", 10.0, "y"), ("Twitter", None, "z")],
        "ad_platform string, avg_roi double, budget_recommendation string",
    )
    assert G.best_platform(df).collect()[0]["ad_platform"] == "Facebook"


def test_weekday_tie_goes_to_earlier_day(spark):
    days = spark.createDataFrame(
        [("Friday", 5.0, 1), ("Monday", 5.0, 2), ("Holiday", 5.0, 3)],
        "day_of_week string, avg_roi double, total_conversions long",
    )
    ordered = with_position(days, [G.weekday_position(F.col("day_of_week")), F.col("day_of_week")])
    best = G.best_day(ordered).collect()[0]
    assert best["day_of_week"] == "Monday"


def test_with_position_is_a_dense_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    rows = with_position(df, [F.col("k").desc()], partitions=7).collect()
    by_key = {r["k"]: r["position"] for r in rows}
    assert sorted(by_key.values()) == list(range(1, 5001))
    assert all(by_key[k] == 5000 - k for k in by_key)


def test_positions_have_no_gaps_when_ranges_come_from_a_sample(spark):
    df = spark.range(60_000, numPartitions=4).select((F.col("id") * 7919 % 60_000).alias("k"), F.col("id").alias("other"))
    placed = with_position(df, [F.col("k")], partitions=7)
    assert placed.where("position != k + 1").count() == 0
    sums = running_sum(df.withColumn("one", F.lit(1)), [F.col("k")], "one", "upto", partitions=7)
    assert sums.where("upto != k + 1").count() == 0


def test_decimal_mean_rounds_half_to_even_exactly(spark):
    from decimal import Decimal

    from campaignlens.functions.rounding import FINE, fine_mean2

    rng = random.Random(5)
    groups = [[round(rng.uniform(-2, 2), rng.choice([2, 3, 6])) for _ in range(rng.randint(1, 9))] for _ in range(300)]
    groups += [[0.125, 0.125], [0.135], [-0.125], [0.005, 0.005, 0.005, 0.005], [1e-12, 0.015]]
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: r["m"]
        for r in df.groupBy("g").agg(fine_mean2(F.sum(F.col("v").cast(FINE)), F.count("v")).alias("m")).collect()
    }
    for g, values in enumerate(groups):
        exact = sum(Fraction(Decimal(repr(v))) for v in values) / len(values)
        want = float(Fraction(round(exact * 100), 100)) + 0.0
        assert got[g] == want, (values, got[g], want)
