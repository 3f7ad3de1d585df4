"""Ratios of any finite doubles against Python's fractions, and totals beyond the decimal range."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from fleetlens.functions import exact


def half_up(q: Fraction) -> float:
    cents = (abs(q) * 200 + 1) // 2
    return float((-1 if q < 0 else 1) * Fraction(int(cents), 100))


def test_ratios_round_as_the_exact_quotient(spark):
    draw = random.Random(8)
    rows = [(1.0, 0.995024875), (0.995024875, 1.0), (1e-9, 2e-7), (-3.0, 0.123456789012), (1e20, 3.3e17), (5e-324, 5e-324), (12.5, 3.0)]
    while len(rows) < 4000:
        a = draw.uniform(-1, 1) * 10 ** draw.randint(-12, 14)
        b = draw.choice([draw.uniform(0.1, 9), round(draw.uniform(0.1, 9), draw.randint(0, 12))]) * 10 ** draw.randint(-6, 6) or 1.0
        half = float(repr(b)) * (draw.randint(0, 10**6) + 0.5) / 100  # close to half a cent
        rows += [(a, b), (half, b)]
    df = spark.createDataFrame(rows, "a double, b double")
    for scale in (1, 100):
        for a, b, got in df.select("a", "b", exact.half_up_ratio("a", "b", scale)).collect():
            q = Fraction(repr(a)) * scale / Fraction(repr(b))
            if abs(q) < 10**13:
                assert got == half_up(q), (a, b, scale)


def test_huge_totals_are_taken_in_floating_point(spark):
    df = spark.createDataFrame([("a", 9e21), ("b", 9e21), ("c", 1.0)], "k string, v double")
    assert tuple(df.agg(exact.exact_sum("v"), exact.exact_mean("v")).first()) == (1.8e22, 6e21)
    parts = df.groupBy("k").agg(*exact.mean_parts("v", "v"))
    assert tuple(parts.agg(*exact.merge_parts("v")).select(exact.finish_sum("v"), exact.finish_mean("v")).first()) == (1.8e22, 6e21)
    small = df.where("v < 2").agg(exact.exact_sum("v"), exact.exact_sum(F.when(F.lit(False), F.col("v"))))
    assert tuple(small.first()) == (1.0, None)
