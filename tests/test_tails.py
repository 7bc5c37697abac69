"""Hypergeometric tails against exact fractions, on both sides of the mean."""

from __future__ import annotations

from fractions import Fraction
from math import comb, exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from proteodelta.functions.stats import hypergeom_two_sided, hypergeom_upper_tail


def test_upper_tails(spark):
    cases = [(100, 100000, 50000, 5000), (2520, 100000, 50000, 5000), (3, 50, 10, 20), (4, 50, 10, 20), (9, 50, 10, 20), (1, 30, 3, 4), (40, 2000, 700, 60)]
    rows = spark.createDataFrame(cases, "k long, population long, marked long, drawn long")
    tail = hypergeom_upper_tail(F.col("k"), F.col("population"), F.col("marked"), F.col("drawn"))
    for k, population, marked, drawn, p in rows.select("*", tail.alias("p")).collect():
        if drawn > 1000:
            # Whole numbers this large are summed on the shorter side only.
            short = range(max(0, k - 400), k)
            exact = 1.0 if k == 100 else float(1 - Fraction(sum(comb(marked, i) * comb(population - marked, drawn - i) for i in short), comb(population, drawn)))
        else:
            ways = sum(comb(marked, i) * comb(population - marked, drawn - i) for i in range(k, min(marked, drawn) + 1))
            exact = float(Fraction(ways, comb(population, drawn)))
        assert p == pytest.approx(exact, rel=1e-9, abs=1e-10)


def test_upper_tails_of_few_marked_among_very_many(spark):
    k, population, marked, drawn = 12, 10**10, 20, 4 * 10**9
    ways = sum(comb(drawn, i) * comb(population - drawn, marked - i) for i in range(k, marked + 1))
    tail = hypergeom_upper_tail(*map(F.lit, (k, population, marked, drawn)))
    assert spark.range(1).select(tail).first()[0] == pytest.approx(float(Fraction(ways, comb(population, marked))), rel=1e-9)


def test_two_sided(spark):
    cases = [(k, population, marked, drawn) for population, marked, drawn in [(8, 4, 4), (20, 7, 12), (31, 3, 30), (300, 80, 120), (9, 0, 4)] for k in range(0, min(marked, drawn) + 1)]
    cases += [(5, 8, 4, 4), (0, 6, 5, 4), (900, 4000, 1000, 2000)]
    rows = spark.createDataFrame(cases, "k long, population long, marked long, drawn long")
    for k, population, marked, drawn, p in rows.select("*", hypergeom_two_sided(*map(F.col, ("k", "population", "marked", "drawn"))).alias("p")).collect():
        ways = [comb(marked, i) * comb(population - marked, drawn - i) for i in range(min(marked, drawn) + 1)]
        if k >= len(ways) or not ways[k]:
            assert p is None
        else:
            assert p == pytest.approx(float(Fraction(sum(w for w in ways if w <= ways[k]), comb(population, drawn))), rel=1e-8)


def test_upper_tail_ends_where_terms_no_longer_count(spark):
    """Marked and drawn items are too many to walk through one by one."""
    population, size, k = 10**15, 2_500_000_000, 7500
    mean = size * size / population
    exact = sum(exp(-mean + i * log(mean) - lgamma(i + 1)) for i in range(k, k + 1000))
    tail = hypergeom_upper_tail(*map(F.lit, (k, population, size, size)))
    # With so few drawn, the counts are Poisson distributed but for about (k - mean)**2 / size.
    assert spark.range(1).select(tail).first()[0] == pytest.approx(exact, rel=1e-3)
