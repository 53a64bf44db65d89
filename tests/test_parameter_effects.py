"""Shares of variance per parameter against plain versions; the small models are made up for the tests."""

from collections import defaultdict
from itertools import permutations
from statistics import fmean

import pytest

from ringload.operators.effects import parameter_shares


def share(levels, rates):
    groups = defaultdict(list)
    for level, rate in zip(levels, rates, strict=True):
        groups[level].append(rate)
    mean = fmean(rates)
    return sum(len(g) * (fmean(g) - mean) ** 2 for g in groups.values()) / sum((r - mean) ** 2 for r in rates)


def test_small_models_against_all_permutations(spark):
    models = [(1, "x", 5, 0.1), (1, None, 5, 0.2), (2, "x", 5, 0.7), (2, None, 5, 0.9), (2, "y", 5, 0.8), (3, "y", 5, 0.1)]
    got = {r.parameter: r for r in parameter_shares(spark.createDataFrame(models, "a int, b string, c int, rate double"), ["a", "b", "c"], "rate").collect()}
    for at, (name, count) in enumerate((("a", 3), ("b", 3), ("c", 1))):
        levels, rates = [m[at] for m in models], [m[3] for m in models]
        own = share(levels, rates)
        all_ways = [share(levels, p) >= own - 1e-9 for p in permutations(rates)]
        assert got[name].level_count == count and got[name].explained == pytest.approx(own, abs=1e-12)
        assert got[name].p_value == pytest.approx(fmean(all_ways), abs=0.02)


@pytest.mark.parametrize("models", [[], [(1, 0.5)], [(1, 0.5), (2, 0.5)]])
def test_equal_measures_explain_nothing(spark, models):
    (row,) = parameter_shares(spark.createDataFrame(models, "a int, rate double"), ["a"], "rate").collect()
    assert tuple(row) == ("a", len(models), None, None)
