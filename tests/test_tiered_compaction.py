"""Merging loads of like size."""

import math
import random

import pytest

from ringload.plans import ratings
from ringload.plans.keyed_table import KeyedTable, loads_to_merge, most_open_loads


@pytest.mark.parametrize("kind", ["equal", "random", "growing", "shrinking", "one huge"])
def test_few_loads_and_few_rewrites(kind):
    draw = random.Random(4)
    size = {"equal": lambda n: 1000, "random": lambda n: int(10 ** draw.uniform(0, 7)), "growing": lambda n: 2 ** min(n, 60),
            "shrinking": lambda n: 2 ** max(60 - n, 0), "one huge": lambda n: 10**12 if n == 1 else 10}[kind]
    open_loads, total, rewritten = [], 0, 0
    for n in range(1, 400):
        open_loads.append(size(n))
        total += open_loads[-1]
        if chosen := loads_to_merge(open_loads, n):
            merged = sum(open_loads[i] for i in chosen)
            rewritten += merged
            open_loads = [s for i, s in enumerate(open_loads) if i not in chosen] + [merged]
        assert len(open_loads) <= most_open_loads(n) <= 3 * (1 + math.log2(n))
        assert rewritten <= (1 + math.log2(n)) * total


def test_daily_loads(spark, sf001, scratch):
    days = sorted(ratings.tiered_compaction(spark, sf001, target=scratch).collect())
    assert sum(d.rewritten_rows > 0 for d in days) > 5
    total = rewritten = 0
    for n, day in enumerate(days, 1):
        total, rewritten = total + day.load_rows, rewritten + day.rewritten_rows
        assert day.open_loads <= 3 * (1 + math.log2(n)) and rewritten <= (1 + math.log2(n)) * total
    source, table = ratings.upsert_ratings(spark, sf001), KeyedTable(spark, scratch)
    assert total == spark.read.parquet(f"{sf001}/ratings.parquet").count() and days[-1].keys == source.count()
    assert len(table.completed_paths()) == days[-1].open_loads
    assert table.read().exceptAll(source).isEmpty() and table.read().count() == source.count()
    # A second run finds all days loaded and changes nothing.
    assert ratings.tiered_compaction(spark, sf001, target=scratch).count() == 0 and len(table.completed_paths()) == days[-1].open_loads
