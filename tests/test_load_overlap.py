"""Estimates of the keys that a load will overwrite."""

from collections import defaultdict

from ringload.operators.overlap import key_sketches, overwritten_keys
from ringload.plans import ratings


def test_daily_loads(spark, sf001, scratch):
    days = defaultdict(list)
    for r in ratings.with_day(ratings.ratings(spark, sf001)).select("_day", *ratings.RATING_KEYS).collect():
        days[r[0]].append((r[1], r[2]))
    got = {str(r.day): (r.rows, r.overwritten_keys) for r in ratings.load_overlap_estimate(spark, sf001, scratch).collect()}
    earlier, want = set(), {}
    for day in sorted(days):
        want[day] = (len(days[day]), len(earlier & set(days[day])))
        earlier |= set(days[day])
    # So few keys are counted exactly.
    assert got == want


def test_error_of_large_loads(spark):
    loads = spark.range(0, 1_500_000, numPartitions=4).selectExpr("1 load", "id").unionByName(spark.range(1_400_000, 1_600_000).selectExpr("2 load", "id"))
    first, second = sorted(overwritten_keys(key_sketches(loads, "load", ["id"]), "load").collect())
    assert tuple(first) == (1, 1_500_000, 0) and abs(second.overwritten_keys - 100_000) <= 0.05 * 200_000
