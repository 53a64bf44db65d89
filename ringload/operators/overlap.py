"""How many keys a load shares with the loads before it, from small sketches of their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Theta sketches keep up to 2^18 hashes, 2 MB. Smaller sets of keys are counted exactly.
LOG_HASHES = 18


def key_sketches(df: DataFrame, load: str, keys: Sequence[str]) -> DataFrame:
    """``(load, rows, sketch)`` for each load: its row count and a sketch of its distinct keys.

    Made in one pass; every task sends one sketch per load, whatever a key's share.
    """
    return df.groupBy(load).agg(F.count("*").alias("rows"), F.theta_sketch_agg(F.xxhash64(*keys), LOG_HASHES).alias("sketch"))


def overwritten_keys(sketches: DataFrame, load: str) -> DataFrame:
    """Adds to each load an estimate of its keys that loads before it (in order of ``load``) hold, as ``overwritten_keys``.

    Reads nothing but one sketch per load. The error is that of the sample:
    with ``n`` keys in all loads so far and ``m`` shared ones, about
    ``sqrt(n m / 2^18)`` keys.
    """
    before = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    earlier = sketches.withColumn("earlier", F.theta_union_agg("sketch", LOG_HASHES).over(before))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "earlier"))
    return earlier.withColumn("overwritten_keys", F.coalesce(shared, F.lit(0))).drop("earlier", "sketch")
