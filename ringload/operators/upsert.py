"""Latest-write-wins upserts and copy removal.

Both reduce map-side before the shuffle: every task first keeps one row per
key of its own rows (a partial window-group limit for the upsert, a partial
aggregate for copy removal), so a key holding a large share of the input
(a hot user) reaches the final reducer as one row per map task, never as all
of its rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """One row per key: the row that is greatest in ``order_by``, taken whole.

    ``order_by`` compares left to right, larger wins, and a null sorts below
    every value (so it loses). The winning row keeps its own nulls; nothing is
    merged from older rows. Exact copies of a row collapse to one.
    """
    cols = df.columns
    order = [c.desc_nulls_last() for c in _as_cols(order_by)] or [F.lit(0)]
    w = Window.partitionBy(*keys).orderBy(*order)
    # row_number() == 1 plans as a partial WindowGroupLimit before the shuffle.
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def drop_copies(df: DataFrame) -> DataFrame:
    """Exact copies of a row collapse to one; rows differing in any column all stay.

    A hash aggregate keyed by the whole row with no buffers, combined
    map-side, so a row delivered many times crosses the shuffle once per task.
    """
    return df.distinct()

