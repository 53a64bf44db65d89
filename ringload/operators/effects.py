"""How much of the differences between models goes with each of their parameters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shuffles drawn for a p-value; its standard error is then at most 0.0025.
DRAWS = 40_000
_AT_ONCE = 500


def explained_by(rates: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Share of the variance of each row of ``rates`` that lies between the groups of equal ``levels``."""
    member = (levels[:, None] == np.unique(levels)[None, :]).astype(np.float64)
    centred = rates - rates.mean(1, keepdims=True)
    return ((centred @ member) ** 2 / member.sum(0)).sum(1) / (centred**2).sum(1)


def parameter_shares(models: DataFrame, parameters: Sequence[str], measure: str, draws: int = DRAWS) -> DataFrame:
    """``(parameter, level_count, explained, p_value)`` for each parameter of the models.

    ``models`` has one row per model: its parameters, and ``measure`` without
    nulls. ``explained`` is the variance of the group means over that of all
    models. ``p_value`` is the share of random ways to hand out the measures
    among the models that explain at least as much, from ``draws`` shuffles
    that Spark's tasks make. Both are null if all measures are equal. A null
    parameter is a value like any other. The driver holds one row per model,
    which suits a register of model settings, not a growing table.
    """
    spark = models.sparkSession
    # Sorted, so that equal inputs get equal shuffles.
    rows = sorted(tuple(r) for r in models.select(F.col(measure).cast("double"), *(F.coalesce(F.to_json(F.struct(p)), F.lit("")) for p in parameters)).collect())
    rates = np.array([r[0] for r in rows], np.float64)
    levels = [np.unique([r[i + 1] for r in rows], return_inverse=True)[1] if rows else np.zeros(0, int) for i in range(len(parameters))]
    counts = [len(np.unique(level)) for level in levels]
    if not len(rates) or np.ptp(rates) < 1e-12:
        result = [(p, n, None, None) for p, n in zip(parameters, counts, strict=True)]
        return spark.createDataFrame(result, "parameter string, level_count long, explained double, p_value double")
    seen = [float(explained_by(rates[None, :], level)[0]) for level in levels]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column("id").to_pylist():
                dealt = np.random.default_rng(seed).permuted(np.tile(rates, (_AT_ONCE, 1)), axis=1)
                hits = [int((explained_by(dealt, level) >= own - 1e-9).sum()) for level, own in zip(levels, seen, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(hits))), pa.array(hits)], ["at", "hits"])

    chunks = -(-draws // _AT_ONCE)
    shares = spark.range(chunks).mapInArrow(run, "at long, hits long").groupBy("at").agg((F.sum("hits") / (chunks * _AT_ONCE)).alias("p_value"))
    known = spark.createDataFrame(list(zip(range(len(seen)), parameters, counts, seen, strict=True)), "at long, parameter string, level_count long, explained double")
    return known.join(shares, "at").select("parameter", "level_count", "explained", "p_value")
