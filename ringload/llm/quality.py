"""Text quality by a generalised additive model with pairwise interactions.

Each text becomes a dozen plain measures (shares of kinds of characters, word
lengths, repetition). Cyclic boosting visits one measure after another and fits
a shallow tree on it to what is still unexplained; trees on the same measure
add up to a lookup table over its bins. Pairs of measures that explain most of
the rest get tables of their own. A score is the sum of one entry per table,
so it can be read: every measure's effect is a curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ringload.llm.text import hash_spans, map_texts, slices, text_bytes, words
from ringload.llm.training import held_out, labelled_sample
from ringload.session import table_path

MEASURES = (
    "log_bytes", "log_words", "word_length", "letter_share", "upper_share", "digit_share", "mark_share",
    "symbol_share", "line_words", "repeat_share", "neighbour_repeat_share", "longest_word",
)

_KIND = np.zeros(256, np.int8)  # 0: other bytes
_KIND[97:123] = 1
_KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 4
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 5
_KIND[10] = 6


class Model(NamedTuple):
    """``edges``: bin edges of each measure; ``curves``: its table; ``pairs``: ``(i, j, table)`` over coarser bins."""

    edges: list[np.ndarray]
    curves: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    bias: float


def measures(column: pa.Array) -> np.ndarray:
    """One row of :data:`MEASURES` per text; zeros for null, empty and blank texts."""
    data, bounds = text_bytes(column)
    found = words(data, bounds)
    rows, size, count = len(bounds) - 1, np.diff(bounds), np.diff(found.first)
    row = np.repeat(np.arange(rows), size)
    kinds = np.bincount(row * 8 + _KIND[data], minlength=rows * 8).reshape(rows, 8)
    own = found.rows()
    length = found.ends - found.starts
    h = hash_spans(data, found.starts, found.ends)
    next_same = np.r_[(h[1:] == h[:-1]) & (own[1:] == own[:-1]), False] if len(h) else np.zeros(0, bool)
    cell = np.sort(own.astype(np.uint64) << np.uint64(48) | h >> np.uint64(16))
    distinct = np.bincount((cell[np.r_[True, cell[1:] != cell[:-1]]] >> np.uint64(48)).astype(np.int64), minlength=rows) if len(h) else np.zeros(rows)
    longest = np.zeros(rows)
    np.maximum.at(longest, own, length)
    some, bytes_ = np.maximum(count, 1), np.maximum(size, 1)
    out = np.column_stack([
        np.log1p(size), np.log1p(count), np.bincount(own, length, minlength=rows) / some,
        kinds[:, 1] / bytes_, kinds[:, 2] / bytes_, kinds[:, 3] / bytes_, kinds[:, 4] / bytes_, kinds[:, 5] / bytes_,
        np.log1p(count / (kinds[:, 6] + 1)), 1 - distinct / some, np.bincount(own, next_same, minlength=rows) / some, np.log1p(longest),
    ])
    return np.where(count[:, None] > 0, out, 0).astype(np.float32)


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a shallow regression tree over ordered bins, by Newton steps in its leaves."""
    total, heavy = gain.sum(), weight.sum()
    leaf = np.full(len(gain), total / (heavy + 1))
    if depth and len(gain) > 1:
        left, left_weight = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        better = left**2 / (left_weight + 1) + (total - left) ** 2 / (heavy - left_weight + 1)
        cut = int(better.argmax()) + 1
        if better[cut - 1] > total**2 / (heavy + 1) + 1e-9:
            return np.r_[_tree(gain[:cut], weight[:cut], depth - 1), _tree(gain[cut:], weight[cut:], depth - 1)]
    return leaf


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 64, cycles: int = 60, pairs: int = 4, rate: float = 0.2) -> Model:
    """Fit the model on rows of measures and their labels (0 or 1) held in memory."""
    y = np.asarray(labels, np.float64)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    binned = [np.searchsorted(e, v, "right") for e, v in zip(edges, values.T, strict=True)]
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    total = np.full(len(y), bias)
    curves = [np.zeros(len(e) + 1) for e in edges]

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for own, curve in zip(binned, curves, strict=True):
            error, weight = unexplained()
            step = rate * _tree(np.bincount(own, error, len(curve)), np.bincount(own, weight, len(curve)), 2)
            curve += step
            total += step[own]
    coarse = [own * 8 // len(curve) for own, curve in zip(binned, curves, strict=True)]
    error, weight = unexplained()
    gains = {}
    for i, j in combinations(range(len(edges)), 2):
        cell = coarse[i] * 8 + coarse[j]
        gains[i, j] = (np.bincount(cell, error, 64) ** 2 / (np.bincount(cell, weight, 64) + 1)).sum()
    found = [(i, j, np.zeros((8, 8))) for i, j in sorted(gains, key=gains.get, reverse=True)[:pairs]]
    for _ in range(cycles // 2):
        for i, j, table in found:
            error, weight = unexplained()
            cell = coarse[i] * 8 + coarse[j]
            gain, heavy = (np.bincount(cell, x, 64).reshape(8, 8) for x in (error, weight))
            # A tree of depth two: one cut on the first measure, then one on the second in each half.
            sides = [np.r_[_tree(gain[:cut].sum(0), heavy[:cut].sum(0), 1), _tree(gain[cut:].sum(0), heavy[cut:].sum(0), 1)] for cut in range(1, 8)]
            worth = [(s[:8] * gain[:cut].sum(0)).sum() + (s[8:] * gain[cut:].sum(0)).sum() for cut, s in enumerate(sides, 1)]
            cut = int(np.argmax(worth)) + 1
            step = rate * np.where(np.arange(8)[:, None] < cut, sides[cut - 1][:8], sides[cut - 1][8:])
            table += step
            total += step.ravel()[cell]
    return Model(edges, curves, found, bias)


def scores(values: np.ndarray, model: Model) -> np.ndarray:
    """Probability of label 1 for each row of measures: table entries added up."""
    binned = [np.searchsorted(e, v, "right") for e, v in zip(model.edges, values.T, strict=True)]
    total = model.bias + sum(curve[own] for own, curve in zip(binned, model.curves, strict=True))
    coarse = [own * 8 // len(curve) for own, curve in zip(binned, model.curves, strict=True)]
    for i, j, table in model.pairs:
        total = total + table[coarse[i], coarse[j]]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, measures)`` for every row; the measures of :data:`MEASURES` as one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = measures(batch.column("text"))
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES)), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "measures"])

    texts = docs.select("doc_id", "text")
    return map_texts(texts, run, T.StructType([texts.schema["doc_id"]]).add("measures", T.ArrayType(T.FloatType())))


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> Model:
    """Fit on at most ``rows`` labelled documents; labels keep the shares they have.

    ``labels`` has ``doc_id`` and ``label``. Without any labelled document,
    every text scores one half.
    """
    sample = labelled_sample(docs, labels, rows)
    found = measured(sample.select(F.struct("doc_id", "label").alias("doc_id"), "text")).collect()
    if not found:
        return Model([np.zeros(0)] * len(MEASURES), [np.zeros(1)] * len(MEASURES), [], 0.0)
    found.sort(key=lambda row: (row.doc_id, row.measures))
    return fit(np.array([row.measures for row in found], np.float32), np.array([row.doc_id.label for row in found]))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability (0 to 1) of label 1.

    Whole texts are read; null, empty and blank texts share one score. Other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(measures(batch.column("text")), model))], ["doc_id", "score"])

    texts = docs.select("doc_id", "text")
    return map_texts(texts, run, T.StructType([texts.schema["doc_id"]]).add("score", "double"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, train(docs, labels))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
