"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Training picks the n-grams whose presence differs most between toxic and other
texts, scales each by its log-count ratio, and fits a logistic regression on
the scaled features. Scoring looks every n-gram of a whole text up in one
small table; an n-gram counts once per text, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ringload.llm.graph import saved
from ringload.llm.language import folded
from ringload.llm.text import map_texts, mix, slices
from ringload.llm.training import held_out, labelled_sample
from ringload.session import table_path

_BITS = 20
_LENGTHS = (4, 6)


class Model(NamedTuple):
    """``slot``: per hashed n-gram its feature number, 0 for none; ``weight``: per feature, the first unused."""

    slot: np.ndarray
    weight: np.ndarray
    bias: float


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash bucket of every byte n-gram of the folded texts, one length at a time."""
    data, bounds = folded(column)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    lanes = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    for n in _LENGTHS:
        count = max(len(data) - n + 1, 0)
        h = mix((lanes[:count] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n)) >> np.uint64(64 - _BITS)
        whole = row[:count] == row[n - 1 :]
        yield row[:count][whole], h[whole].astype(np.int64)


def _present(column: pa.Array, slot: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and features of the model's n-grams that occur in each text, once each."""
    cells = []
    for row, gram in _grams(column):
        found = slot[gram]
        hit = np.flatnonzero(found)
        cells.append(row[hit].astype(np.int64) * features + found[hit])
    cell = np.unique(np.concatenate(cells))
    return cell // features, cell % features


def _labelled_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per label, and texts per label and n-gram; the driver gets at most one number for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _BITS, np.int64)
        texts = np.zeros(2, np.int64)
        for batch in slices(batches):
            label = batch.column("label").to_numpy().astype(np.int64)
            texts += np.bincount(label, minlength=2)
            for row, gram in _grams(batch.column("text")):
                cell = np.unique(row.astype(np.int64) << _BITS | gram)
                counts += np.bincount(label[cell >> _BITS] << _BITS | cell & (1 << _BITS) - 1, minlength=2 << _BITS)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[cell, -2, -1]), pa.array(np.r_[counts[cell], texts])], ["cell", "texts"])

    got = map_texts(sample, run, "cell long, texts long").groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    out = np.zeros((2 << _BITS) + 2, np.int64)
    out[got.column("cell").to_numpy()] = got.column("texts").to_numpy()
    return out[-2:], out[:-2].reshape(2, -1)


def _features(sample: DataFrame, slot: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each sampled text's label and which features it has, in an order that doesn't depend on tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, feature = _present(batch.column("text"), slot, width)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), found], ["label", "features"])

    rows = sorted((row.label, row.features) for row in map_texts(sample, run, "label int, features array<int>").collect())
    has = np.zeros((len(rows), width), np.float32)
    for i, (_, features) in enumerate(rows):
        has[i, features] = 1
    return np.array([label for label, _ in rows], bool), has


def train(docs: DataFrame, labels: DataFrame, rows: int = 4000, features: int = 3000, rounds: int = 300) -> Model:
    """Fit on at most ``rows`` labelled documents, half of them toxic if there are enough.

    ``labels`` has ``doc_id`` and ``label``. Texts are read whole, by tasks: the
    driver gets counts of n-grams, and of each text which of the ``features``
    it has. Null texts teach nothing, repeated rows teach each time. Without
    any labelled text, every text scores one half.
    """
    sample = saved(labelled_sample(docs, labels, rows, balanced=True).where("text is not null").select("text", "label"), "labelled-texts")
    texts, counts = _labelled_counts(sample)
    share = (counts + 1) / (texts[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    # An n-gram's say: how far its presence tells the labels apart, over all texts.
    say = np.abs(share[1] - share[0]) * np.abs(ratio)
    say[counts.sum(0) < 4] = 0
    chosen = np.argsort(-say, kind="stable")[:features]
    chosen = chosen[say[chosen] > 0]
    slot = np.zeros(1 << _BITS, np.int32)
    slot[chosen] = np.arange(1, len(chosen) + 1)
    scale = np.r_[0, ratio[chosen]].astype(np.float32)
    label, x = _features(sample, slot, len(scale))
    x *= scale
    # Logistic regression by gradient steps with momentum. Toxic texts are rarer than in the sample,
    # so they weigh a third of the whole.
    y = label.astype(np.float32)
    weight = np.where(label, 1 / 3 / max(label.sum(), 1), 2 / 3 / max((~label).sum(), 1)).astype(np.float32)
    w, speed, bias, push = np.zeros(len(scale), np.float32), np.zeros(len(scale), np.float32), 0.0, 0.0
    rate = 4 / max(float((weight[:, None] * x * x).sum()), 1e-6)
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y)
        speed = 0.9 * speed - rate * (x.T @ error + 1e-4 * w)
        push = 0.9 * push - 0.5 * float(error.sum())
        w, bias = w + speed, bias + push
    return Model(slot, (w * scale).astype(np.float32), bias)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row: the probability (0 to 1) that a text is toxic.

    Whole texts are read. Null and empty texts get the score of a text without
    any telling n-gram. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches):
            row, feature = _present(batch.column("text"), own.slot, len(own.weight))
            total = np.bincount(row, own.weight[feature], minlength=batch.num_rows) + own.bias
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    texts = docs.select("doc_id", "text")
    return map_texts(texts, run, T.StructType([texts.schema["doc_id"]]).add("score", "double"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    scored = score_texts(docs, train(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
