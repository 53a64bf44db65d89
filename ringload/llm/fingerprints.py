"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its word pairs, named by 64-bit hashes and
weighted by their counts. Each of the fingerprint's samples draws
one (term, weight level) pair from the bag with gamma-distributed randomness
that depends on the term and the sample only. Two bags draw the same pair with
a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ringload.llm.text import hash_spans, map_texts, mix, sequences, slices, text_bytes, whole_runs, words

SAMPLES = 64
_TERMS_AT_ONCE = 1024
_KEYS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_STEPS = [(np.uint32(0x7FEB352D), 15), (np.uint32(0x846CA68B), 16), (np.uint32(0x9E3779B1), 15), (np.uint32(0x85EBCA77), 13), (np.uint32(0xC2B2AE3D), 16)]


def _randomness(term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: rate r and log c of gamma variates, and offset beta, all from a hash of the two."""
    high, low = (term >> np.uint64(32)).astype(np.uint32), term.astype(np.uint32)
    state = low[:, None] * _KEYS + high[:, None]
    state ^= state >> np.uint32(16)
    uniform = []
    for factor, shift in _STEPS:
        state *= factor
        state ^= state >> np.uint32(shift)
        # The upper bits as the fraction of a float between 1 and 2; the last bit keeps the result off 0 and 1.
        uniform.append(np.float32(2) - (state >> np.uint32(9) | np.uint32(0x3F800001)).view(np.float32))
    # The sum of two exponential variates has a gamma distribution of shape 2.
    return -np.log(uniform[0] * uniform[1]), np.log(-np.log(uniform[2] * uniform[3])), uniform[4]


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every term of the texts, by row.

    Terms are pairs of neighbouring words; a text of one word is one term, and
    a text without words has one term of its own.
    """
    data, bounds = text_bytes(column)
    found = words(data, bounds)
    h = hash_spans(data, found.starts, found.ends)
    at = whole_runs(found, 2)
    count = np.diff(found.first)
    one, none = np.flatnonzero(count == 1), np.flatnonzero(count == 0)
    row = np.r_[found.rows()[at], one, none]
    term = np.r_[sequences(h, 2)[at], mix(h[found.first[one]]), np.zeros(len(none), np.uint64)]
    order = np.argsort(term)
    order = order[np.argsort(row[order].astype(np.min_scalar_type(len(count))), kind="stable")]
    row, term = row[order], term[order]
    lead = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (term[1:] != term[:-1])]) if len(row) else np.zeros(0, np.int64)
    return row[lead], term[lead], np.diff(np.r_[lead, len(row)])


def sampled(row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The value of the sample drawn for each row (each has a term) and sample number.

    The value is a function of the drawn term and weight level, so equal
    values mean equal draws.
    """
    out = np.full((rows, SAMPLES), np.inf, np.float32)
    for at in range(0, len(row), _TERMS_AT_ONCE):
        part = slice(at, at + _TERMS_AT_ONCE)
        own, counts = row[part], weight[part]
        rate, log_c, beta = _randomness(term[part])
        value = log_c - rate * (1 - beta)
        heavy = np.flatnonzero(counts > 1)
        if len(heavy):
            r, b = rate[heavy], beta[heavy]
            level = np.floor(np.log(counts[heavy]).astype(np.float32)[:, None] / r + b)
            value[heavy] = log_c[heavy] - r * (level - b + 1)
        lead = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        out[own[lead]] = np.minimum(out[own[lead]], np.minimum.reduceat(value, lead, axis=0))
    return out


def with_fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add column ``name``: 64 samples of four hexadecimal digits each, from column ``text``.

    Equal texts have equal fingerprints; null and blank texts count as empty
    and share one. An input column called ``name`` is replaced; all others
    stay. The text is compared by its words, so white space doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            drawn = sampled(*bags(batch.column("text")), batch.num_rows)
            short = (mix(drawn.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(">u2")
            marks = [value.tobytes().hex() for value in short]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(marks, pa.string())], ["row", "text", "mark"])

    others = [c for c in df.columns if c not in (text, name)]
    packed = df.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col(text).alias("text"))
    made = map_texts(packed, run, T.StructType([*packed.schema.fields]).add("mark", "string"))
    columns = [F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in df.columns if c != name]
    return made.select(*columns, F.col("mark").alias(name))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' generalised Jaccard similarity."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [F.when(F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4), 1).otherwise(0) for i in range(SAMPLES)]
    total = same[0]
    for one in same[1:]:
        total = total + one
    return total / F.lit(float(SAMPLES))
