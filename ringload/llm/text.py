"""Vectorised views of Arrow text columns: bytes, words and 64-bit hashes.

A *word* is a maximal run of bytes other than space and 0x09-0x0D. Nulls read
as empty text. All functions work on one slice of a record batch at a time,
so memory follows the slice (or the longest single text), not the partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2, _ODD = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256


class Words(NamedTuple):
    """Byte ranges of the words of a slice; ``first`` has each row's first word, then the total."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


TEXTS_PER_BATCH = 1000


def map_texts(df: DataFrame, run: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` over rows with long texts.

    Spark hands rows over in batches of a fixed count, 10,000 unless set; of
    long texts that is too much memory at once. A larger count in the session
    is lowered to 1,000, which changes no result.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, TEXTS_PER_BATCH)
    return df.mapInArrow(run, schema)


_held: dict[str, tuple[object, object]] = {}


def held(owner: str, key: object, make: Callable[[], object]) -> object:
    """An owner's large table, made once per Python worker and kept for its next tasks."""
    if owner not in _held or _held[owner][0] != key:
        _held.pop(owner, None)
        _held[owner] = (key, make())
    return _held[owner][1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end and the bounds of its rows in them."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A text column from bytes and row bounds."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES, owner: str = "") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``size`` bytes of ``column`` (or one longer text).

    Workers serve one operator after another; tables that others than
    ``owner`` hold are let go first.
    """
    for other in [name for name in _held if name != owner]:
        del _held[other]
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
            end = min(max(end, at + 1), at + SLICE_ROWS, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64))
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1] | edge[1:-1]
    ends[:-1] &= space[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; equal inputs only give equal outputs."""
    h = h ^ (h >> np.uint64(33))
    h *= _M1
    h ^= h >> np.uint64(29)
    h *= _M2
    h ^= h >> np.uint64(32)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, read eight bytes at a time."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    h = mix((lanes[starts] & _MASKS[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD)
    more, done = np.flatnonzero((length > 8) & (length <= _LONG_WORD)), 8
    while len(more):
        lane = lanes[starts[more] + done] & _MASKS[np.minimum(length[more] - done, 8)]
        h[more] = mix(h[more] * _ODD ^ lane)
        done += 8
        more = more[length[more] > done]
    for i in np.flatnonzero(length > _LONG_WORD):
        h[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return h


def sequences(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive values, built from runs of doubling length."""
    size = 1
    while size < n:
        step = min(size, n - size)
        h = mix(h[: max(len(h) - step, 0)] * _ODD + h[step:])
        size += step
    return h


def least_of(h: np.ndarray, n: int) -> np.ndarray:
    """Least value of every run of ``n`` consecutive values."""
    size = 1
    while size < n:
        step = min(size, n - size)
        h = np.minimum(h[: max(len(h) - step, 0)], h[step:])
        size += step
    return h


def whole_runs(found: Words, n: int) -> np.ndarray:
    """Index of every word that starts ``n`` words of one row."""
    rows = found.rows()
    return np.flatnonzero(rows[: max(len(rows) - n + 1, 0)] == rows[n - 1 :])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables that cut no key's rows apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values, values[-1]))
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
