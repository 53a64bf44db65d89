"""Key filters: which files of a keyed table may hold a key, so that looking up a few keys opens few files.

Each file has a Bloom filter of its keys, or several if several tasks read it.
They are stored when their load is, before its completion marker, and take
about two bytes a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY = 12
PROBES = 5
#: A lookup is for few keys. Tasks get the hashes of all of them: 8 MB at most.
MOST_KEYS = 1_000_000


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each key's bits are, one row per probe; ``bits`` is a power of two."""
    hashes = hashes.view(np.uint64)
    step = hashes >> np.uint64(32) | np.uint64(1)
    return np.stack([hashes + step * np.uint64(i) & np.uint64(bits - 1) for i in range(PROBES)])


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[np.ndarray]] = {}
    for batch in batches:
        files, hashes = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        for i, file in enumerate(files.dictionary.to_pylist()):
            found.setdefault(file, []).append(hashes[files.indices.to_numpy() == i])
    for file, parts in found.items():
        hashes = np.unique(np.concatenate(parts))
        bits = np.zeros(1 << max(int(len(hashes) * BITS_PER_KEY - 1).bit_length(), 6), bool)
        bits[_positions(hashes, len(bits))] = True
        yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([np.packbits(bits).tobytes()])], ["file", "bits"])


def write_key_filters(spark: SparkSession, loads: Sequence[str], keys: Sequence[str], target: str) -> None:
    """Store the filters of all files in some load folders."""
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*loads)
    stored.select(F.col("_metadata.file_path"), F.xxhash64(*keys)).mapInArrow(_filters, "file string, bits binary").write.parquet(target)


def files_to_open(filters: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(file, key_hash)`` for every file that may hold a wanted key; a file holds nearly all that it is named for."""
    hashes = wanted.select(F.xxhash64(*keys).alias("h")).distinct().limit(MOST_KEYS + 1).toArrow().column("h").to_numpy()
    if len(hashes) > MOST_KEYS:
        raise ValueError(f"a lookup takes at most {MOST_KEYS} keys; join with the table for more")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, packed in zip(batch.column("file").to_pylist(), batch.column("bits"), strict=True):
                packed = np.frombuffer(packed.as_buffer(), np.uint8)
                at = _positions(hashes, len(packed) * 8)
                maybe = hashes[(packed[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).all(0)]
                yield pa.RecordBatch.from_arrays([pa.repeat(file, len(maybe)), pa.array(maybe)], ["file", "key_hash"])

    return filters.select("file", "bits").mapInArrow(probe, "file string, key_hash long").distinct()
