"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

One hash of every shingle serves a whole signature: its high bits pick a bin,
and each bin keeps its least hash. Empty bins copy a full bin chosen by
hashing, the same one for every document (optimal densification). Bands of
bins form buckets; each bucket links its members to one centre, so a bucket of
n documents costs n edges, not n squared. The star edges only gather
candidates: within each gathered family, full shingle sets are compared in
blocks, so no similar pair is lost because it missed the centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ringload.llm.graph import components, meetings, saved
from ringload.llm.text import LOWER, hash_spans, map_texts, mix, sequences, slices, text_bytes, whole_groups, whole_runs, words
from ringload.session import table_path

_ID_BITS = 52
_MISS = 2e-5
_MAX_BANDS = 40
BLOCK_SHINGLES = 250_000
BLOCK_SETS = 1500


def banding(similarity: float) -> tuple[int, int]:
    """Bands and bins per band: the longest bands that miss a pair at ``similarity`` about once in 50,000."""
    for bins in range(12, 0, -1):
        bands = math.ceil(math.log(_MISS) / math.log(1 - min(similarity, 0.999) ** bins))
        if bands <= _MAX_BANDS:
            break
    return bands, bins


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, end to end in ascending order, and the bounds of the rows.

    A-Z count as lower case. A text of fewer than ``size`` words is one
    shingle, a text without words none.
    """
    data, bounds = text_bytes(batch.column("text"))
    data = LOWER[data]
    found = words(data, bounds)
    h = hash_spans(data, found.starts, found.ends)
    at = whole_runs(found, size)
    row, value = [found.rows()[at]], [sequences(h, size)[at]]
    count = np.diff(found.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            row.append(short)
            value.append(mix(sequences(h, n)[found.first[short]] + np.uint64(n)))
    key = np.concatenate(row).astype(np.uint64) << np.uint64(_ID_BITS) | np.concatenate(value) >> np.uint64(64 - _ID_BITS)
    key.sort()
    key = key[np.r_[True, key[1:] != key[:-1]]] if len(key) else key
    first = np.searchsorted(key, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(_ID_BITS))
    return key & np.uint64((1 << _ID_BITS) - 1), first


def _set_keys(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each row's whole set, whatever its order."""
    total = np.r_[np.uint64(0), np.cumsum(mix(ids + np.uint64(1)))]
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))


def signatures(ids: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation signature of each row's set, a row of ``bins`` values; zeros for an empty set."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows), np.diff(first))
    cell = row * bins + (ids * np.uint64(bins) >> np.uint64(_ID_BITS)).astype(np.int64)
    lead = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
    out, full = np.zeros(rows * bins, np.uint64), np.zeros(rows * bins, bool)
    out[cell[lead]], full[cell[lead]] = ids[lead], True
    empty = np.flatnonzero(~full & np.repeat(np.diff(first) > 0, bins))
    source, attempt = np.full(len(empty), -1), 0
    left = np.arange(len(empty))
    while len(left):
        tries = np.arange(attempt, attempt + 16, dtype=np.uint64)
        probe = mix((empty[left] % bins).astype(np.uint64)[:, None] << np.uint64(32) | tries) % np.uint64(bins)
        cells = (empty[left] // bins * bins)[:, None] + probe.astype(np.int64)
        hit = full[cells]
        where = hit.argmax(1)
        found = hit[np.arange(len(left)), where]
        source[left[found]] = cells[np.flatnonzero(found), where[found]]
        left, attempt = left[~found], attempt + 16
    out[empty] = out[source]
    return out.reshape(rows, bins)


def _summaries(size: int, bands: int, bins: int):
    """Texts to their set sizes, set keys and bucket keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, first = shingle_sets(batch, size)
            h = signatures(ids, first, bands * bins).reshape(-1, bands, bins)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), h.shape[:2])
            for i in range(bins):
                key = mix(key * np.uint64(31) + h[:, :, i])
            buckets = pa.ListArray.from_arrays(
                pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * bands), pa.array(key.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(_set_keys(ids, first).view(np.int64)), buckets],
                ["doc_id", "n_shingles", "set_key", "buckets"],
            )

    return run


def _sets(size: int):
    """Texts to their full shingle sets, where the text still has the set that was asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, first = shingle_sets(batch, size)
            right = _set_keys(ids, first).view(np.int64) == batch.column("set_key").to_numpy()
            packed = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.view(np.int64)))
            out = pa.RecordBatch.from_arrays([batch.column("set_key"), batch.column("units"), packed], ["set_key", "units", "ids"])
            yield out.filter(pa.array(right))

    return run


def _links(percent: int):
    """Blocks of sets to edges ``(a, b)`` that join all sets linked within a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, key = table["unit"].to_numpy(), table["set_key"].to_numpy()
            lists = table["ids"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            first = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            ids = lists.flatten().to_numpy()
            cuts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
            a, b = [], []
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if hi - lo > 1:
                    root = linked(ids[first[lo] : first[hi]], np.diff(first[lo : hi + 1]), percent)
                    own = key[lo:hi]
                    moved = np.flatnonzero(root != np.arange(hi - lo))
                    a.append(own[moved])
                    b.append(own[root[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def linked(ids: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set it reaches by links with 100 * intersection >= percent * union."""
    n = len(sizes)
    shared = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(ids, kind="stable")
    ids, owner = ids[order], owner[order]
    column = np.cumsum(np.r_[0, ids[1:] != ids[:-1]])
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    if len(column):
        column = np.cumsum(np.r_[0, column[1:] != column[:-1]])
        width = max(1, 4_000_000 // n)
        for at in range(0, int(column[-1]) + 1, width):
            lo, hi = np.searchsorted(column, [at, at + width])
            has = np.zeros((n, int(column[hi - 1]) - at + 1), np.float32)
            has[owner[lo:hi], column[lo:hi] - at] = 1
            shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    link = 100 * shared.astype(np.float64) >= percent * union
    np.fill_diagonal(link, True)
    root = np.arange(n)
    while True:
        least = np.where(link, root[None, :], n).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents link when ``100 * intersection >= percent * union`` of their
    sets of ``size``-word shingles; ``component_id`` is the smallest doc_id
    that links reach, and ``kept`` marks the document that has it. A text of
    fewer words is one shingle; null, empty and blank texts have none and link
    with nothing, nor do rows without a doc_id. Rows that repeat a doc_id are
    judged by their own texts. Other columns are ignored.
    """
    bands, bins = banding(percent / 100)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seen = saved(
        map_texts(texts, _summaries(size, bands, bins), "doc_id long, n_shingles long, set_key long, buckets array<long>"),
        "signatures",
    )
    full = seen.where("n_shingles > 0 and doc_id is not null")
    # Equal sets count once from here on, under their smallest document.
    sets = full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    buckets = (
        full.join(sets.select("set_key", "doc_id"), ["set_key", "doc_id"], "left_semi")
        .select("set_key", F.explode("buckets").alias("bucket"))
    )
    centres = buckets.groupBy("bucket").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b < last")
    stars = buckets.join(centres, "bucket").select(F.col("set_key").alias("a"), "b").where("a <> b").distinct()
    family = components(stars)
    members = family.join(sets, family["id"] == sets["set_key"]).select("set_key", "doc_id", "n", "component")
    blocks = family.join(sets, family["id"] == sets["set_key"]).groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks")
    )
    # A family beyond one block meets as pairs of blocks, so no task holds more than two.
    wanted = members.join(blocks, "component").select(
        "set_key", "doc_id", meetings("component", "set_key", "blocks")["unit"].alias("units")
    )
    asked = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("set_key", "units", "text")
    compared = (
        map_texts(asked, _sets(size), "set_key long, units array<long>, ids array<long>")
        .select("set_key", "ids", F.explode("units").alias("unit"))
        .repartition("unit")
        .sortWithinPartitions("unit")
        .select("unit", "set_key", "ids")
        .mapInArrow(_links(percent), "a long, b long")
    )
    groups = components(compared).withColumnRenamed("id", "set_key")
    labelled = sets.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labelled.join(least, "component").select("set_key", "component_id")
    joined = seen.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"),
    )
    result = joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def documents_by_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 85% alike."""
    return near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")), size=3, percent=85)
