"""Whitening of embeddings by their leading principal components, found by Jacobi-Davidson.

The covariance matrix is never formed. All the method asks of the data are
products of the covariance with a few vectors, and each is one pass of Spark
over the centred points. The driver holds the subspace alone: some vectors of
the embeddings' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ringload.llm.graph import saved
from ringload.session import table_path

#: Points are whole numbers: 64 steps per unit, moved up by a million.
STEPS, SHIFT = 64, 1_000_000
#: Points farther out count as this far, so that exact sums fit 64 bits.
FARTHEST = 1 << 36
_BLOCK = 4096
_EPS = np.finfo(float).eps


def _points(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, one row each; shorter ones go on with zeros."""
    row, value = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(float)
    first = np.searchsorted(row, np.arange(len(lists)))
    points = np.full((len(lists), width), SHIFT, np.int64)
    points[row, np.arange(len(row)) - first[row]] = np.clip(np.floor(value * STEPS), -FARTHEST, FARTHEST).astype(np.int64) + SHIFT
    return points


def _pack(width: int):
    """Points in blocks of a few thousand, so that each later pass reads plain memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                points = _points(batch.column(0).slice(at, _BLOCK), width)
                yield pa.RecordBatch.from_arrays([pa.array([points.tobytes()], pa.binary())], ["points"])

    return run


def _sums(blocks: DataFrame, add: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Add up one array per block over the whole table; tasks send one each, and Spark adds those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for points in batch.column(0):
                own = add(np.frombuffer(points.as_buffer(), np.int64).reshape(-1, width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    got = blocks.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(got.num_rows, np.int64 if kind == "long" else float)
    out[got.column("at").to_numpy()] = got.column("value").to_numpy()
    return out


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Points less their mean: whole parts are subtracted first, which is exact."""
    return (points - sums // n) - sums % n / n


def _corrections(product, shifts: np.ndarray, found: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for all projected correction equations at once: each step takes one product for all of them.

    Solves ``P (V - shift) P t = -residual``, where ``P`` projects away from the vectors found so far.
    """
    away = lambda block: block - found @ (found.T @ block)
    norm = lambda block: np.sqrt((block**2).sum(0))
    inverse = lambda x: np.divide(1.0, x, out=np.zeros_like(x), where=np.abs(x) > 0)
    v, v_before = away(-residuals), np.zeros_like(residuals)
    size = norm(v)
    start = left = size.copy()
    t, w, w_before = (np.zeros_like(v) for _ in range(3))
    c = c_before = np.ones(len(size))
    s = s_before = np.zeros(len(size))
    for _ in range(steps):
        v = v * inverse(size)
        image = away(product(v)) - shifts * v
        along = (image * v).sum(0)
        following = away(image - along * v - size * v_before)
        size_after = norm(following)
        a0, a2, a3 = c * along - c_before * s * size, s * along + c_before * c * size, s_before * size
        a1 = np.hypot(a0, size_after)
        w, w_before = (v - a3 * w_before - a2 * w) * inverse(a1), w
        c_before, s_before, c, s = c, s, a0 * inverse(a1), size_after * inverse(a1)
        t += c * left * w
        left = -s * left
        v_before, v, size = v, following, size_after
        if (np.abs(left) <= 0.01 * start).all():
            break
    return t


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, inner_steps: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, their unit vectors, and the matrix times these.

    Jacobi-Davidson with a block of vectors: Rayleigh-Ritz in the subspace,
    then a correction for each vector whose residual is above double precision.
    The others are locked: they stay in the subspace and need no more products.
    Ends when all are locked, or if residuals get no smaller any more.
    """
    count = min(count, width)
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(width, min(width, count + 4))))[0]
    images, best, stalled = product(basis), np.inf, 0
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if basis.shape[1] > 4 * count + 4:
            turn = turn[:, : 2 * count]
        basis, images = basis @ turn, images @ turn
        found, values = basis[:, :count], values[:count]
        residuals = images[:, :count] - found * values
        sizes = np.sqrt((residuals**2).sum(0))
        enough = 16 * _EPS * max(values[0], 0.0)
        open_ = sizes > enough
        stalled = stalled + 1 if sizes.max() > best / 2 else 0
        best = min(best, sizes.max())
        if not open_.any() or basis.shape[1] == width or stalled > 3:
            # Images of a long search carry rounding: they are computed anew before they count.
            found = np.linalg.qr(found)[0]
            fresh = product(found)
            values, turn = np.linalg.eigh((found.T @ fresh + fresh.T @ found) / 2)
            found, fresh, values = found @ turn[:, ::-1], fresh @ turn[:, ::-1], values[::-1]
            sizes = np.sqrt(((fresh - found * values) ** 2).sum(0))
            if (sizes <= 4 * enough).all() or basis.shape[1] == width or stalled > 3:
                return values, found, fresh
            images[:, :count], basis[:, :count] = fresh, found
            open_ = sizes > enough
            residuals = fresh - found * values
        more = _corrections(product, values[open_], found, residuals[:, open_], inner_steps)
        more /= np.maximum(np.sqrt((more**2).sum(0)), np.finfo(float).tiny)
        for _ in range(2):
            more = np.linalg.qr(more - basis @ (basis.T @ more))[0]
        more = more[:, np.sqrt(((basis.T @ more) ** 2).sum(0)) < 1e-8][:, : width - basis.shape[1]]
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])


def whiten(vectors: DataFrame, components: int = 32, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Coordinates of every vector along the leading components, each with variance 1.

    Entries become whole numbers, ``floor(64 c) + 1000000``, and the mean and
    covariance are those of all vectors. Returns a row for each vector and
    component: ``key``, ``component`` (from 1, by falling variance), ``n`` (the
    number of vectors), ``deviation`` (the exact sum of squares of ``n`` times
    the centred point), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of the
    whitened coordinates is from the identity, at most).

    Vectors that are null or hold nulls or non-finite entries are left out.
    Shorter vectors go on with zeros. Entries farther out than 10^9 count as
    that far. Components without variance can't be scaled and are left out, so
    a table of equal vectors and an empty one give no rows. Rows that repeat
    count and return each time; other columns are ignored.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = vectors.select(key, F.col(vector).cast("array<double>").alias("vector")).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    schema = T.StructType([vectors.schema[key]])
    for name, kind in (("component", "integer"), ("n", "long"), ("deviation", "decimal(38,0)"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")):
        schema = schema.add(name, kind)
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = saved(usable.select("vector").mapInArrow(_pack(width), "points binary"), "points")
    *sums, n = _sums(blocks, lambda points: np.r_[points.sum(0), len(points)], width, "long").tolist()
    sums = np.array(sums, np.int64)
    trace = _sums(blocks, lambda points: (_centred(points, n, sums) ** 2).sum(keepdims=True)[0], width, "double")[0] / n

    def product(block: np.ndarray) -> np.ndarray:
        def add(points: np.ndarray) -> np.ndarray:
            own = _centred(points, n, sums)
            return (own.T @ (own @ block)).ravel()

        return _sums(blocks, add, width, "double").reshape(block.shape) / n

    values, found, images = leading_eigenpairs(product, width, components)
    kept = values > 1e-12 * trace
    values, found, images = values[kept], found[:, kept], images[:, kept]
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ images / np.sqrt(values) - np.eye(len(values))).max(initial=0.0))
    explained, mean, rest = values / trace if trace else values, sums // n, sums % n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _BLOCK // 4) for whole in batches for at in range(0, whole.num_rows, _BLOCK // 4)):
            points, k = _points(batch.column(1), width), len(values)
            exact = (points - mean) * n - rest
            if float(np.abs(exact).max(initial=0)) ** 2 * width > 2.0**62:
                exact = exact.astype(object)
            deviation = (exact**2).sum(1)
            repeat = pa.array(np.repeat(np.arange(len(points)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(repeat), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(points))), pa.array(np.full(len(repeat), n)),
                    pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(repeat), pa.array((_centred(points, n, sums) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(points))), pa.array(np.full(len(repeat), error)),
                ],
                schema.names,
            )

    return usable.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 leading components; sums of squares beyond 64 bits are null."""
    whitened = whiten(spark.read.parquet(table_path(sf_dir, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
