"""Write layouts: size-based and fixed writer counts, sorted partitions."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIB = 1 << 20
DEFAULT_TARGET_MIB = 256
DEFAULT_WRITERS = 10
#: Input whose rows one task sorts at a time. In memory they can take twenty times their size in Parquet.
SORTED_MIB = 16


def partitions_for_bytes(n_bytes: int, target_mib: int = DEFAULT_TARGET_MIB) -> int:
    """One partition per whole ``target_mib`` of input, at least one.

    Whole MiB first (at least one), then whole targets, rounding down:
    with 256 MiB, 511 MiB gives 1 and 512 MiB gives 2.
    """
    if target_mib <= 0:
        raise ValueError("target_mib must be positive")
    mib = max(int(n_bytes) // MIB, 1)
    return max(mib // int(target_mib), 1)


def partitions_for_bytes_col(n_bytes, target_mib: int = DEFAULT_TARGET_MIB):
    """Column version of :func:`partitions_for_bytes`."""
    mib = F.greatest(F.floor(n_bytes / F.lit(MIB)), F.lit(1))
    return F.greatest(F.floor(mib / F.lit(int(target_mib))), F.lit(1)).cast("int")


def scan_partitions(df: DataFrame) -> int:
    """Partition count of a plain file scan (planning only: no job runs)."""
    return df.rdd.getNumPartitions()


def spread_over(df: DataFrame, n: int, input_partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` partitions, rows spread without regard to key.

    ``input_partitions`` is the partition count of ``df`` when known (a file
    scan with row-wise steps only). When it is at least ``n`` (scan splits are
    smaller than a write partition, so this is the usual case) neighbouring
    splits are merged with ``coalesce``: no shuffle, and at 100 TB no
    all-to-all exchange between ~10**6 map tasks and ~10**5 writers. Otherwise
    rows are dealt round-robin, which Spark makes deterministic (a local sort
    before the exchange) so a retried task sends the same rows again.
    """
    if input_partitions is not None and input_partitions >= n:
        return df.coalesce(n)
    return df.repartition(n)


def repartition_by_size(df: DataFrame, n_bytes: int, target_mib: int = DEFAULT_TARGET_MIB,
                        input_partitions: int | None = None) -> DataFrame:
    """Spread rows over the partition count the input size gives."""
    return spread_over(df, partitions_for_bytes(n_bytes, target_mib), input_partitions)


def repartition_writers(df: DataFrame, writers: int = DEFAULT_WRITERS) -> DataFrame:
    """Spread rows round-robin over exactly ``writers`` partitions, ignoring keys."""
    if writers <= 0:
        raise ValueError("writers must be positive")
    return df.repartition(int(writers))


def sort_within_partitions_by_first_column(df: DataFrame) -> DataFrame:
    """Sort every partition by the first schema column, ascending, nulls first."""
    return df.sortWithinPartitions(F.col(df.columns[0]).asc_nulls_first())


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def row_hash(schema: T.StructType) -> Column:
    """A hash of a whole row (map columns cannot be hashed and are left out)."""
    return F.xxhash64(*[F.col(f.name) for f in schema.fields if not _has_map(f.dataType)])


def _pack(batches):
    """Sorted rows to compressed blocks, numbered by partition and place in it."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    part = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "number", "block"]
        )


def _unpack(batches):
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def sorted_by_size(df: DataFrame, n_bytes: int, target_mib: int = DEFAULT_TARGET_MIB, input_partitions: int | None = None,
                   sorted_mib: float | None = None) -> DataFrame:
    """The partitions that the input size gives, each sorted by the first schema column, ascending, nulls first.

    A large partition isn't sorted by one task, whose memory would have to hold
    all of its rows. They are sorted in narrow ranges of about ``sorted_mib``
    of input each (:data:`SORTED_MIB` unless given), and a partition is some
    consecutive ranges end to end. Its task gets them as compressed blocks,
    which take about as much memory as the input takes on disk. Rows with
    equal values may fall into several ranges.
    """
    n = partitions_for_bytes(n_bytes, target_mib)
    ranges = n * math.ceil(n_bytes / n / MIB / (sorted_mib or SORTED_MIB))
    if ranges <= n:
        return sort_within_partitions_by_first_column(spread_over(df, n, input_partitions))
    first = F.col(df.columns[0]).asc_nulls_first()
    blocks = df.repartitionByRange(ranges, first, row_hash(df.schema)).sortWithinPartitions(first).mapInArrow(
        _pack, "part int, number int, block binary"
    )
    # Few rows: a block holds thousands of the table's.
    placed = blocks.repartitionById(n, F.floor(F.col("part") * n / ranges).cast("int")).sortWithinPartitions("part", "number")
    return placed.select("block").mapInArrow(_unpack, df.schema)


def spread_by_two_keys(df: DataFrame, first: str, second: str, files: int, last: str) -> DataFrame:
    """``files`` partitions of nearly equal size, each with a narrow range of both keys.

    Rows follow a curve that fills the plane of the two keys: up through the
    first slice of ``first`` in order of ``second``, down through the next. Cut
    into equal parts, it gives a value of either key to about ``sqrt(files)``
    of them. ``last`` decides among rows with equal keys, so that a pair with a
    large share of all rows can be cut too.
    """
    slices = max(round(files**0.5), 1)
    edges = df.agg(F.percentile_approx(first, [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0] or []
    at = sum(((F.col(first) > edge).cast("int") for edge in edges), F.lit(0))
    curve = df.withColumn("_slice", at).withColumn("_along", F.when(F.col("_slice") % 2 == 0, F.col(second)).otherwise(-F.col(second)))
    return curve.repartitionByRange(files, "_slice", "_along", F.xxhash64(last), last).drop("_slice", "_along")


def rows_per_partition(df: DataFrame, n: int, name: str = "partition") -> DataFrame:
    """Rows in each partition 0..n-1 of ``df`` (empty partitions show 0)."""
    counts = df.groupBy(F.spark_partition_id().alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias(name))
    return (
        ids.join(counts, name, "left")
        .select(name, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )
