"""Token-ring layouts: ring tokens, equal ranges and row-balanced ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringload.functions.hashing import ring_token, token_range

MIN_TOKEN = -(1 << 63)
MAX_TOKEN = (1 << 63) - 1


def with_token(df: DataFrame, key: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``token`` (ring token of ``key``) and, if asked, ``range_id``."""
    out = df.withColumn("token", ring_token(key, df.schema[key].dataType))
    if n_ranges:
        out = out.withColumn("range_id", token_range(F.col("token"), n_ranges))
    return out


def _in_token_order(df: DataFrame, n_parts: int, clustering: Sequence[str]) -> DataFrame:
    """``n_parts`` even partitions in order of range, token and clustering columns, cut anywhere in that order."""
    order = ["range_id", "token", *clustering]
    return df.repartitionByRange(max(int(n_parts), 1), *order).sortWithinPartitions(*order)


def layout_by_token(
    df: DataFrame, key: str, n_ranges: int, clustering: Sequence[str] = (), n_parts: int | None = None
) -> DataFrame:
    """Rows with ``token`` and ``range_id``, in ``n_parts`` partitions (default: one per range).

    Partitions are even in rows whatever the ranges and keys hold: they are
    cut by range, token and then the clustering columns, so the rows of a hot
    key spread over several. Write the result with ``partitionBy("range_id")``:
    each file then holds one range in token order, and files of different
    ranges never overlap.
    """
    return _in_token_order(with_token(df, key, n_ranges), n_parts or n_ranges, clustering)


def balanced_token_ranges(
    df: DataFrame, key: str, n_ranges: int, buckets: int = 1 << 16
) -> DataFrame:
    """Cut the ring into ``n_ranges`` contiguous ranges of nearly equal row count.

    Rows are first counted per token (map-side combined, so a hot key is one
    row per task). A token goes to range ``floor(rows_before * n / N)``,
    where ``rows_before`` counts rows of smaller tokens; a range then holds
    at most ``ceil(N/n) + M`` rows, ``M`` being the largest single token's
    rows, and one token never splits. ``rows_before`` is a distributed
    prefix sum: tokens fall into ``buckets`` fixed slices of the ring, each
    slice's running sum is a window over that slice only (tokens are hash
    values, so slices are even), and slice offsets come from a table of at
    most ``buckets`` rows.

    Output: ``range_id``, ``lower`` (inclusive), ``upper`` (exclusive; the
    last range ends at 2**63-1 inclusive and shows it as its upper), ``rows``.
    """
    spark = df.sparkSession
    per_token = with_token(df.select(key), key).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_token.withColumn("bucket", token_range(F.col("token"), buckets))
    per_bucket = per_token.groupBy("bucket").agg(F.sum("n").alias("bucket_rows"))
    offsets = per_bucket.select(
        "bucket",
        (F.sum("bucket_rows").over(Window.orderBy("bucket")) - F.col("bucket_rows")).alias("offset"),
    )
    total = per_bucket.agg(F.sum("bucket_rows")).scalar()
    within = Window.partitionBy("bucket").orderBy("token")
    ranked = (
        per_token.join(F.broadcast(offsets), "bucket")
        .withColumn("before", F.col("offset") + F.sum("n").over(within) - F.col("n"))
        .withColumn(
            "range_id",
            F.least(F.floor(F.col("before") * n_ranges / total), F.lit(n_ranges - 1)).cast("int"),
        )
    )
    per_range = ranked.groupBy("range_id").agg(
        F.min("token").alias("first_token"), F.sum("n").alias("rows")
    )
    ids = spark.range(n_ranges).select(F.col("id").cast("int").alias("range_id"))
    filled = ids.join(per_range, "range_id", "left")
    # upper(r) = first token of the next non-empty range; lower(r) = upper(r-1).
    nxt = Window.orderBy("range_id").rowsBetween(1, Window.unboundedFollowing)
    upper = F.coalesce(F.min("first_token").over(nxt), F.lit(MAX_TOKEN))
    with_upper = filled.withColumn("upper", upper)
    prev = Window.orderBy("range_id")
    return with_upper.select(
        "range_id",
        F.coalesce(F.lag("upper").over(prev), F.lit(MIN_TOKEN)).alias("lower"),
        "upper",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def layout_by_token_bounds(
    df: DataFrame, key: str, lowers: Sequence[int], clustering: Sequence[str] = (), n_parts: int | None = None
) -> DataFrame:
    """As :func:`layout_by_token`, for contiguous ranges starting at ``lowers``.

    ``lowers`` are the ranges' inclusive lower bounds in ascending order (the
    first is the ring's minimum), e.g. from :func:`balanced_token_ranges`. A
    row's range is the number of later bounds its token reaches.
    """
    out = with_token(df, key)
    rid = F.lit(0)
    for b in list(lowers)[1:]:
        rid = rid + (F.col("token") >= F.lit(int(b))).cast("int")
    return _in_token_order(out.withColumn("range_id", rid.cast("int")), n_parts or len(lowers), clustering)
