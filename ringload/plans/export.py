"""Export jobs: load a dataset into a keyed table once per input and target.

``export_bulk`` lays the rows out as large sorted files, one write partition
per whole 256 MiB of input, which tasks sort in small ranges (optionally ordered by ring token and paced under
a table-wide rate cap). ``export_batched`` appends through a fixed number of
writers without sorting. Both:

1. skip the input when this table already holds a completion marker for it;
2. check the requested definition against the stored one (columns, types,
   keys, options) before writing anything;
3. refuse null keys before writing anything;
4. store the spec if the table has none, write the rows as a new attempt,
   and only then write the marker.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.operators.layout import (
    DEFAULT_TARGET_MIB,
    DEFAULT_WRITERS,
    partitions_for_bytes,
    repartition_writers,
    row_hash,
    scan_partitions,
    sort_within_partitions_by_first_column,
    sorted_by_size,
)
from ringload.operators.normalize import normalize_rows
from ringload.operators.throttle import BUFFER_BYTES, task_slots, throttle
from ringload.operators.tokens import layout_by_token, layout_by_token_bounds
from ringload.plans.keyed_table import (
    LOAD_TS,
    ROW_GROUPS,
    KeyedTable,
    LoadResult,
    NullKeyError,
    TableSpec,
    load_id_for,
    require_non_null_keys,
    write_seconds,
)
from ringload.sources.parquet import input_bytes, normalize_input_uri, scan_parquet


def _spec_for(df: DataFrame, keyspace, table, keys, ttl, gc_grace, order_by, write_time, properties):
    return TableSpec(
        keyspace=keyspace,
        table=table,
        schema=df.schema,
        keys=tuple(keys),
        ttl=ttl,
        gc_grace=gc_grace,
        order_by=tuple(order_by),
        write_time=write_time,
        properties=dict(properties or {}),
    )


def export_frame(
    df: DataFrame,
    input_uri: str,
    target: str,
    *,
    keys: Sequence[str],
    keyspace: str = "ks",
    table: str = "t",
    ttl: int | None = None,
    gc_grace: int | None = None,
    order_by: Sequence[str] = (),
    write_time: str | None = None,
    properties: Mapping[str, str] | None = None,
    nulls: str = "keep",
    mode: str = "bulk",
    n_bytes: int | None = None,
    target_mib: int = DEFAULT_TARGET_MIB,
    writers: int = DEFAULT_WRITERS,
    mbits_per_sec: float | None = None,
    token_ranges: int | None = None,
    sent_bytes=None,
    input_partitions: int | None = None,
    token_bounds: Sequence[int] | None = None,
    buffer_bytes: int = BUFFER_BYTES,
    most_tasks: int | None = None,
    log_sends: bool = False,
) -> LoadResult:
    """Export one input (a DataFrame named by ``input_uri``) into ``target``.

    ``mode``: ``bulk`` (one partition per whole ``target_mib`` of ``n_bytes``,
    each sorted by the first column, or one partition per token range; without
    ``n_bytes`` the rows stay in the partitions they come in),
    ``batched`` (``writers`` round-robin writers, no sort) or ``stream`` (a
    micro-batch written in its own partitioning, sorted by the first column).
    With a rate cap, rows leave in sends of at most ``buffer_bytes``,
    ``sent_bytes`` (an accumulator) receives the bytes sent, and the cap is
    shared by the tasks that can run at once: ``most_tasks``, or what the
    session's cores allow. Name it for a cluster that grows by itself.
    ``log_sends`` stores with the rows what each partition sent and when, for
    :meth:`KeyedTable.send_log`.
    ``input_partitions``, when ``df`` is a file scan with row-wise steps only,
    lets the bulk layout of a small input merge scan splits instead of shuffling.
    ``token_ranges`` (a number of equal ranges) or ``token_bounds`` (ascending
    lower bounds) gives files that each hold one range of the first key's
    tokens, as many as the size asks for.
    """
    spark = df.sparkSession
    if mode not in ("bulk", "batched", "stream"):
        raise ValueError("mode must be 'bulk', 'batched' or 'stream'")
    if mbits_per_sec is not None and mbits_per_sec <= 0:
        raise ValueError("mbits_per_sec must be positive")
    if log_sends and mbits_per_sec is None:
        raise ValueError("only capped exports log their sends")
    if buffer_bytes <= 0:
        raise ValueError("buffer_bytes must be positive")
    kt = KeyedTable(spark, target)
    input_uri = normalize_input_uri(input_uri)
    load_id = load_id_for(input_uri)
    if kt.is_loaded(load_id):
        return LoadResult(load_id, True)
    requested = _spec_for(df, keyspace, table, keys, ttl, gc_grace, order_by, write_time, properties)
    spec = kt.check_spec(requested)
    rows = kt.bind(df, spec)
    require_non_null_keys(rows, spec.keys)
    spec = kt.create_if_absent(spec)
    rows = normalize_rows(rows, nulls)
    by_token = mode == "bulk" and bool(token_bounds or token_ranges)
    if by_token and {"token", "range_id"} & set(rows.columns):
        raise ValueError("a layout by token needs the column names token and range_id")

    if mode == "batched":
        laid_out = repartition_writers(rows, writers)
        concurrent = writers
    elif by_token:
        concurrent = max(partitions_for_bytes(n_bytes or 0, target_mib), token_ranges or len(token_bounds))
        lay_out, ranges = (layout_by_token_bounds, token_bounds) if token_bounds else (layout_by_token, token_ranges)
        laid_out = lay_out(rows, spec.keys[0], ranges, list(spec.keys[1:]), concurrent)
    elif mode == "stream" or n_bytes is None:
        # A micro-batch arrives already partitioned (by the upsert's shuffle), and so does a computed result.
        laid_out = sort_within_partitions_by_first_column(rows)
        concurrent = max(spark.sparkContext.defaultParallelism, 1)
    else:
        concurrent = partitions_for_bytes(n_bytes, target_mib)
        laid_out = sorted_by_size(rows, n_bytes, target_mib, input_partitions)
    if mbits_per_sec is not None:
        concurrent = min(concurrent, most_tasks or task_slots(spark) or concurrent)
        laid_out = throttle(laid_out, mbits_per_sec, concurrent, sent=sent_bytes, buffer_bytes=buffer_bytes, log=log_sends)
        if by_token:
            # Spark can't see that paced rows keep their order.
            laid_out = laid_out.sortWithinPartitions("range_id", "token", *spec.keys[1:])
    if by_token:
        return kt.write_load(laid_out.drop("token"), load_id, input_uri, folder_column="range_id")
    return kt.write_load(laid_out, load_id, input_uri)


def export_bulk(
    spark: SparkSession,
    input_path: str,
    target: str,
    *,
    keys: Sequence[str],
    target_mib: int = DEFAULT_TARGET_MIB,
    **kwargs,
) -> LoadResult:
    """Bulk-export a Parquet input: size-based partitions sorted by the first column."""
    df = scan_parquet(spark, input_path)
    return export_frame(
        df, input_path, target, keys=keys, mode="bulk",
        n_bytes=input_bytes(spark, input_path), target_mib=target_mib,
        input_partitions=scan_partitions(df), **kwargs,
    )


def export_batched(
    spark: SparkSession,
    input_path: str,
    target: str,
    *,
    keys: Sequence[str],
    writers: int = DEFAULT_WRITERS,
    **kwargs,
) -> LoadResult:
    """Append a Parquet input through ``writers`` writers, without sort or TTL."""
    df = scan_parquet(spark, input_path)
    kwargs.setdefault("ttl", None)
    kwargs.setdefault("gc_grace", None)
    return export_frame(df, input_path, target, keys=keys, mode="batched", writers=writers, **kwargs)


def export_batched_to_connector(
    spark: SparkSession,
    input_path: str,
    marker_dir: str,
    *,
    keys: Sequence[str],
    fmt: str,
    options: Mapping[str, str],
    writers: int = DEFAULT_WRITERS,
    keyspace: str = "ks",
    table: str = "t",
) -> LoadResult:
    """Append through an external Spark connector (e.g. a keyed-store data source).

    The table must already exist in the store (its CREATE text is the spec's
    ``create_statement``); this keeps only the spec and marker in ``marker_dir``.
    Any ``DataFrameWriter`` format works; a keyed-store connector needs its
    jar on the classpath and a live store.
    """
    df = scan_parquet(spark, input_path)
    kt = KeyedTable(spark, marker_dir)
    uri = normalize_input_uri(input_path)
    load_id = load_id_for(uri)
    if kt.is_loaded(load_id):
        return LoadResult(load_id, True)
    spec = kt.check_spec(_spec_for(df, keyspace, table, keys, None, None, (), None, None))
    rows = kt.bind(df, spec)
    require_non_null_keys(rows, spec.keys)
    kt.create_if_absent(spec)
    repartition_writers(rows, writers).write.format(fmt).options(**options).mode("append").save()
    kt.mark(load_id, "external", "", uri, None, 0)
    return LoadResult(load_id, False)


_PATH_SAFE = re.compile(r"^[A-Za-z0-9_.-]+$")


def export_loads_by(
    df: DataFrame,
    load_col: str,
    input_prefix: str,
    target: str,
    *,
    keys: Sequence[str],
    n_bytes: int,
    target_mib: int = DEFAULT_TARGET_MIB,
    after_load: Callable[[dict], None] | None = None,
    key_filters: bool = False,
    **kwargs,
) -> list[LoadResult]:
    """Export ``df`` as one load per value of ``load_col``, all in one Spark job.

    Each value becomes its own input (``<input_prefix>/<value>``) with its own
    marker, so a rerun skips finished values and readers see only values whose
    load completed. Rows are placed so that every write task holds one load's
    rows: each load gets partitions in proportion to its share of the input
    bytes, and a row's partition within its load comes from a hash of the row.
    With ``after_load``, loads become visible one by one in order of their
    value, and it is called with each new marker. ``key_filters`` stores with
    the loads which files may hold a key, for :meth:`KeyedTable.lookup`.
    """
    spark = df.sparkSession
    kt = KeyedTable(spark, target)
    spec_kwargs = {k: kwargs[k] for k in ("keyspace", "table", "ttl", "gc_grace", "order_by",
                                          "write_time", "properties") if k in kwargs}
    keyspace = spec_kwargs.get("keyspace", "ks")
    table = spec_kwargs.get("table", "t")
    data = df.drop(load_col)
    requested = _spec_for(
        data, keyspace, table, keys, spec_kwargs.get("ttl"), spec_kwargs.get("gc_grace"),
        spec_kwargs.get("order_by", ()), spec_kwargs.get("write_time"), spec_kwargs.get("properties"),
    )
    spec = kt.check_spec(requested)
    rows = kt.bind(df.withColumn(load_col, F.col(load_col).cast("string")), spec, carry=[load_col])

    # One small aggregate, before anything is written: rows, null keys and the
    # newest write per load value (bounded by the number of loads).
    seconds = write_seconds(rows, spec.write_time)
    newest_of = (F.max(seconds) if seconds is not None else F.lit(None).cast("bigint")).alias("newest")
    null_key = None
    for k in spec.keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    per_load = rows.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("n"), newest_of, F.count_if(null_key).alias("null_keys")
    ).collect()
    if any(r["null_keys"] for r in per_load):
        raise NullKeyError(f"null value in key column(s) {', '.join(spec.keys)}")
    spec = kt.create_if_absent(spec)
    counts = {r[0]: int(r["n"]) for r in per_load}
    newest = {r[0]: r["newest"] for r in per_load}
    for v in counts:
        if v is None or not _PATH_SAFE.match(v):
            raise ValueError(f"load values must be non-null, path-safe text, not {v!r}")
    marked = kt.marked_load_ids()
    todo = {
        v: c for v, c in counts.items()
        if load_id_for(normalize_input_uri(f"{input_prefix}/{v}")) not in marked
    }
    if not todo:
        return [LoadResult(load_id_for(f"{input_prefix}/{v}"), True) for v in counts]
    total_rows = max(sum(counts.values()), 1)
    parts, offsets, next_offset = {}, {}, 0
    for v in sorted(todo):
        share = int(n_bytes * todo[v] / total_rows)
        parts[v] = partitions_for_bytes(share, target_mib)
        offsets[v] = next_offset
        next_offset += parts[v]
    plan = spark.createDataFrame(
        [(v, offsets[v], parts[v]) for v in sorted(todo)],
        f"{load_col} string, _offset int, _parts int",
    )
    attempt, path = kt.new_attempt_path("multi")
    pending = rows.join(F.broadcast(plan), load_col, "inner")
    pid = F.col("_offset") + F.pmod(row_hash(spec.schema), F.col("_parts")).cast("int")
    first = spec.schema.fieldNames()[0]
    laid_out = (
        pending.repartitionById(next_offset, pid)
        .sortWithinPartitions(load_col, F.col(first).asc_nulls_first())
        .drop("_offset", "_parts")
    )
    load_ts = int(time.time() * 1_000_000)
    laid_out.withColumn(LOAD_TS, F.lit(load_ts).cast("bigint")).write.partitionBy(load_col).mode(
        "errorifexists"
    ).options(**ROW_GROUPS).parquet(path)
    results = []
    for v in sorted(todo):
        uri = normalize_input_uri(f"{input_prefix}/{v}")
        results.append(LoadResult(load_id_for(uri), False, todo[v], f"{path}/{load_col}={v}"))

    if key_filters:
        kt.store_key_filters([res.path for res in results], spec.keys)

    def mark(res: LoadResult) -> dict:
        value = res.path.rsplit("=", 1)[1]
        return kt.mark(res.load_id, attempt, res.path, f"{input_prefix}/{value}", res.rows, load_ts,
                       newest_write=newest.get(value))

    if after_load:
        for res in results:
            after_load(mark(res))
        return results
    # Markers are independent small files; create them concurrently.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(mark, results))
    return results
