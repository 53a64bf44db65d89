"""Structured Streaming sinks that keep keyed tables current.

A keyed table is a set of loads with completion markers, so a stream can
feed it without any state of its own: every micro-batch is reduced to its
latest row per key and written as one load named after the query and batch
id. If the query restarts from its checkpoint and replays a batch whose load
already has a marker, the batch is skipped; if the batch failed before its
marker, it is written again as a fresh attempt. Readers apply the usual
latest-write-wins view, so an older write arriving after a newer one never
replaces it and exact repeats change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ringload.operators.upsert import latest_by_key
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import FAN_IN, KeyedTable, load_id_for


def upsert_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    keyspace: str = "ks",
    table: str = "t",
    ttl: int | None = None,
    write_time: str | None = None,
    merge_every: int | None = None,
    fan_in: int = FAN_IN,
) -> DataStreamWriter:
    """A stream writer that upserts every micro-batch into a keyed table.

    ``name``, the query's id and the batch id name each load, which is what
    makes a replayed batch a no-op. With
    ``merge_every=n`` ``fan_in`` loads of like size are merged after every n-th batch, so
    reads scan few loads and rows are rewritten a few times only.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The query's id lives in its checkpoint: a restart keeps it, a new checkpoint gets another.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        input_uri = f"stream:{name}/{query}/batch={batch_id}"
        if KeyedTable(batch.sparkSession, target).is_loaded(load_id_for(input_uri)):
            return
        # The batch feeds a key check and the write: keep it for both, then let go.
        reduced = latest_by_key(batch, keys, order_by).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            export_frame(
                reduced, input_uri, target, keys=keys, keyspace=keyspace, table=table, ttl=ttl,
                order_by=order_by, write_time=write_time, mode="stream",
            )
        finally:
            reduced.unpersist()
        if merge_every and (batch_id + 1) % merge_every == 0:
            KeyedTable(batch.sparkSession, target).merge_similar(fan_in=fan_in)

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
