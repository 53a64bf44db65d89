"""Table-wide rate limiting of the rows a write sends."""

from __future__ import annotations

import math
import time

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

BUFFER_BYTES = 1 << 20
#: What a logged send adds to each of its rows. The values repeat, so Parquet stores them once per send.
SEND = "_send"
SEND_TYPE = (
    T.StructType().add("partition", "integer").add("number", "long").add("bytes", "long").add("started_at", "timestamp").add("ended_at", "timestamp")
)


def task_slots(spark: SparkSession) -> int | None:
    """How many tasks the session can run at once; None where that isn't known.

    It isn't on a cluster that grows by itself, or if a default parallelism
    is set, which hides the number of cores.
    """
    conf = spark.sparkContext.getConf()
    if conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true" or conf.contains("spark.default.parallelism"):
        return None
    # Executors that are still starting don't count as cores yet.
    asked = int(conf.get("spark.executor.instances", "0")) * int(conf.get("spark.executor.cores", "1"))
    return max(1, max(spark.sparkContext.defaultParallelism, asked) // int(conf.get("spark.task.cpus", "1")))


def sends(batch, buffer_bytes: int):
    """Cut a batch into pieces of at most ``buffer_bytes``; a larger row goes alone."""
    if batch.num_rows < 2 or batch.nbytes <= buffer_bytes:
        yield batch
        return
    half = batch.num_rows // 2
    yield from sends(batch.slice(0, half), buffer_bytes)
    yield from sends(batch.slice(half), buffer_bytes)


def throttle(df: DataFrame, mbits_per_sec: float, concurrent_tasks: int, sent=None, buffer_bytes: int = BUFFER_BYTES,
             log: bool = False) -> DataFrame:
    """Pace every partition so that all of them together stay under a cap.

    The cap (``mbits_per_sec``, 1 Mbit = 10**6 bits) is for the whole table,
    so each task gets ``cap / concurrent_tasks``, where ``concurrent_tasks``
    bounds how many write tasks can run at once: the smaller of the partition
    count and the cluster's :func:`task_slots`. A task holding ``b`` bytes then needs at least ``b / (cap / w)``
    seconds, and the slowest task at least the table's bytes over the cap.

    Rows pass as Arrow batches of at most ``buffer_bytes`` in their existing
    order; the bytes counted are the batches' buffers. Empty partitions send nothing and do not wait.
    ``sent``, a Spark accumulator, receives the bytes that passed. With
    ``log`` every row also carries its send (partition, number, bytes, start
    and end), so that the rows that were stored are their own log: what a lost
    task sent isn't in it.
    """
    if mbits_per_sec is None or mbits_per_sec <= 0:
        raise ValueError("mbits_per_sec must be positive")
    if concurrent_tasks <= 0:
        raise ValueError("concurrent_tasks must be positive")
    if buffer_bytes <= 0:
        raise ValueError("buffer_bytes must be positive")
    bytes_per_sec = float(mbits_per_sec) * 1e6 / 8.0 / int(concurrent_tasks)

    def with_log(batch, number, started, ended):
        send = [TaskContext.get().partitionId(), number, batch.nbytes, math.floor(started * 1e6), math.ceil(ended * 1e6)]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC")]
        fields = [pa.repeat(pa.scalar(value, kind), batch.num_rows) for value, kind in zip(send, kinds, strict=True)]
        own = pa.StructArray.from_arrays(fields, SEND_TYPE.names)
        return pa.RecordBatch.from_arrays([*batch.columns, own], [*batch.schema.names, SEND])

    def pace(batches):
        start = None
        total = number = 0
        clock = ended = 0.0
        for batch in (piece for whole in batches for piece in sends(whole, buffer_bytes)):
            if start is None:
                start, clock = time.monotonic(), time.time()
            started = ended
            total += batch.nbytes
            wait = start + total / bytes_per_sec - time.monotonic()
            if wait > 0:
                time.sleep(wait)
            if sent is not None:
                sent.add(batch.nbytes)
            ended = time.monotonic() - start
            yield with_log(batch, number, clock + started, clock + ended) if log else batch
            number += 1

    return df.mapInArrow(pace, T.StructType([*df.schema.fields, T.StructField(SEND, SEND_TYPE)]) if log else df.schema)


def send_log(sent: DataFrame) -> DataFrame:
    """One row per partition of stored rows that carry their sends; partitions that sent rows are numbered from 0."""
    sends = sent.groupBy(f"{SEND}.partition", f"{SEND}.number").agg(
        F.count("*").alias("rows"), F.max(f"{SEND}.bytes").alias("bytes"), F.min(f"{SEND}.started_at").alias("started_at"), F.max(f"{SEND}.ended_at").alias("ended_at")
    )
    partitions = sends.groupBy("partition").agg(
        F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"), F.count("*").alias("sends"), F.max("bytes").alias("largest_send"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
    )
    # One row per partition: few enough to number in one task.
    return partitions.withColumn("partition", F.row_number().over(Window.orderBy("partition")) - 1)
