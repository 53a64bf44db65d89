"""Streaming jobs over the ratings and recommendation tables.

Each job reads a table folder as a file stream, processes whatever is there
(``availableNow``) and returns the final state of its sink; run again with the
same checkpoint it resumes where it stopped. The streams here keep state only
where the job needs it: copy removal keeps the ids it has seen, and the
hourly counts keep one counter per (hour, source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.plans.keyed_table import KeyedTable
from ringload.plans.ratings import RATING_KEYS, RATING_ORDER, RATINGS_AS_OF, RATINGS_TTL
from ringload.plans.recs import REC_KEYS, REC_ORDER, RECS_AS_OF, RECS_TTL
from ringload.session import fresh_dir, table_path
from ringload.sources import fs
from ringload.streaming.expiry import expiry_reports
from ringload.streaming.keyed_sink import upsert_stream


BYTES_PER_BATCH = 64 << 30


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with the stored schema.

    A single file is watched through its folder, filtered to its name. A
    backlog is read in batches of ``files_per_batch`` files, else 64 GiB.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if fs.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# Keyed sinks look for loads to merge after this many batches.
MERGE_EVERY = 16

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state (every id seen) in RocksDB, not executor heap.

    Applies only when the session has not chosen a provider; a query records
    its provider in its checkpoint on the first run.
    """
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def run_available(writer) -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_ratings_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_batch: int | None = None) -> KeyedTable:
    """Keep a (user_id, item_id) keyed table of the latest write, batch by batch."""
    run_available(
        upsert_stream(
            table_stream(spark, source, files_per_batch), target, checkpoint,
            name="ratings_upsert", keys=RATING_KEYS, order_by=RATING_ORDER,
            keyspace="ratings", table="latest", merge_every=MERGE_EVERY,
        )
    )
    return KeyedTable(spark, target)


def stream_upsert_ratings(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_upsert_ratings")
    kt = upsert_ratings_stream(spark, table_path(sf_dir, "ratings"), f"{target}/table",
                               f"{target}/_checkpoint")
    return kt.read()


def dedupe_ratings_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Pass each rating_id on once into an append-only Parquet sink.

    The stream remembers every id it passed (state store), since a copy may
    arrive in any later batch; the file sink and checkpoint make the output
    exactly-once across restarts.
    """
    use_disk_backed_state(spark)
    deduped = table_stream(spark, source, files_per_batch).dropDuplicates(["rating_id"])
    run_available(
        deduped.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out)
    )


def stream_dedupe_ratings(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_dedupe_ratings")
    dedupe_ratings_stream(spark, table_path(sf_dir, "ratings"), f"{target}/out", f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/out")


HOURLY_KEYS = ("hour", "source_key")


def hourly_writes_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int | None = None) -> KeyedTable:
    """Distinct writes per event hour and normalized source, updated per batch.

    Copies are dropped by rating_id first, then a streaming count per (hour,
    source) runs in update mode with no watermark, so rows that are days late
    still land in their own hour. Every batch upserts its updated counters;
    counters only grow, so the greatest is the latest. Keys can't be null:
    ``source_key`` is empty for a null source and ``=<source>`` for others.
    """
    use_disk_backed_state(spark)
    rows = table_stream(spark, source, files_per_batch).dropDuplicates(["rating_id"])
    # The UTC hour from epoch seconds, whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_ts")) / 3600) * 3600)
    counts = rows.groupBy(
        hour.alias("hour"),
        F.coalesce(F.concat(F.lit("="), F.lower(F.trim("source"))), F.lit("")).alias("source_key"),
    ).agg(F.count(F.lit(1)).alias("writes"))
    run_available(
        upsert_stream(
            counts, target, checkpoint, name="hourly_writes", keys=HOURLY_KEYS, order_by=("writes",),
            keyspace="ratings", table="hourly_writes", merge_every=MERGE_EVERY,
        ).outputMode("update")
    )
    return KeyedTable(spark, target)


def hourly_counts(table: KeyedTable) -> DataFrame:
    """The current counter per (hour, source)."""
    source = F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)"))
    return table.read().select("hour", source.alias("source"), "writes")


def stream_hourly_writes(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_hourly_writes")
    return hourly_counts(
        hourly_writes_stream(spark, table_path(sf_dir, "ratings"), f"{target}/table", f"{target}/_checkpoint")
    )


def recs_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                files_per_batch: int | None = None) -> KeyedTable:
    """Keep a (user_id, config_id) keyed table of the latest list, with a 7-day TTL."""
    run_available(
        upsert_stream(
            table_stream(spark, source, files_per_batch), target, checkpoint,
            name="recs_sink", keys=REC_KEYS, order_by=REC_ORDER, keyspace="recs", table="latest",
            ttl=RECS_TTL, write_time="write_ts", merge_every=MERGE_EVERY,
        )
    )
    return KeyedTable(spark, target)


def stream_recs_keyed_sink(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_recs_keyed_sink")
    kt = recs_stream(spark, table_path(sf_dir, "user_recs"), f"{target}/table", f"{target}/_checkpoint")
    return kt.read(as_of=RECS_AS_OF)


def expiry_stream(spark: SparkSession, source: str, target: str, checkpoint: str, known_until: int = 0,
                  ttl: int = RATINGS_TTL, files_per_batch: int | None = None) -> KeyedTable:
    """Keep a table of when each (user_id, item_id) ran out of time, with reports that late writes withdrew."""
    use_disk_backed_state(spark)
    reports = expiry_reports(
        table_stream(spark, source, files_per_batch), RATING_KEYS, "write_ts", "seq", "rating_id", ttl, known_until
    )
    # Timers would start batch after batch without new rows, and a run over what is there would never end.
    empty_batches = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(empty_batches)
    spark.conf.set(empty_batches, "false")
    try:
        run_available(
            upsert_stream(
                reports, target, checkpoint, name="rating_expiry", keys=(*RATING_KEYS, "expired_at"), order_by=("change",),
                keyspace="ratings", table="expiry", merge_every=MERGE_EVERY,
            ).outputMode("update")
        )
    finally:
        spark.conf.set(empty_batches, before)
    return KeyedTable(spark, target)


def expired_keys(table: KeyedTable, until: int) -> DataFrame:
    """The run-outs up to ``until`` (epoch seconds) that stand."""
    return table.read().where(~F.col("withdrawn") & (F.col("expired_at") <= until)).select(*RATING_KEYS, "expired_at", "rating_id")


def stream_expiry_events(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Every time a rating ran out of its seven days up to 2026-04-01, from the stream of writes."""
    target = target or fresh_dir(spark, "stream_expiry_events")
    table = expiry_stream(spark, table_path(sf_dir, "ratings"), f"{target}/table", f"{target}/_checkpoint", RATINGS_AS_OF)
    return expired_keys(table, RATINGS_AS_OF)


STREAM_EXPIRY_EVENTS_SQL = """
with writes as (
  select distinct on (user_id, item_id, write_ts) user_id, item_id, write_ts, rating_id
  from ratings order by user_id, item_id, write_ts, seq desc, rating_id desc
), followed as (
  select *, lead(write_ts) over (partition by user_id, item_id order by write_ts) as next from writes
)
select user_id, item_id, write_ts + 604800 as expired_at, rating_id from followed
where write_ts + 604800 <= 1775001600 and (next is null or next > write_ts + 604800)
"""
STREAM_HOURLY_WRITES_SQL = """
select date_trunc('hour', event_ts) as hour, lower(trim(source)) as source,
       count(distinct rating_id) as writes
from ratings group by all
"""
