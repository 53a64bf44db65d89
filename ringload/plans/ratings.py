"""Jobs over ``ratings``: the keyed ratings table, its upserts and reports.

ratings is one row per delivered rating write. Redelivered copies repeat a
write whole (same ``rating_id``); a key (user_id, item_id) is written many
times, and the latest write is the one with the greatest ``write_ts``, then
``seq``, then ``rating_id``. One user may hold a large share of all rows, so
every job here either groups by the full key or combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringload.functions.json import decode_with_status
from ringload.operators.history import validity_intervals
from ringload.operators.json_changes import changes_per_key
from ringload.operators.layout import (
    DEFAULT_TARGET_MIB,
    partitions_for_bytes,
    rows_per_partition,
    scan_partitions,
    spread_by_two_keys,
    spread_over,
)
from ringload.operators.overlap import key_sketches, overwritten_keys
from ringload.operators.tokens import balanced_token_ranges as _balanced_token_ranges
from ringload.operators.ttl import expire_by_ttl as _expire_by_ttl
from ringload.operators.upsert import drop_copies, latest_by_key
from ringload.plans.export import export_bulk, export_frame, export_loads_by
from ringload.plans.keyed_table import KeyedTable
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import input_bytes, scan_parquet

RATING_KEYS = ("user_id", "item_id")
RATING_ORDER = ("write_ts", "seq", "rating_id")
RATINGS_TTL = 604800
RATINGS_AS_OF = 1775001600  # 2026-04-01 00:00:00 UTC
DAY_SECONDS = 86400


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, "ratings"))


def utc_day(epoch_seconds_col) -> F.Column:
    """UTC calendar date of an epoch-seconds column (no session time zone involved)."""
    return F.date_from_unix_date(F.floor(epoch_seconds_col / DAY_SECONDS).cast("int"))


# ---- scans, copies, upserts, expiry -------------------------------------------


def scan_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ratings whole: every row and column, stored schema and order."""
    return ratings(spark, sf_dir)


def dedupe_exact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redelivered copies dropped: one row per distinct write (rating_id)."""
    return drop_copies(ratings(spark, sf_dir))


def upsert_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (user_id, item_id): the latest write, taken whole."""
    return latest_by_key(ratings(spark, sf_dir), RATING_KEYS, RATING_ORDER)


def expire_ratings(spark: SparkSession, sf_dir: str, ttl: int = RATINGS_TTL,
                   as_of: int = RATINGS_AS_OF) -> DataFrame:
    """The ratings rows still live at ``as_of`` (copies kept)."""
    return _expire_by_ttl(ratings(spark, sf_dir), "write_ts", ttl, as_of)


def live_upsert_as_of(spark: SparkSession, sf_dir: str, ttl: int = RATINGS_TTL,
                      as_of: int = RATINGS_AS_OF) -> DataFrame:
    """The keyed ratings table as readers see it: expire, then latest per key.

    Expiring first is exact here because the ordering starts with the write
    time, and it lets the filter reach the Parquet scan.
    """
    live = _expire_by_ttl(ratings(spark, sf_dir), "write_ts", ttl, as_of)
    return latest_by_key(live, RATING_KEYS, RATING_ORDER)


# ---- reports -------------------------------------------------------------------


def duplicate_write_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys written more than once: writes, distinct writes, copies, time span."""
    return (
        ratings(spark, sf_dir)
        .groupBy(*RATING_KEYS)
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("rating_id").alias("distinct_writes"),
            F.min("write_ts").alias("first_write_ts"),
            F.max("write_ts").alias("last_write_ts"),
        )
        .where(F.col("writes") > 1)
        .select(
            *RATING_KEYS, "writes", "distinct_writes",
            (F.col("writes") - F.col("distinct_writes")).alias("copies"),
            "first_write_ts", "last_write_ts",
        )
    )


SEQ_BUCKET = 1 << 16


def late_write_report(spark: SparkSession, sf_dir: str, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Writes that arrive (by ``seq``) after a newer write of the same key.

    ``newer_write_ts`` is the greatest write time among the key's rows with a
    strictly smaller seq (copies share a seq, so they never see each other).
    A key's rows are cut into arrival buckets of ``seq_bucket`` seq values:
    the running maximum runs inside one (key, bucket) only, and the maximum
    of all earlier buckets comes from a per-(key, bucket) aggregate, so even a
    key holding a third of all rows is spread over many tasks.
    """
    r = ratings(spark, sf_dir).select("rating_id", *RATING_KEYS, "write_ts", "seq").withColumn(
        "_b", F.floor(F.col("seq") / F.lit(seq_bucket))
    )
    per_bucket = r.groupBy(*RATING_KEYS, "_b").agg(F.max("write_ts").alias("_bmax"))
    before_bucket = per_bucket.select(
        *RATING_KEYS, "_b",
        F.max("_bmax").over(
            Window.partitionBy(*RATING_KEYS).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prev"),
    )
    in_bucket = Window.partitionBy(*RATING_KEYS, "_b").orderBy("seq").rangeBetween(
        Window.unboundedPreceding, -1
    )
    newer = F.greatest(F.col("_prev"), F.col("_inside"))
    return (
        r.withColumn("_inside", F.max("write_ts").over(in_bucket))
        .join(before_bucket, [*RATING_KEYS, "_b"])
        .withColumn("newer_write_ts", newer)
        .where(F.col("newer_write_ts") > F.col("write_ts"))
        .withColumn("delay_seconds", F.col("newer_write_ts") - F.col("write_ts"))
        .dropDuplicates(["rating_id"])
        .select("rating_id", *RATING_KEYS, "write_ts", "seq", "newer_write_ts", "delay_seconds")
    )


def upsert_tie_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys whose latest write time is shared by different writes.

    Aggregations only: distinct writes and the tie-break winner per (key,
    write time), then the latest write time per key; both reduce map-side.
    """
    r = ratings(spark, sf_dir).select("rating_id", *RATING_KEYS, "write_ts", "seq")
    per_time = r.groupBy(*RATING_KEYS, "write_ts").agg(
        F.count_distinct("rating_id").alias("candidates"),
        F.max_by("rating_id", F.struct("seq", "rating_id")).alias("winner_rating_id"),
    )
    latest = latest_by_key(per_time, RATING_KEYS, ["write_ts"])
    return latest.where(F.col("candidates") > 1).select(
        *RATING_KEYS, "write_ts", "candidates", "winner_rating_id"
    )


def ttl_expiry_schedule(spark: SparkSession, sf_dir: str, ttl: int = RATINGS_TTL) -> DataFrame:
    """Keys of the upserted table expiring per UTC day.

    A key's winner has the key's greatest write_ts, so only that maximum is
    needed: a plain hash aggregate of one long per key.
    """
    latest = ratings(spark, sf_dir).groupBy(*RATING_KEYS).agg(F.max("write_ts").alias("w"))
    return (
        latest.groupBy(utc_day(F.col("w") + F.lit(ttl)).alias("expiry_date"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def wide_partition_report(spark: SparkSession, sf_dir: str, threshold: float = 0.01) -> DataFrame:
    """Partition keys (user_id) holding over ``threshold`` of the upserted rows."""
    keys = ratings(spark, sf_dir).select(*RATING_KEYS).distinct()
    per_user = keys.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_user.agg(F.sum("rows")).scalar()
    return (
        per_user.withColumn("share", F.col("rows") / total)
        .where(F.col("share") > threshold)
        .select("user_id", "rows", "share")
    )


# ---- JSON over props -------------------------------------------------------------

PROPS_SCHEMA = "device string, pos int, ctx string"


def decoded_props(df: DataFrame) -> DataFrame:
    d = decode_with_status("props", PROPS_SCHEMA)
    return df.withColumn("_d", d).select(
        "*",
        F.col("_d.status").alias("status"),
        F.col("_d.value.device").alias("device"),
        F.col("_d.value.pos").alias("pos"),
        F.col("_d.value.ctx").alias("ctx"),
    ).drop("_d")


def json_decode_quarantine(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Decode props into (device, pos, ctx); bad JSON is kept aside with its text.

    One pass writes every distinct write with its status, partitioned by
    status; the ``status=error`` part is the quarantine (rating_id and raw
    props). The job never fails on a bad document.
    """
    target = target or fresh_dir(spark, "json_decode_quarantine")
    r = drop_copies(ratings(spark, sf_dir).select("rating_id", "props"))
    decoded = decoded_props(r)
    decoded.write.partitionBy("status").parquet(target)
    out = spark.read.parquet(target)
    return out.select("rating_id", "status", "device", "pos", "ctx")


def quarantine_path(target: str) -> str:
    return f"{target}/status=error"


def props_device_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct writes per normalized source and decoded device, clean props only.

    Rows are not filtered on their status before grouping (a filter would be
    pushed into the scan and parse every document a second time); instead
    only clean rows are counted, and groups left with no clean row dropped.
    """
    d = decoded_props(ratings(spark, sf_dir).select("rating_id", "source", "props"))
    clean_id = F.when(F.col("status") == "ok", F.col("rating_id"))
    return (
        d.groupBy(F.lower(F.trim("source")).alias("source"), F.lower("device").alias("device"))
        .agg(F.count_distinct(clean_id).alias("writes"))
        .where(F.col("writes") > 0)
    )


def json_changes_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What changed inside ``props``, at any depth, from one write of a key to its next."""
    return changes_per_key(ratings(spark, sf_dir), RATING_KEYS, RATING_ORDER, "rating_id", "props")


# ---- approximate summaries ---------------------------------------------------------


def approx_distinct_keys(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of write_ts: exact rows and HyperLogLog++ distinct keys."""
    r = ratings(spark, sf_dir)
    return r.groupBy(utc_day(F.col("write_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*RATING_KEYS), rsd).alias("approx_keys"),
    )


def approx_hot_partition_keys(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """user_ids holding at least ``share`` of ratings rows.

    Candidates come from Spark's frequent-items sketch (one pass, a summary
    of about ``2/share`` counters per task merged up a tree); their counts
    then come from a second pass that groups every row as "that candidate"
    or "other", so the output counts are exact and N comes for free.
    """
    r = ratings(spark, sf_dir).select("user_id")
    candidates = r.stat.freqItems(["user_id"], share / 2).first()[0]
    candidates = [int(c) for c in candidates if c is not None]
    bucket = F.when(F.col("user_id").isin(candidates), F.col("user_id")) if candidates else F.lit(None)
    counts = r.groupBy(bucket.cast("bigint").alias("user_id")).agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return (
        counts.where(F.col("user_id").isNotNull())
        .withColumn("share", F.col("est_rows") / total)
        .where(F.col("share") >= share)
        .select("user_id", "est_rows", "share")
    )


def sample_export_preview(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                          seed: int = 20260401) -> DataFrame:
    """A repeatable Bernoulli sample of rows (each row, copies too, kept independently)."""
    return ratings(spark, sf_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


# ---- layouts ------------------------------------------------------------------------


def repartition_by_size(spark: SparkSession, sf_dir: str, target_mib: int = DEFAULT_TARGET_MIB) -> DataFrame:
    """Rows per write partition when ratings is spread one partition per whole T MiB."""
    path = table_path(sf_dir, "ratings")
    n = partitions_for_bytes(input_bytes(spark, path), target_mib)
    scan = scan_parquet(spark, path)
    return rows_per_partition(spread_over(scan, n, scan_partitions(scan)), n)


def sort_within_partitions(spark: SparkSession, sf_dir: str, target_mib: int = 1,
                           target: str | None = None) -> DataFrame:
    """Bulk-export ratings at T MiB partitions and check each file's order.

    The stored files are read back with their file name and row position;
    ``out_of_order`` counts adjacent pairs in a file whose later rating_id is
    smaller.
    """
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "sort_within_partitions")
    export_bulk(spark, path, target, keys=RATING_KEYS, keyspace="ratings", table="by_key",
                order_by=RATING_ORDER, target_mib=target_mib)
    stored = KeyedTable(spark, target).stored()
    rows = stored.select(
        "rating_id",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
    )
    prev = F.lag("rating_id").over(Window.partitionBy("file").orderBy("pos"))
    flagged = rows.withColumn("bad", (prev.isNotNull() & (F.col("rating_id") < prev)).cast("int"))
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def balanced_token_ranges(spark: SparkSession, sf_dir: str, n_ranges: int = 8) -> DataFrame:
    """8 contiguous ring ranges of user_id tokens with nearly equal row counts."""
    return _balanced_token_ranges(ratings(spark, sf_dir), "user_id", n_ranges)


# ---- exports ------------------------------------------------------------------------


def export_once(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Export ratings, then the identical request again: the rerun is skipped.

    Returns stored rows (before any upsert) and completed loads.
    """
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "export_once")
    for _ in range(2):
        export_bulk(spark, path, target, keys=RATING_KEYS, keyspace="ratings", table="by_key",
                    order_by=RATING_ORDER)
    kt = KeyedTable(spark, target)
    loads = kt.markers().agg(F.count(F.lit(1))).scalar()
    return kt.stored().agg(F.count(F.lit(1)).alias("stored_rows")).select(
        "stored_rows", loads.cast("bigint").alias("loads")
    )


def export_throttled(spark: SparkSession, sf_dir: str, mbits_per_sec: float = 200,
                     target: str | None = None) -> DataFrame:
    """Bulk-export ratings under a table-wide cap; return the stored rows."""
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "export_throttled")
    export_bulk(spark, path, target, keys=RATING_KEYS, keyspace="ratings", table="by_key",
                order_by=RATING_ORDER, mbits_per_sec=mbits_per_sec)
    return KeyedTable(spark, target).stored()


def export_send_log(spark: SparkSession, sf_dir: str, mbits_per_sec: float = 200, buffer_bytes: int = 1 << 18,
                    target: str | None = None) -> DataFrame:
    """Bulk-export ratings under a table-wide cap in small sends; return what each partition sent and when."""
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "export_send_log")
    load = export_bulk(spark, path, target, keys=RATING_KEYS, keyspace="ratings", table="by_key", order_by=RATING_ORDER,
                       target_mib=1, mbits_per_sec=mbits_per_sec, buffer_bytes=buffer_bytes, log_sends=True)
    return KeyedTable(spark, target).send_log(load.load_id)


def with_day(df: DataFrame) -> DataFrame:
    """Adds ``_day``, the UTC day of write_ts as text."""
    return df.withColumn("_day", F.date_format(utc_day(F.col("write_ts")), "yyyy-MM-dd"))


def export_daily_ratings(spark: SparkSession, sf_dir: str, target: str, **kwargs) -> None:
    """Export ratings as one load per UTC day of write_ts, in one job."""
    path = table_path(sf_dir, "ratings")
    export_loads_by(
        with_day(scan_parquet(spark, path)), "_day", f"{path}#day", target, keys=RATING_KEYS, n_bytes=input_bytes(spark, path),
        keyspace="ratings", table="daily", order_by=RATING_ORDER, **kwargs,
    )


def export_ratings_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Export ratings as one load per UTC day of write_ts; read the table back.

    All days go out in one Spark job, each with its own marker, so a rerun
    skips finished days and the result does not depend on load order.
    """
    target = target or fresh_dir(spark, "export_ratings_upsert")
    export_daily_ratings(spark, sf_dir, target)
    return KeyedTable(spark, target).read()


def export_ratings_compacted(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Daily loads of ratings merged into one load of winners, then read back.

    After compaction a read scans one load instead of one per day, and the
    table reads exactly as before: one row per key, its latest write.
    """
    target = target or fresh_dir(spark, "export_ratings_compacted")
    export_daily_ratings(spark, sf_dir, target)
    kt = KeyedTable(spark, target)
    kt.compact()
    return kt.read()


def tiered_compaction(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Daily loads of ratings, with loads of like size merged as they arrive; what each day cost.

    Per UTC day: its rows, the keys that a reader then finds, the loads that a
    reader then scans, and the rows that merging wrote again.
    """
    table = KeyedTable(spark, target or fresh_dir(spark, "tiered_compaction"))
    open_loads: list[dict] = []
    days = []

    def merge(marker: dict) -> None:
        open_loads[:], rewritten = table.merge_similar([*open_loads, marker])
        days.append((marker["input"].rsplit("/", 1)[1], marker["rows"], len(open_loads), rewritten))

    export_daily_ratings(spark, sf_dir, table.path, after_load=merge)
    new_keys = with_day(ratings(spark, sf_dir)).groupBy(*RATING_KEYS).agg(F.min("_day").alias("day")).groupBy("day").agg(F.count("*").alias("new_keys"))
    # One row per day from here on.
    log = spark.createDataFrame(days, "day string, load_rows bigint, open_loads int, rewritten_rows bigint").join(new_keys, "day", "left")
    keys = F.sum(F.coalesce("new_keys", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return log.withColumn("keys", keys).select(F.to_date("day").alias("day"), "load_rows", "keys", "open_loads", "rewritten_rows")


def export_by_balanced_tokens(spark: SparkSession, sf_dir: str, n_ranges: int = 8,
                              target: str | None = None) -> DataFrame:
    """Bulk-export ratings in row-balanced token ranges of user_id, each in files of its own.

    Equal token ranges are uneven when one partition key is hot; cutting the
    ring at balanced bounds keeps every range within ceil(N/n) + M rows (M:
    the hot key's rows), and files of different ranges never overlap in token.
    Returns, per range, its bounds and the rows in its files, read back from disk.
    """
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "export_by_balanced_tokens")
    ranges = _balanced_token_ranges(ratings(spark, sf_dir), "user_id", n_ranges).orderBy("range_id")
    bounds = [(r["range_id"], r["lower"], r["upper"]) for r in ranges.collect()]
    export_frame(
        scan_parquet(spark, path), path, target, keys=RATING_KEYS, keyspace="ratings",
        table="by_token", order_by=RATING_ORDER, n_bytes=input_bytes(spark, path),
        token_bounds=[lower for _, lower, _ in bounds],
    )
    stored = KeyedTable(spark, target).stored().select(F.input_file_name().alias("file"))
    per_range = stored.groupBy(
        F.regexp_extract("file", r"/range_id=(\d+)/", 1).cast("int").alias("range_id")
    ).agg(F.count(F.lit(1)).alias("rows"))
    bounds_df = spark.createDataFrame(bounds, "range_id int, lower bigint, upper bigint")
    return bounds_df.join(per_range, "range_id", "left").select(
        "range_id", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def export_ratings(spark: SparkSession, sf_dir: str, target: str, **kwargs):
    """Bulk-export ratings keyed by (user_id, item_id) (helper for scenarios)."""
    path = table_path(sf_dir, "ratings")
    kwargs.setdefault("order_by", RATING_ORDER)
    return export_frame(
        scan_parquet(spark, path), path, target, keys=RATING_KEYS, keyspace="ratings",
        table="by_key", n_bytes=input_bytes(spark, path), **kwargs,
    )


def ratings_history(spark: SparkSession, sf_dir: str, ttl: int = RATINGS_TTL, target: str | None = None) -> DataFrame:
    """From when to when readers saw each write, in a table keyed by (user_id, item_id, valid_from)."""
    target = target or fresh_dir(spark, "ratings_history")
    history = validity_intervals(ratings(spark, sf_dir), RATING_KEYS, "write_ts", ("seq", "rating_id"), ttl).select(
        *RATING_KEYS, "valid_from", "valid_to", "rating_id", "rating", "event_ts", "seq", "source", "props"
    )
    export_frame(history, f"{table_path(sf_dir, 'ratings')}#history", target, keys=(*RATING_KEYS, "valid_from"),
                 keyspace="ratings", table="history", order_by=("seq", "rating_id"))
    return KeyedTable(spark, target).read()


def two_key_layout(spark: SparkSession, sf_dir: str, files: int = 64, target: str | None = None) -> DataFrame:
    """Write ratings so that one user's or one item's rows lie in few files; each file's rows and ranges of both keys."""
    target = target or fresh_dir(spark, "two_key_layout")
    spread_by_two_keys(ratings(spark, sf_dir), *RATING_KEYS, files, "rating_id").write.parquet(target)
    extremes = [f(key).alias(f"{name}_{key}") for key in RATING_KEYS for name, f in (("min", F.min), ("max", F.max))]
    written = spark.read.parquet(target).groupBy(F.input_file_name().alias("name")).agg(F.count("*").alias("rows"), *extremes)
    number = F.row_number().over(Window.orderBy("name")) - 1
    return written.select(number.alias("file"), "rows", *(f"{name}_{key}" for key in RATING_KEYS for name in ("min", "max")))


def load_overlap_estimate(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Per daily load of ratings, an estimate of how many of its keys earlier loads hold already.

    Each load leaves a sketch of its keys, and a new load is compared with the
    sketches alone.
    """
    target = target or fresh_dir(spark, "load_overlap_estimate")
    key_sketches(with_day(ratings(spark, sf_dir)), "_day", RATING_KEYS).write.parquet(target)
    overlaps = overwritten_keys(spark.read.parquet(target), "_day")
    return overlaps.select(F.to_date("_day").alias("day"), "rows", "overwritten_keys")


# ---- reference SQL (DuckDB) for the exactly stated jobs ---------------------------------

_LATEST = "qualify row_number() over (partition by user_id, item_id order by write_ts desc, seq desc, rating_id desc) = 1"

SCAN_RATINGS_SQL = "select * from ratings"
DEDUPE_EXACT_ROWS_SQL = "select distinct * from ratings"
EXPORT_ONCE_SQL = "select count(*) as stored_rows, 1::bigint as loads from ratings"
SORT_WITHIN_PARTITIONS_SQL = "select count(*) as rows, 0::bigint as out_of_order from ratings"
UPSERT_RATINGS_SQL = f"select * from ratings {_LATEST}"
EXPIRE_RATINGS_SQL = "select * from ratings where write_ts + 604800 > 1775001600"
LIVE_UPSERT_AS_OF_SQL = f"select * from (select * from ratings {_LATEST}) where write_ts + 604800 > 1775001600"
DUPLICATE_WRITE_REPORT_SQL = """
select user_id, item_id, count(*) as writes, count(distinct rating_id) as distinct_writes,
       count(*) - count(distinct rating_id) as copies,
       min(write_ts) as first_write_ts, max(write_ts) as last_write_ts
from ratings group by user_id, item_id having count(*) > 1
"""
LATE_WRITE_REPORT_SQL = """
select distinct r.rating_id, r.user_id, r.item_id, r.write_ts, r.seq,
       n.newer_write_ts, n.newer_write_ts - r.write_ts as delay_seconds
from ratings r
join lateral (select max(o.write_ts) as newer_write_ts from ratings o
              where o.user_id = r.user_id and o.item_id = r.item_id and o.seq < r.seq) n on true
where n.newer_write_ts > r.write_ts
"""
UPSERT_TIE_REPORT_SQL = """
with top as (
  select * from ratings
  qualify write_ts = max(write_ts) over (partition by user_id, item_id)
)
select user_id, item_id, max(write_ts) as write_ts, count(distinct rating_id) as candidates,
       arg_max(rating_id, (seq, rating_id)) as winner_rating_id
from top group by user_id, item_id having count(distinct rating_id) > 1
"""
TTL_EXPIRY_SCHEDULE_SQL = """
select cast(to_timestamp(max_ts + 604800) at time zone 'UTC' as date) as expiry_date, count(*) as keys
from (select user_id, item_id, max(write_ts) as max_ts from ratings group by all)
group by 1
"""
WIDE_PARTITION_REPORT_SQL = """
with k as (select distinct user_id, item_id from ratings),
     u as (select user_id, count(*) as rows from k group by user_id)
select user_id, rows, rows / (select count(*) from k) as share from u
where rows / (select count(*) from k) > 0.01
"""


def ratings_delta_export(spark: SparkSession, sf_dir: str, since: int = RATINGS_AS_OF - DAY_SECONDS, until: int = RATINGS_AS_OF,
                         ttl: int = RATINGS_TTL, target: str | None = None) -> DataFrame:
    """What changed in the live ratings table between two times, exported as one load.

    A key is ``added``, ``removed`` (its other columns are null) or
    ``replaced`` by another write. A copy of the table that applies these rows
    holds what the table holds at ``until``. Running it again for the same
    times and target exports nothing.
    """
    path = table_path(sf_dir, "ratings")
    target = target or fresh_dir(spark, "ratings_delta_export")

    def live(at: int) -> DataFrame:
        return latest_by_key(_expire_by_ttl(ratings(spark, sf_dir).where(F.col("write_ts") <= at), "write_ts", ttl, at), RATING_KEYS, RATING_ORDER)

    before = live(since).select(*RATING_KEYS, F.col("rating_id").alias("old_id"))
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("rating_id").isNull(), "removed").otherwise("replaced")
    changes = live(until).join(before, list(RATING_KEYS), "full").where("not rating_id <=> old_id").select(
        *RATING_KEYS, change.alias("change"), "rating_id", "rating", "event_ts", "write_ts", "seq", "source", "props"
    )
    export_frame(changes, f"{path}#changes={since}-{until}", target, keys=RATING_KEYS, keyspace="ratings", table="changes", mode="stream")
    return KeyedTable(spark, target).stored()


RATINGS_DELTA_EXPORT_SQL = """
with before as (
  select * from (select * from ratings where write_ts <= 1774915200
    qualify row_number() over (partition by user_id, item_id order by write_ts desc, seq desc, rating_id desc) = 1)
  where write_ts + 604800 > 1774915200
),
after as (
  select * from (select * from ratings where write_ts <= 1775001600
    qualify row_number() over (partition by user_id, item_id order by write_ts desc, seq desc, rating_id desc) = 1)
  where write_ts + 604800 > 1775001600
)
select coalesce(a.user_id, b.user_id), coalesce(a.item_id, b.item_id),
  case when b.rating_id is null then 'added' when a.rating_id is null then 'removed' else 'replaced' end,
  a.rating_id, a.rating, a.event_ts, a.write_ts, a.seq, a.source, a.props
from after a full join before b on a.user_id = b.user_id and a.item_id = b.item_id
where a.rating_id is distinct from b.rating_id
"""


def likes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct writes that rate an item from 4 to 5."""
    liked = ratings(spark, sf_dir).where("rating between 4 and 5")
    return liked.select("rating_id", "user_id", "item_id", "event_ts", "seq").distinct()


def next_liked_items(spark: SparkSession, sf_dir: str, k: int = 10, target: str | None = None) -> DataFrame:
    """For each item, the ``k`` items that users most often liked next, exported by (item_id, position).

    Likes follow each other within a user's day; a second, short pass joins
    the last like of a day to the first of the user's next one. So no task
    holds all likes of a user who has very many.
    """
    at = F.struct("event_ts", "seq")
    dated = likes(spark, sf_dir).withColumn("day", F.floor(F.unix_seconds("event_ts") / DAY_SECONDS))
    within = dated.select("item_id", F.lead("item_id").over(Window.partitionBy("user_id", "day").orderBy("event_ts", "seq")).alias("next_item_id"))
    days = dated.groupBy("user_id", "day").agg(F.min_by("item_id", at).alias("first"), F.max_by("item_id", at).alias("last"))
    across = days.select(F.col("last").alias("item_id"), F.lead("first").over(Window.partitionBy("user_id").orderBy("day")).alias("next_item_id"))
    pairs = within.union(across).where("item_id <> next_item_id").groupBy("item_id", "next_item_id").agg(F.count("*").alias("times"))
    position = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("times"), "next_item_id"))
    top = pairs.withColumn("position", position).where(F.col("position") <= k).select("item_id", "position", "next_item_id", "times")
    target = target or fresh_dir(spark, "next_liked_items")
    export_frame(top, f"{table_path(sf_dir, 'ratings')}#next_liked", target, keys=("item_id", "position"), keyspace="ratings",
                 table="next_liked", mode="stream")
    return KeyedTable(spark, target).read()


NEXT_LIKED_ITEMS_SQL = """
with l as (select distinct rating_id, user_id, item_id, event_ts, seq from ratings where rating between 4 and 5),
n as (select item_id, lead(item_id) over (partition by user_id order by event_ts, seq) as next_item_id from l),
p as (select item_id, next_item_id, count(*) as times from n where item_id <> next_item_id group by all)
select item_id, row_number() over (partition by item_id order by times desc, next_item_id) as position, next_item_id, times
from p qualify position <= 10
"""

RATINGS_HISTORY_SQL = """
with writes as (
  select distinct on (user_id, item_id, write_ts) * from ratings order by user_id, item_id, write_ts, seq desc, rating_id desc
)
select user_id, item_id, write_ts as valid_from,
       least(lead(write_ts) over (partition by user_id, item_id order by write_ts), write_ts + 604800) as valid_to,
       rating_id, rating, event_ts, seq, source, props
from writes
"""
