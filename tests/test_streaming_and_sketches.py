"""Streams fed in several batches with a restart, and approximate summaries."""

from pyspark.sql import functions as F

from ringload.plans import ratings
from ringload.plans.keyed_table import KeyedTable
from ringload.sources import fs
from ringload.streaming import jobs
from ringload.streaming.new_loads import export_new_loads
from tests.helpers import duck_rows, spark_rows


def _split_input(spark, sf001, scratch, parts=6):
    """ratings cut into several files, so a stream sees several batches."""
    src = f"{scratch}/ratings_parts"
    spark.read.parquet(f"{sf001}/ratings.parquet").repartition(parts).write.parquet(src)
    return src


def test_stream_upsert_survives_restart(spark, sf001, scratch, duck):
    src = _split_input(spark, sf001, scratch)
    target, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    jobs.upsert_ratings_stream(spark, src, target, ckpt, files_per_batch=2)
    kt = jobs.upsert_ratings_stream(spark, src, target, ckpt, files_per_batch=2)
    assert kt.markers().count() == 3
    assert spark_rows(kt.read()) == duck_rows(duck, ratings.UPSERT_RATINGS_SQL)


def test_stream_dedupe_across_batches(spark, sf001, scratch, duck):
    src = _split_input(spark, sf001, scratch)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.dedupe_ratings_stream(spark, src, out, ckpt, files_per_batch=1)
    jobs.dedupe_ratings_stream(spark, src, out, ckpt, files_per_batch=1)
    got = spark.read.parquet(out)
    assert got.count() == got.select("rating_id").distinct().count()
    assert spark_rows(got) == duck_rows(duck, ratings.DEDUPE_EXACT_ROWS_SQL)


def test_stream_hourly_counts_in_batches(spark, sf001, scratch, duck):
    src = _split_input(spark, sf001, scratch)
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        table = jobs.hourly_writes_stream(spark, src, f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=2)
        assert spark_rows(jobs.hourly_counts(table)) == duck_rows(duck, jobs.STREAM_HOURLY_WRITES_SQL)


def test_folder_finished_late_is_exported_without_new_files(spark, scratch):
    def run():
        export_new_loads(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt", keys=("id",))
        return KeyedTable(spark, f"{scratch}/table")

    for name, start in (("a", 0), ("b", 10)):
        spark.range(start, start + 10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", name == "a").parquet(f"{scratch}/in/{name}")
    assert run().read().count() == 10
    fs.write_text(spark, f"{scratch}/in/b/_SUCCESS", "")
    assert run().read().count() == 20
    assert run().stored().count() == 20


def test_approx_distinct_keys_within_5pct(spark, sf001, duck):
    got = {r["day"]: (r["rows"], r["approx_keys"]) for r in ratings.approx_distinct_keys(spark, sf001).collect()}
    exact = dict(((d, (n, k)) for d, n, k in duck.sql(
        "select cast(to_timestamp(write_ts) at time zone 'UTC' as date), count(*), "
        "count(distinct (user_id, item_id)) from ratings group by 1").fetchall()))
    assert set(got) == set(exact)
    for day, (n, k) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - k) <= 0.05 * k


def test_hot_keys_exact_enough(spark, sf001, duck):
    got = {r["user_id"]: r["est_rows"] for r in ratings.approx_hot_partition_keys(spark, sf001).collect()}
    n = duck.sql("select count(*) from ratings").fetchall()[0][0]
    exact = dict(duck.sql("select user_id, count(*) from ratings group by 1").fetchall())
    assert all(c < 0.01 * n or u in got for u, c in exact.items())
    assert all(exact[u] >= 0.005 * n and abs(est - exact[u]) <= 0.005 * n for u, est in got.items())


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = ratings.sample_export_preview(spark, sf001)
    b = ratings.sample_export_preview(spark, sf001)
    n = spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert sorted(a.collect()) == sorted(b.collect())
    assert abs(a.count() - 0.01 * n) <= 4 * (0.01 * n) ** 0.5
    assert a.exceptAll(spark.read.parquet(f"{sf001}/ratings.parquet")).count() == 0


def test_hourly_counts_use_utc_hours_in_any_session_zone(spark, sf001, duck):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark_rows(jobs.stream_hourly_writes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == duck_rows(duck, jobs.STREAM_HOURLY_WRITES_SQL)


def test_keyed_sink_compacts_while_streaming(spark, sf001, scratch, duck):
    from ringload.streaming.keyed_sink import upsert_stream

    src = _split_input(spark, sf001, scratch)
    writer = upsert_stream(
        jobs.table_stream(spark, src, 1), f"{scratch}/table", f"{scratch}/ckpt", name="compacting",
        keys=ratings.RATING_KEYS, order_by=ratings.RATING_ORDER, merge_every=2, fan_in=2,
    )
    kt = jobs.run_available(writer) or jobs.KeyedTable(spark, f"{scratch}/table")
    assert len(kt.completed_paths()) <= 3
    assert spark_rows(kt.read()) == duck_rows(duck, ratings.UPSERT_RATINGS_SQL)
