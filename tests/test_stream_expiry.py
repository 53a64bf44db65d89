"""Reports of keys that run out of time, from streams in any order; the small writes are made up for the tests."""

import time

from ringload.plans import ratings
from ringload.streaming import expiry, jobs
from tests.helpers import assert_same


def test_any_order_copies_and_restarts(spark, sf001, duck, scratch):
    rows = ratings.ratings(spark, sf001)
    parts = rows.unionByName(rows.limit(500)).randomSplit([1.0] * 4, seed=3)
    for part in parts:  # each run resumes from the last one's checkpoint
        part.repartition(2).write.mode("append").parquet(f"{scratch}/in")
        table = jobs.expiry_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/_checkpoint", ratings.RATINGS_AS_OF)
    assert_same(jobs.expired_keys(table, ratings.RATINGS_AS_OF), duck, jobs.STREAM_EXPIRY_EVENTS_SQL)
    assert table.read().where("withdrawn").count() > 0
    loads = table.stored().count()
    jobs.expiry_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/_checkpoint", ratings.RATINGS_AS_OF)
    assert table.stored().count() == loads


def test_a_key_is_reported_without_a_further_write(spark, scratch):
    schema = "user_id long, item_id long, write_ts long, seq long, rating_id long"
    now = int(time.time())

    def run(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        table = jobs.expiry_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/_checkpoint", ttl=20)
        return {tuple(r) for r in jobs.expired_keys(table, now + 1000).collect()}

    assert run((1, 1, now, 0, 10), (2, 2, now - 500, 1, 11), (None, 2, now - 500, 1, 12)) == {(2, 2, now - 480, 11)}
    time.sleep(max(0, now + 21 - time.time()))
    # Another key's write brings the next batch; a late one withdraws a report.
    assert run((3, 3, now + 900, 2, 13), (2, 2, now - 485, 3, 14)) == {(1, 1, now + 20, 10), (2, 2, now - 465, 14)}


def test_keys_share_the_state_of_their_group(spark, scratch):
    """Two groups hold 300 keys of text and number, each written twice."""
    rows = [(f"k{i % 100}", i % 3, t, i, i * 10 + t) for i in range(300) for t in (5, 12 + i % 2 * 10)]
    spark.createDataFrame(rows, "name string, part int, at long, nth long, id long").write.parquet(f"{scratch}/in")
    jobs.use_disk_backed_state(spark)
    stream = expiry.expiry_reports(jobs.table_stream(spark, f"{scratch}/in"), ["name", "part"], "at", "nth", "id", 10, 1000, groups=2)
    writer = stream.writeStream.format("memory").queryName("grouped_keys").outputMode("update").option("checkpointLocation", f"{scratch}/_checkpoint")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    got = {tuple(r) for r in spark.table("grouped_keys").collect()}
    assert got == {(n, p, t + 10, w, 1, False) for n, p, t, i, w in rows if t > 5 or i % 2}
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= 2
