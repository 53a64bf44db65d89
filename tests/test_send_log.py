"""The log of a capped export: what each partition sent and when."""

import pytest

from ringload.plans import ratings
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.sources import fs

MBITS = 20


def test_log_of_an_export(spark, sf001, scratch):
    log = ratings.export_send_log(spark, sf001, mbits_per_sec=MBITS, target=scratch).toPandas()
    source = spark.read.parquet(f"{sf001}/ratings.parquet")
    stored = KeyedTable(spark, scratch).stored()
    assert stored.columns == source.columns and stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
    assert log["rows"].sum() == source.count() and sorted(log.partition) == list(range(len(log)))
    assert log.largest_send.max() <= 1 << 18 and (log.sends * log.largest_send >= log.bytes).all()
    took = (log.ended_at.max() - log.started_at.min()).total_seconds()
    assert log.bytes.sum() * 8 / (MBITS * 1e6) <= took


def test_large_rows_go_alone_and_empty_partitions_send_nothing(spark, scratch):
    rows = spark.range(0, 40, numPartitions=1).selectExpr("id", "if(id = 7, repeat('x', 5000), 'y') v").repartition(3).where("id <> 3")
    rows = rows.unionByName(spark.range(0).selectExpr("id", "'' v").repartition(2))
    load = export_frame(rows, "made-up", scratch, keys=("id",), mbits_per_sec=100, buffer_bytes=300, log_sends=True)
    log = KeyedTable(spark, scratch).send_log(load.load_id).collect()
    assert sum(r.rows for r in log) == 39 and sorted(r.partition for r in log) == list(range(len(log))) and len(log) <= 3
    assert sum(r.largest_send > 5000 for r in log) == 1 and sum(r.largest_send > 300 for r in log) == 1


def test_wrong_settings_make_no_table(spark, scratch):
    for wrong in ({"mbits_per_sec": 0}, {"mbits_per_sec": 10, "buffer_bytes": 0}, {}):
        with pytest.raises(ValueError):
            export_frame(spark.range(3), "made-up", scratch, keys=("id",), log_sends=True, **wrong)
    assert not fs.exists(spark, scratch)
