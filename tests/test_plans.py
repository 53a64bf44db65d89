"""Plan shapes: filters reach the scan, reductions happen before shuffles."""

from pyspark.sql import functions as F

from ringload.operators.layout import spread_over
from ringload.operators.upsert import latest_by_key
from ringload.plans import ratings


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_ttl_filter_reaches_the_scan(spark, sf001, capsys):
    plan = plan_of(ratings.live_upsert_as_of(spark, sf001), capsys)
    assert "GreaterThan(write_ts,1774396800)" in plan


def test_upsert_limits_each_key_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(ratings.upsert_ratings(spark, sf001), capsys)
    # Formatted plans number operators bottom-up: a group limit runs before the exchange.
    steps = [line.split(") ", 1)[1].strip() for line in plan.splitlines()
             if line.startswith("(") and ") " in line]
    assert "WindowGroupLimit" in steps and "Exchange" in steps
    assert steps.index("WindowGroupLimit") < steps.index("Exchange")
    assert steps.count("WindowGroupLimit") == 2


def test_narrow_reports_read_only_their_columns(spark, sf001, capsys):
    plan = plan_of(ratings.ttl_expiry_schedule(spark, sf001), capsys)
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,write_ts:bigint>" in plan
    plan = plan_of(ratings.wide_partition_report(spark, sf001), capsys)
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_bulk_layout_merges_splits_without_a_shuffle(spark, capsys):
    many = spark.range(0, 1000, numPartitions=20).withColumn("v", F.col("id") * 2)
    plan = plan_of(spread_over(many, 5, 20), capsys)
    assert "Coalesce" in plan and "Exchange" not in plan
    plan = plan_of(spread_over(many, 40, 20), capsys)
    assert "RoundRobinPartitioning(40)" in plan


def test_upsert_keeps_every_column_whole(spark, capsys):
    df = spark.createDataFrame([(1, 1, "a", None)], "k int, t int, v string, w double")
    out = latest_by_key(df, ["k"], ["t"])
    assert out.columns == ["k", "t", "v", "w"]
