"""Partition counts, ring tokens and token-range layouts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringload.functions.hashing import murmur3_token_bytes, murmur3_token_fixed
from ringload.operators.layout import MIB, partitions_for_bytes, sorted_by_size
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.operators.tokens import MAX_TOKEN, MIN_TOKEN, balanced_token_ranges, layout_by_token, with_token
from ringload.plans import warehouse


@pytest.mark.parametrize(
    "n_bytes,expected",
    [(0, 1), (256 * MIB, 1), (512 * MIB - 1, 1), (512 * MIB, 2), (10 << 30, 40), (1 << 40, 4096)],
)
def test_partitions_for_bytes(n_bytes, expected):
    assert partitions_for_bytes(n_bytes) == expected


def _tok(value, width):
    data = np.frombuffer(int(value).to_bytes(width, "big", signed=True), dtype=np.uint8).reshape(1, -1)
    return int(murmur3_token_fixed(data)[0])


def test_token_vectors():
    assert [_tok(v, 4) for v in (0, 1, 2, 3, 128)] == [
        -3485513579396041028, -4069959284402364209, -3248873570005575792, 9010454139840013625,
        -9081975895656599623,
    ]
    assert _tok(1, 8) == 6292367497774912474
    assert _tok(128, 8) == 78142285821850151
    assert int(murmur3_token_bytes([b"123"])[0]) == -7468325962851647638


def test_token_udf_matches_scalar_model(spark):
    df = spark.createDataFrame([(1,), (128,), (None,), (-5,)], "k bigint")
    got = {r["k"]: r["token"] for r in with_token(df, "k").collect()}
    assert got[1] == 6292367497774912474 and got[128] == 78142285821850151 and got[None] is None
    assert got[-5] == _tok(-5, 8)


def test_token_range_counts_sf001(spark, sf001):
    rows = {r["range_id"]: r["rows"] for r in warehouse.token_range_counts(spark, sf001).collect()}
    assert rows == {0: 3787, 1: 3696, 2: 3887, 3: 3630}


def test_layout_files_do_not_overlap(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select("o_orderkey", "o_custkey")
    layout_by_token(orders, "o_orderkey", 16, ["o_custkey"], 40).write.partitionBy("range_id").parquet(scratch)
    back = spark.read.parquet(scratch).select("token", "range_id", F.input_file_name().alias("f"))
    per_file = back.groupBy("f").agg(F.min("token").alias("lo"), F.max("token").alias("hi"),
                                     F.count_distinct("range_id").alias("ranges")).collect()
    assert all(r["ranges"] == 1 for r in per_file)
    spans = sorted((r["lo"], r["hi"]) for r in per_file)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_hot_key_spreads_over_files(spark, scratch):
    # Made-up rows, a third of them of one user.
    rows = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) as user_id", "id as item_id")
    for n, layout in enumerate(({"token_ranges": 4}, {"token_bounds": [MIN_TOKEN, 0]})):
        export_frame(rows, f"made-up/{n}", f"{scratch}/{n}", keys=("user_id", "item_id"), n_bytes=30 << 20, target_mib=1, **layout)
        table = KeyedTable(spark, f"{scratch}/{n}")
        assert sorted(table.stored().collect()) == sorted(rows.collect())
        table.stored().withColumn("f", F.input_file_name()).write.parquet(f"{scratch}/named/{n}")
        files = with_token(spark.read.parquet(f"{scratch}/named/{n}"), "user_id").groupBy("f").agg(
            F.count("*").alias("rows"), F.min("token").alias("lo"), F.max("token").alias("hi")
        ).collect()
        assert 30 <= len(files) <= 34 and max(r["rows"] for r in files) < 2_000
        spans = sorted((r["lo"], r["hi"]) for r in files)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_balanced_ranges_bound(spark):
    # A made-up key column with one hot key holding a third of the rows.
    rows = [(7,)] * 300 + [(i,) for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint")
    out = sorted(balanced_token_ranges(df, "k", 8).collect(), key=lambda r: r["range_id"])
    assert [r["range_id"] for r in out] == list(range(8))
    assert out[0]["lower"] == MIN_TOKEN and out[-1]["upper"] == MAX_TOKEN
    assert all(a["upper"] == b["lower"] for a, b in zip(out, out[1:]))
    assert sum(r["rows"] for r in out) == len(rows)
    tokens = [int(t) for t in murmur3_token_fixed(
        np.frombuffer(b"".join(int(k).to_bytes(8, "big", signed=True) for (k,) in rows), dtype=np.uint8).reshape(-1, 8))]
    for r in out:
        inside = sum(1 for t in tokens if r["lower"] <= t < r["upper"] or (r["range_id"] == 7 and t == MAX_TOKEN))
        assert inside == r["rows"]
        assert r["rows"] <= -(-len(rows) // 8) + 300


def test_spread_over_merges_or_deals(spark):
    from ringload.operators.layout import rows_per_partition, spread_over

    many = spark.range(0, 1000, numPartitions=20)
    merged = spread_over(many, 5, 20)
    counts = [r.rows for r in rows_per_partition(merged, 5).orderBy("partition").collect()]
    assert len(counts) == 5 and sum(counts) == 1000 and min(counts) > 0
    few = spark.range(0, 1000, numPartitions=2)
    dealt = [r.rows for r in rows_per_partition(spread_over(few, 7, 2), 7).collect()]
    assert len(dealt) == 7 and sum(dealt) == 1000 and max(dealt) - min(dealt) <= 1


def test_token_udf_text_and_int_keys(spark):
    text = spark.createDataFrame([("123",), (None,), ("é😀",)], "k string")
    got = {r.k: r.token for r in with_token(text, "k").collect()}
    assert got["123"] == -7468325962851647638 and got[None] is None
    assert got["é😀"] == int(murmur3_token_bytes(["é😀".encode("utf-8")])[0])
    ints = spark.createDataFrame([(0,), (1,), (128,)], "k int")
    got = {r.k: r.token for r in with_token(ints, "k").collect()}
    assert got == {0: -3485513579396041028, 1: -4069959284402364209, 128: -9081975895656599623}


def test_large_partitions_are_sorted_in_ranges(spark, scratch):
    # One value holds half of all rows, some rows have none, and others repeat.
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 11 > 0, F.col("id") * 7919 % 10_007).alias("key"),
        (F.col("id") % 50_000).alias("other"), F.array(F.col("id").cast("string"), F.lit(None)).alias("texts"),
        F.create_map(F.lit("id"), F.col("id")).alias("map"), F.timestamp_seconds("id").alias("at"),
    )
    laid = sorted_by_size(rows, 6 * MIB, target_mib=3, sorted_mib=1)
    laid.write.parquet(scratch)
    back = spark.read.schema(rows.schema).parquet(scratch)
    flat = lambda df: df.withColumn("map", F.to_json("map"))
    assert flat(back).exceptAll(flat(rows)).isEmpty() and back.count() == 60_000
    files = {}
    for r in back.select("key", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("at")).orderBy("f", "at").collect():
        files.setdefault(r.f, []).append(-1 if r.key is None else r.key)
    assert len(files) == 2 and all(keys == sorted(keys) for keys in files.values())
    assert min(map(len, files.values())) > 20_000
    # No task sorts a whole partition: the rows are in more ranges than there are files.
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(key" in plan and ", 6)" in plan
