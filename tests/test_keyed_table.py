"""Keyed tables: definitions, upserts, expiry, reruns, failures and rate caps."""

import time

import pytest
from pyspark.sql import functions as F

from ringload.functions import cql
from ringload.operators.normalize import normalize_rows, violations
from ringload.operators.ttl import expire_by_ttl
from ringload.operators.upsert import latest_by_key
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable, NullKeyError, SpecConflict, TableSpec

# Made-up writes: repeated keys, a null in the winner, a tie on write time.
F3 = [
    (1, "a", "old", 10.0, 100, 1),
    (1, "a", "new", None, 200, 2),
    (1, "b", "only", 5.0, 100, 3),
    (2, "a", "tie1", 1.0, 150, 4),
    (2, "a", "tie2", 2.0, 150, 5),
    (3, "a", "stale", 7.0, 50, 6),
]
F3_SCHEMA = "pk int, ck string, v string, score double, write_ts bigint, seq bigint"


@pytest.fixture
def f3(spark):
    return spark.createDataFrame(F3, F3_SCHEMA)


def test_upsert_then_ttl(f3):
    latest = {(r.pk, r.ck): r for r in latest_by_key(f3, ["pk", "ck"], ["write_ts", "seq"]).collect()}
    assert {k: r.v for k, r in latest.items()} == {(1, "a"): "new", (1, "b"): "only", (2, "a"): "tie2", (3, "a"): "stale"}
    assert latest[(1, "a")].score is None
    live = expire_by_ttl(latest_by_key(f3, ["pk", "ck"], ["write_ts", "seq"]), "write_ts", 100, 200)
    assert sorted(r.v for r in live.collect()) == ["new", "tie2"]
    for ttl in (0, -1, None):
        assert expire_by_ttl(f3, "write_ts", ttl, 200).count() == 6


def test_upsert_is_idempotent(f3):
    once = latest_by_key(f3, ["pk", "ck"], ["write_ts", "seq"])
    twice = latest_by_key(once, ["pk", "ck"], ["write_ts", "seq"])
    assert sorted(once.collect()) == sorted(twice.collect())


# Made-up rows covering every null the strict policy rejects.
F2_SCHEMA = "id bigint, name string, tags array<string>, paths array<array<string>>, score double"
F2 = [
    (1, "a", ["x", "y"], [["p", "q"], ["r"]], 1.5),
    (2, "", [], [[]], None),
    (3, "é😀", ["x", "x"], [], float("nan")),
    (4, None, ["x"], [["p"]], 0.0),
    (5, "b", None, [["p"]], 0.0),
    (6, "c", ["x", None], [["p"]], 0.0),
    (7, "d", ["x"], [None], 0.0),
    (8, "e", ["x"], [[None]], 0.0),
]


def test_create_and_insert_statements(spark):
    df = spark.createDataFrame(F2[:1], F2_SCHEMA)
    cols = cql.schema_columns(df.schema)
    base = ("CREATE TABLE if not exists ks.t (id bigint, name text, tags list<text>, "
            "paths LIST<frozen<LIST<text>>>, score double, PRIMARY KEY (id))")
    assert cql.create_statement("ks", "t", cols, ["id"]) == base
    assert cql.create_statement("ks", "t", cols, ["id"], 60) == base + " WITH default_time_to_live = 60"
    assert cql.create_statement("ks", "t", cols, ["id"], 60, 0) == (
        base + " WITH default_time_to_live = 60 AND gc_grace_seconds = 0")
    assert cql.create_statement("ks", "t", cols, ["id"], None, 0) == base + " WITH gc_grace_seconds = 0"
    assert cql.insert_statement("ks", "t", df.columns) == "insert into ks.t (id,name,tags,paths,score) values (?,?,?,?,?)"
    assert cql.cql_type("map<string,array<int>>") == "map<text,frozen<list<int>>>"
    assert cql.cql_type("decimal(10,2)") == "decimal" and cql.cql_type("binary") == "blob"
    with pytest.raises(cql.UnsupportedType):
        cql.cql_type("struct<a:int>")


def test_null_policy(spark):
    df = spark.createDataFrame(F2, F2_SCHEMA)
    assert normalize_rows(df, "keep").count() == 8
    faults = df.select("id", F.explode(violations(df)).alias("f")).select("id", "f.reason").collect()
    assert {(r.id, r.reason) for r in faults} == {
        (4, "null_text"), (5, "null_list"), (6, "null_element"), (7, "null_element"), (8, "null_inner_element"),
    }
    assert normalize_rows(df.where("id <= 3"), "error").count() == 3
    with pytest.raises(Exception):
        normalize_rows(df, "error").collect()


def _export(df, uri, target, **kw):
    kw.setdefault("keys", ("pk", "ck"))
    kw.setdefault("order_by", ("write_ts", "seq"))
    return export_frame(df, uri, target, **kw)


def test_rerun_is_skipped_and_second_target_is_not(spark, f3, scratch):
    first = _export(f3, "mem://f3", f"{scratch}/a")
    again = _export(f3, "mem://f3/", f"{scratch}/a")
    other = _export(f3, "mem://f3", f"{scratch}/b")
    assert not first.skipped and again.skipped and not other.skipped
    kt = KeyedTable(spark, f"{scratch}/a")
    assert kt.stored().count() == 6 and kt.markers().count() == 1
    assert kt.spec().create_statement.startswith("CREATE TABLE if not exists ks.t (pk int, ck text")


def test_later_load_wins_and_binds_by_name(spark, f3, scratch):
    target = f"{scratch}/t"
    _export(f3, "mem://one", target)
    newer = spark.createDataFrame([(300, 9, 1, "a", "newest", 0.5)],
                                  "write_ts bigint, seq bigint, pk int, ck string, v string, score double")
    _export(newer, "mem://two", target)
    got = {(r.pk, r.ck): r.v for r in KeyedTable(spark, target).read().collect()}
    assert got[(1, "a")] == "newest"


def test_definition_errors_before_any_write(spark, f3, scratch):
    target = f"{scratch}/t"
    _export(f3, "mem://one", target)
    with pytest.raises(SpecConflict):
        _export(f3.drop("score"), "mem://two", target)
    with pytest.raises(SpecConflict):
        _export(f3, "mem://three", target, keys=("pk",))
    with pytest.raises(SpecConflict):
        _export(f3.withColumn("seq", F.col("seq").cast("int")), "mem://four", target)
    assert KeyedTable(spark, target).markers().count() == 1


def test_null_key_refused(spark, scratch):
    df = spark.createDataFrame([(None, "a", "v", 1.0, 1, 1)], F3_SCHEMA)
    with pytest.raises(NullKeyError):
        _export(df, "mem://nullkey", f"{scratch}/t")
    assert KeyedTable(spark, f"{scratch}/t").spec() is None


def test_empty_input_gives_empty_table_and_marker(spark, scratch):
    df = spark.createDataFrame([], F3_SCHEMA)
    res = _export(df, "mem://empty", f"{scratch}/t")
    kt = KeyedTable(spark, f"{scratch}/t")
    assert res.rows == 0 and kt.read().count() == 0 and kt.markers().count() == 1


def test_failed_load_invisible_then_completed(spark, f3, scratch):
    target = f"{scratch}/t"
    # A made-up fault: one row raises inside the write job.
    broken = f3.withColumn("v", F.when(F.col("seq") == 6, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        _export(broken, "mem://f3", target)
    kt = KeyedTable(spark, target)
    assert kt.markers().count() == 0 and kt.read().count() == 0
    # Whether the failed attempt left a folder depends on where the job failed.
    before = kt.unmarked_attempts().collect()
    assert len(before) <= 1 and not any(r.load_completed for r in before)
    _export(f3, "mem://f3", target)
    assert kt.read().count() == 4 and kt.stored().count() == 6
    after = kt.unmarked_attempts().collect()
    assert len(after) == len(before) and all(r.load_completed for r in after)


def test_rate_cap_respected(spark, scratch):
    big = spark.range(12000).select(
        (F.col("id") % 7).cast("int").alias("pk"),
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("ck"),
        F.repeat(F.lit("x"), 40).alias("v"),
        F.rand(1).alias("score"),
        F.col("id").alias("write_ts"),
        F.col("id").alias("seq"),
    )
    cap = 2.0  # Mbit/s for the whole table
    sent = spark.sparkContext.accumulator(0)
    t0 = time.time()
    res = _export(big, "mem://big", f"{scratch}/t", mbits_per_sec=cap, n_bytes=0, sent_bytes=sent)
    elapsed = time.time() - t0
    stored = KeyedTable(spark, f"{scratch}/t").stored()
    assert res.rows == 12000 and stored.count() == 12000
    assert sent.value > 0
    assert elapsed >= sent.value * 8 / (cap * 1e6)


def test_spec_roundtrip():
    from pyspark.sql import types as T

    spec = TableSpec("ks", "t", T.StructType([T.StructField("a", T.LongType())]), ("a",), ttl=5, gc_grace=-1)
    again = TableSpec.from_json(spec.to_json())
    assert again == spec and again.gc_grace is None


def test_loads_by_day_rerun_and_partial(spark, f3, scratch):
    from ringload.plans.export import export_loads_by

    target = f"{scratch}/t"
    days = f3.withColumn("day", F.when(F.col("write_ts") < 150, F.lit("d1")).otherwise(F.lit("d2")))
    first = export_loads_by(days.where("day = 'd1'"), "day", "mem://f3", target,
                            keys=("pk", "ck"), order_by=("write_ts", "seq"), n_bytes=0)
    assert [r.skipped for r in first] == [False]
    both = export_loads_by(days, "day", "mem://f3", target, keys=("pk", "ck"),
                           order_by=("write_ts", "seq"), n_bytes=0)
    assert sorted((r.rows, r.skipped) for r in both) == [(3, False)]
    again = export_loads_by(days, "day", "mem://f3", target, keys=("pk", "ck"),
                            order_by=("write_ts", "seq"), n_bytes=0)
    assert all(r.skipped for r in again)
    kt = KeyedTable(spark, target)
    assert kt.stored().count() == 6 and kt.markers().count() == 2
    assert sorted(r.v for r in kt.read().collect()) == ["new", "only", "stale", "tie2"]


def test_compaction_keeps_the_view(spark, f3, scratch):
    target = f"{scratch}/t"
    for i, row in enumerate(F3):
        _export(spark.createDataFrame([row], F3_SCHEMA), f"mem://row{i}", target)
    kt = KeyedTable(spark, target)
    before = sorted(kt.read().collect())
    res = kt.compact()
    assert res.rows == 4
    assert sorted(kt.read().collect()) == before
    assert kt.stored().count() == 4 and len(kt.completed_paths()) == 1
    assert _export(spark.createDataFrame([F3[0]], F3_SCHEMA), "mem://row0", target).skipped
    _export(spark.createDataFrame([(3, "a", "fresh", 1.0, 60, 7)], F3_SCHEMA), "mem://late", target)
    assert kt.compact().rows == 4
    got = {(r.pk, r.ck): r.v for r in kt.read().collect()}
    assert got[(3, "a")] == "fresh" and len(kt.completed_paths()) == 1


def test_expired_loads_are_skipped_unread(spark, f3, scratch):
    target = f"{scratch}/t"
    old = spark.createDataFrame([r for r in F3 if r[4] <= 100], F3_SCHEMA)
    new = spark.createDataFrame([r for r in F3 if r[4] > 100], F3_SCHEMA)
    _export(old, "mem://old", target, ttl=100, write_time="write_ts")
    _export(new, "mem://new", target, ttl=100, write_time="write_ts")
    kt = KeyedTable(spark, target)
    assert len(kt.completed_paths()) == 2
    # At 200 every write at or before 100 has expired: the first load is not even listed.
    assert len(kt.completed_paths(expired_before=200 - 100)) == 1
    assert sorted(r.v for r in kt.read(as_of=200).collect()) == ["new", "tie2"]
    assert sorted(r.v for r in kt.read(as_of=150).collect()) == ["new", "only", "tie2"]


def test_unmarked_attempt_with_rows_is_reported(spark, f3, scratch):
    target = f"{scratch}/t"
    _export(f3, "mem://one", target)
    kt = KeyedTable(spark, target)
    # A made-up crash: rows reach an attempt folder but the marker is never written.
    _, path = kt.new_attempt_path("crashed")
    f3.write.parquet(path)
    rows = kt.unmarked_attempts().collect()
    assert [(r.load_id, r.load_completed) for r in rows] == [("crashed", False)]
    assert rows[0].bytes > 0 and rows[0].files >= 1
    assert kt.read().count() == 4


def test_loads_by_day_with_a_map_column(spark, scratch):
    from ringload.plans.export import export_loads_by

    df = spark.createDataFrame(
        [(1, {"a": 1}, "d1"), (2, None, "d1"), (3, {"b": 2}, "d2")], "id bigint, attrs map<string,int>, day string"
    )
    res = export_loads_by(df, "day", "mem://maps", f"{scratch}/t", keys=("id",), n_bytes=0)
    assert sorted(r.rows for r in res) == [1, 2]
    assert KeyedTable(spark, f"{scratch}/t").read().count() == 3


def test_bulk_export_by_token_ranges(spark, scratch):
    from ringload.operators.tokens import with_token

    df = spark.range(2000).select(F.col("id").alias("pk"), (F.col("id") % 3).alias("ck"),
                                  F.col("id").alias("write_ts"), F.col("id").alias("seq"))
    _export(df, "mem://ranges", f"{scratch}/t", token_ranges=4, mbits_per_sec=50.0)
    kt = KeyedTable(spark, f"{scratch}/t")
    stored = kt.stored()
    assert stored.count() == 2000 and kt.read().count() == 2000
    spans = (
        with_token(stored.withColumn("f", F.input_file_name()), "pk", 4)
        .groupBy("range_id", "f").agg(F.min("token").alias("lo"), F.max("token").alias("hi")).collect()
    )
    assert {r.range_id for r in spans} == {0, 1, 2, 3} and len({r.f for r in spans}) == len(spans) <= 7
    spans = sorted((r.lo, r.hi) for r in spans)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_loads_by_day_refuse_null_keys_before_writing(spark, scratch):
    from ringload.plans.export import export_loads_by

    # Made-up rows, one with a null key.
    df = spark.createDataFrame([(1, "d1"), (None, "d2")], "id bigint, day string")
    with pytest.raises(NullKeyError):
        export_loads_by(df, "day", "mem://nulls", f"{scratch}/t", keys=("id",), n_bytes=0)
    assert KeyedTable(spark, f"{scratch}/t").spec() is None


def test_connector_export_appends_once(spark, sf001, scratch):
    from ringload.plans.export import export_batched_to_connector

    # A file-based data source stands in for a keyed-store connector here.
    out = f"{scratch}/sink"
    kw = dict(keys=("item_id",), fmt="parquet", options={"path": out}, keyspace="shop", table="catalog")
    first = export_batched_to_connector(spark, f"{sf001}/catalog.parquet", f"{scratch}/meta", **kw)
    again = export_batched_to_connector(spark, f"{sf001}/catalog.parquet", f"{scratch}/meta", **kw)
    assert not first.skipped and again.skipped
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/catalog.parquet").count()
    assert KeyedTable(spark, f"{scratch}/meta").spec().create_statement.startswith(
        "CREATE TABLE if not exists shop.catalog (item_id bigint"
    )
