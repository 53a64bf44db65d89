"""Property tests: hashes against scalar models, JSON round trips, upsert laws."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringload.functions.hashing import java_string_hash, murmur3_token_bytes
from ringload.functions.json import decode_with_status, encode
from ringload.operators.layout import MIB, partitions_for_bytes
from ringload.operators.upsert import latest_by_key

M = (1 << 64) - 1
C1, C2 = 0x87C37B91114253D5, 0x4CF5AD432745937F


def _rotl(x, r):
    return ((x << r) | (x >> (64 - r))) & M


def _fmix(k):
    k ^= k >> 33
    k = (k * 0xFF51AFD7ED558CCD) & M
    k ^= k >> 33
    k = (k * 0xC4CEB9FE1A85EC53) & M
    return k ^ (k >> 33)


def scalar_token(data: bytes) -> int:
    """One key at a time, written straight from the algorithm's description."""
    h1 = h2 = 0
    n = len(data)
    for b in range(n // 16):
        k1 = int.from_bytes(data[16 * b:16 * b + 8], "little")
        k2 = int.from_bytes(data[16 * b + 8:16 * b + 16], "little")
        h1 ^= (_rotl((k1 * C1) & M, 31) * C2) & M
        h1 = (_rotl(h1, 27) + h2) & M
        h1 = (h1 * 5 + 0x52DCE729) & M
        h2 ^= (_rotl((k2 * C2) & M, 33) * C1) & M
        h2 = (_rotl(h2, 31) + h1) & M
        h2 = (h2 * 5 + 0x38495AB5) & M
    tail = data[16 * (n // 16):]

    def lane(lo, hi):
        k = 0
        for j, byte in enumerate(tail[lo:hi]):
            signed = byte - 256 if byte > 127 else byte
            k ^= (signed << (8 * j)) & M
        return k

    if len(tail) > 8:
        h2 ^= (_rotl((lane(8, 16) * C2) & M, 33) * C1) & M
    if tail:
        h1 ^= (_rotl((lane(0, 8) * C1) & M, 31) * C2) & M
    h1 ^= n
    h2 ^= n
    h1 = (h1 + h2) & M
    h2 = (h2 + h1) & M
    h1, h2 = _fmix(h1), _fmix(h2)
    h1 = (h1 + h2) & M
    token = h1 - (1 << 64) if h1 >= 1 << 63 else h1
    return (1 << 63) - 1 if token == -(1 << 63) else token


@settings(max_examples=200, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=40), min_size=1, max_size=20))
def test_vectorised_tokens_match_scalar_model(keys):
    got = murmur3_token_bytes(keys)
    assert [int(t) for t in got] == [scalar_token(k) for k in keys]


@settings(max_examples=200, deadline=None)
@given(st.integers(min_value=0, max_value=1 << 50), st.integers(min_value=1, max_value=1024))
def test_partition_count_formula(n_bytes, target):
    n = partitions_for_bytes(n_bytes, target)
    assert n == max(max(n_bytes // MIB, 1) // target, 1)
    assert n >= 1 and (n == 1 or n * target * MIB <= n_bytes)


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(min_size=0, max_size=30), min_size=1, max_size=40))
def test_java_hash_matches_jvm_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.h for r in df.select("i", java_string_hash("t").alias("h")).collect()}
    assert got == {i: java_hash(t) for i, t in enumerate(texts)}


ROW = st.tuples(
    st.integers(min_value=-(1 << 40), max_value=1 << 40),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=4)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_json_round_trip(spark, rows):
    schema = "id bigint, title string, tags array<string>, price double"
    df = spark.createDataFrame(rows, schema)
    text = encode(F.struct("id", "title", "tags", "price"))
    back = F.from_json(text, schema, {"allowSingleQuotes": "false", "mode": "FAILFAST"})
    same = (F.col("id").eqNullSafe(back["id"]) & F.col("title").eqNullSafe(back["title"])
            & F.col("tags").eqNullSafe(back["tags"]) & F.col("price").eqNullSafe(back["price"]))
    assert df.where(~same).count() == 0
    status = df.select(decode_with_status(text, schema)["status"].alias("s")).distinct().collect()
    assert [r.s for r in status] == ["ok"]


WRITE = st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 5), st.integers(0, 50))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WRITE, min_size=1, max_size=40), st.randoms())
def test_upsert_laws(spark, writes, rnd):
    # Made-up writes: (key_a, key_b, write_ts, seq); seq is unique per row here.
    rows = [(a, b, ts, i, v) for i, (a, b, ts, v) in enumerate(writes)]
    schema = "a int, b int, ts int, seq int, v int"
    once = latest_by_key(spark.createDataFrame(rows, schema), ["a", "b"], ["ts", "seq"])
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    other = latest_by_key(spark.createDataFrame(shuffled, schema).repartition(3), ["a", "b"], ["ts", "seq"])
    twice = latest_by_key(once, ["a", "b"], ["ts", "seq"])
    want = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in want or (r[2], r[3]) > (want[k][2], want[k][3]):
            want[k] = r
    assert sorted(map(tuple, once.collect())) == sorted(want.values())
    assert sorted(map(tuple, other.collect())) == sorted(want.values())
    assert sorted(map(tuple, twice.collect())) == sorted(want.values())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WRITE, min_size=1, max_size=25))
def test_loading_twice_equals_loading_once(spark, writes):
    from ringload.plans.export import export_frame
    from ringload.plans.keyed_table import KeyedTable
    from ringload.session import fresh_dir

    # Made-up writes: (key_a, key_b, write_ts, value).
    rows = [(a, b, ts, i, v) for i, (a, b, ts, v) in enumerate(writes)]
    df = spark.createDataFrame(rows, "a int, b int, ts int, seq int, v int")
    once, twice = fresh_dir(spark, "once"), fresh_dir(spark, "twice")
    kw = dict(keys=("a", "b"), order_by=("ts", "seq"))
    export_frame(df, "mem://w", once, **kw)
    export_frame(df, "mem://w", twice, **kw)
    assert export_frame(df, "mem://w", twice, **kw).skipped
    read_once = sorted(map(tuple, KeyedTable(spark, once).read().collect()))
    read_twice = sorted(map(tuple, KeyedTable(spark, twice).read().collect()))
    assert read_once == read_twice
    assert KeyedTable(spark, twice).stored().count() == len(rows)
