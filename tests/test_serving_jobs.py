"""Jobs that judge or serve recommendations, typed maps and paced writes, against plain versions."""

import json
import time
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringload import cli
from ringload.functions.json import decode_typed_map
from ringload.operators.throttle import sends
from ringload.plans import ratings, recs
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.sources import fs


def test_documents_hold_every_live_list(spark, sf001, duck):
    titles = dict(duck.sql("select item_id, title from catalog").fetchall())
    want = defaultdict(list)
    for user, config, label, items in duck.sql(f"select user_id, config_id, label, items from ({recs.EXPORT_BULK_SQL}) order by 1, 2").fetchall():
        ids = [int(i[3:]) for i in items or [] if i and i.startswith("it-") and i[3:].isascii() and i[3:].isdigit()]
        want[user].append({"config": config, "label": label, "items": [{"id": i, "title": titles.get(i)} for i in ids]})
    got = {r.user_id: (r.lists, r.document) for r in recs.recs_documents(spark, sf001).collect()}
    compact = lambda user, lists: json.dumps({"user": user, "lists": lists}, ensure_ascii=False, separators=(",", ":"))
    assert {u: (n, json.loads(d)) for u, (n, d) in got.items()} == {u: (len(x), {"user": u, "lists": x}) for u, x in want.items()}
    assert sum(got[u][1] == compact(u, x) for u, x in want.items()) > 0.9 * len(want)  # others escape control characters otherwise


def test_changes_turn_one_day_into_the_next(spark, sf001, scratch):
    start, end = 1775001600 - 40 * 86400, 1775001600
    before = {(r.user_id, r.item_id): r.rating_id for r in ratings.latest_by_key(
        ratings.ratings(spark, sf001).where(f"write_ts <= {start} and write_ts > {start - 604800}"), ratings.RATING_KEYS, ratings.RATING_ORDER).collect()}
    after = {(r.user_id, r.item_id): r.rating_id for r in ratings.latest_by_key(
        ratings.ratings(spark, sf001).where(f"write_ts <= {end} and write_ts > {end - 604800}"), ratings.RATING_KEYS, ratings.RATING_ORDER).collect()}
    for _ in range(2):  # the second run finds the load complete
        changes = ratings.ratings_delta_export(spark, sf001, start, end, target=scratch).collect()
    for r in changes:
        assert (r.change == "added") == ((r.user_id, r.item_id) not in before)
        before[r.user_id, r.item_id] = r.rating_id
    assert {k: v for k, v in before.items() if v is not None} == after


@pytest.mark.parametrize("text,bigint", [
    ('{"a":1,"b":null}', {"a": 1, "b": None}), ('{"a":"x","a":7}', {"a": 7}), ('{"a":7,"a":"7"}', None), ('{"a":1.0}', None), ('{"a":1e3}', None),
    ('{"a":9223372036854775807}', {"a": 2**63 - 1}), ('{"a":9223372036854775808}', None), ('{"a":true}', None), ('{"a":[1]}', None),
    ('{"a":1} x', None), ('{"A":1,"a":2}', {"A": 1, "a": 2}), ("{}", {}), ("null", None), ("", None), (None, None), (' {"a":-3}\n', {"a": -3}), ("{'a':1}", None),
])
def test_typed_map(spark, text, bigint):
    got = spark.createDataFrame([(text,)], "t string").select(decode_typed_map("t", "bigint").alias("m")).first().m
    assert (None if got is None else {e.key: e.value for e in got}) == bigint


def test_sends_fit_the_buffer():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n for n in (10, 5000, 20, 30, 0, 400)])], ["t"])
    pieces = list(sends(batch, 600))
    assert pa.Table.from_batches(pieces).equals(pa.Table.from_batches([batch]))
    assert all(p.nbytes <= 600 or p.num_rows == 1 for p in pieces)


def test_cap_is_shared_by_running_tasks_not_partitions(spark, scratch):
    rows = spark.range(0, 200_000, numPartitions=64).withColumn("v", F.rand(1))
    sent = spark.sparkContext.accumulator(0)
    start = time.monotonic()
    export_frame(rows, "made-up", scratch, keys=("id",), n_bytes=64 << 20, target_mib=1, mbits_per_sec=8, sent_bytes=sent, most_tasks=4)
    took, least = time.monotonic() - start, sent.value / 1e6
    assert least <= took < 3 * least + 5


def test_small_files_appear_whole(spark, scratch):
    fs.write_text(spark, f"{scratch}/a.json", "one")
    with pytest.raises(Exception, match="exist"):
        fs.write_text(spark, f"{scratch}/a.json", "two")
    assert fs.read_text(spark, f"{scratch}/a.json") == "one"
    fs.write_text(spark, f"{scratch}/a.json", "three", overwrite=True)
    assert fs.read_text(spark, f"{scratch}/a.json") == "three"
    assert [n for n in fs.child_names(spark, scratch) if not n.endswith(".crc")] == ["a.json"]


def test_append_command(spark, sf001, scratch):
    def append(target, fmt="parquet"):
        words = ["append", "--input", f"{sf001}/nation.parquet", "--markers", f"{scratch}/{target}-markers", "--keys", "n_nationkey",
                 "--format", fmt, "--option", f"path={scratch}/{target}", "--option", "compression=gzip"]
        return cli.run(spark, cli.build_parser().parse_args(words))

    first = append("a")
    assert first["create_statement"].startswith("CREATE TABLE") and not first["skipped"]
    assert append("a")["skipped"] and not append("b")["skipped"]
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/b").count() == 25
    with pytest.raises(Exception):
        append("c", "no-such-format")
    assert not KeyedTable(spark, f"{scratch}/c-markers").marked_load_ids()
