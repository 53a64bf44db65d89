"""JSON codecs and model fingerprints on small, hand-made rows."""

import pytest
from pyspark.sql import functions as F

from ringload.functions import json as J
from ringload.functions.hashing import java_abs_text, java_string_hash

KM = "k int, m string"


def _docs(spark, docs):
    return spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, doc string")


def test_decode_with_status_cases(spark):
    # Made-up documents for the test, several deliberately malformed.
    docs = [
        '{"k":1,"m":"x"}', '{"k":1,"z":2}', '{"K":1}', '{"k":1,"k":2}', "", "null", " null ", None,
        "{bad", "{'k':1}", '{"k":"69"}', '{"k":1.9}', "[1]", "  {\"k\":3}  ",
    ]
    d = J.decode_with_status("doc", KM)
    got = {
        r["id"]: (r["s"], r["k"], r["m"])
        for r in _docs(spark, docs).select("id", d["status"].alias("s"), d["value"]["k"].alias("k"),
                                           d["value"]["m"].alias("m")).collect()
    }
    assert got[0] == ("ok", 1, "x")
    assert got[1] == ("ok", 1, None)
    assert got[2] == ("ok", None, None)
    assert got[3] == ("ok", 2, None)
    for i in (4, 5, 6, 7):
        assert got[i] == ("null", None, None)
    for i in (8, 9, 10, 11, 12):
        assert got[i] == ("error", None, None), i
    assert got[13] == ("ok", 3, None)


def test_decode_strict_fails_on_malformed(spark):
    ok = _docs(spark, ['{"k":5}', "", "null", None]).select(J.decode_strict("doc", "k bigint")["k"].alias("k"))
    assert sorted([r["k"] for r in ok.collect()], key=lambda v: (v is None, v)) == [5, None, None, None]
    bad = _docs(spark, ['{"k":5}', "{'k':1}"]).select(J.decode_strict("doc", "k bigint")["k"])
    try:
        bad.collect()
    except Exception:
        return
    raise AssertionError("single-quoted JSON must fail the job")


def test_decode_bytes_charsets(spark):
    # Made-up payloads for the test, including deliberately broken bytes.
    rows = [
        (0, b'{"k":1,"m":"x"}', "UTF-8"),
        (1, bytes.fromhex("efbbbf") + b'{"k":2}', "utf8"),
        (2, b"\xff", "UTF-8"),
        (3, '{"k":4}'.encode("utf-16le"), "UTF-16LE"),
        (4, bytes.fromhex("fffe") + '{"k":5}'.encode("utf-16le"), "utf-16le"),
        (5, bytes.fromhex("00d8"), "UTF-16LE"),
        (6, b'{"k":7}', None),
        (7, None, "UTF-8"),
    ]
    df = spark.createDataFrame(rows, "id int, raw binary, cs string")
    b = J.decode_bytes("raw", "cs")
    got = {r["id"]: (r["t"], r["v"]) for r in df.select("id", b["text"].alias("t"), b["valid"].alias("v")).collect()}
    assert got[0] == ('{"k":1,"m":"x"}', True)
    assert got[1] == ('{"k":2}', True)
    assert got[2] == (None, False)
    assert got[3] == ('{"k":4}', True)
    assert got[4] == ('{"k":5}', True)
    assert got[5] == (None, False)
    assert got[6] == ('{"k":7}', True)
    assert got[7] == (None, True)


def test_object_entries_last_repeat_wins_and_raw_values(spark):
    # Made-up documents, one deliberately malformed.
    df = _docs(spark, ['{"a":1,"a":"two","b":{"c": [1, 2]},"n":null,"t":true}', "[1]", "{bad"])
    rows = df.select("id", F.explode(J.decode_object_entries("doc")).alias("e")).select(
        "id", "e.key", "e.value").collect()
    got = {(r["id"], r["key"]): r["value"] for r in rows}
    assert got == {(0, "a"): "two", (0, "b"): '{"c":[1,2]}', (0, "n"): None, (0, "t"): "true"}


def test_object_types(spark):
    df = _docs(spark, ['{"a":1,"s":"x","o":{},"l":[],"n":null,"b":false,"a":"late"}'])
    rows = df.select(F.explode(J.decode_object_types("doc")).alias("e")).select("e.key", "e.type").collect()
    assert dict((r["key"], r["type"]) for r in rows) == {
        "a": "string", "s": "string", "o": "object", "l": "array", "n": "null", "b": "boolean",
    }


def test_encode_writes_nulls_and_pretty_layout(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert df.select(J.encode_fields("a", "b")).first()[0] == '{"a":1,"b":null}'
    nested = spark.sql("select 1 as a, array(1, 2) as b, named_struct('d', 'x') as c")
    assert nested.select(J.encode_fields("a", "b", "c", pretty=True)).first()[0] == (
        '{\n  "a" : 1,\n  "b" : [ 1, 2 ],\n  "c" : {\n    "d" : "x"\n  }\n}'
    )


def _config_row(spark, **over):
    base = dict(alpha=1.0, implicit_prefs=False, item_blocks=10, item_col="item", max_iter=10, rank=10,
                rating_col="rating", reg_param=0.1, user_blocks=10, user_col="user")
    base.update(over)
    schema = ("alpha double, implicit_prefs boolean, item_blocks int, item_col string, max_iter int, "
              "rank int, rating_col string, reg_param double, user_blocks int, user_col string")
    return spark.createDataFrame([tuple(base.values())], schema)


def test_java_hash_edge_cases(spark):
    df = spark.createDataFrame([("é😀",), ("polygenelubricants",), ("",)], "s string")
    rows = df.select(java_string_hash("s").alias("h"), java_abs_text(java_string_hash("s")).alias("t")).collect()
    assert rows[0]["h"] == 1996812
    assert rows[1]["h"] == -2147483648 and rows[1]["t"] == "-2147483648"
    assert rows[2]["h"] == 0


def test_top_level_scalars(spark):
    # Made-up values, one deliberately malformed.
    df = spark.createDataFrame([(0, 5), (1, None)], "id int, v int")
    assert [r[0] for r in df.orderBy("id").select(J.encode_scalar("v")).collect()] == ["5", None]
    texts = _docs(spark, ["5", '"x"', "true", "null", "", "7.5", "{bad"])
    got = {r["id"]: r["v"] for r in texts.select("id", J.decode_scalar("doc", "string", strict=False).alias("v")).collect()}
    assert got[0] == "5" and got[1] == "x" and got[2] == "true" and got[3] is None and got[4] is None
    assert got[6] is None
    ints = {r["id"]: r["v"] for r in texts.where("id in (0, 3)").select("id", J.decode_scalar("doc", "int").alias("v")).collect()}
    assert ints == {0: 5, 3: None}
    try:
        texts.where("id = 6").select(J.decode_scalar("doc", "int")).collect()
    except Exception:
        return
    raise AssertionError("malformed text must fail a strict decode")


def test_object_types_with_repeated_nested_key(spark):
    J.accept_repeated_keys(spark)
    df = _docs(spark, ['{"o":{"c":1,"c":2},"l":[1],"n":3,"s":"x","z":null}'])
    rows = df.select(F.explode(J.decode_object_types("doc")).alias("e")).select("e.key", "e.type").collect()
    assert dict((r["key"], r["type"]) for r in rows) == {
        "o": "object", "l": "array", "n": "number", "s": "string", "z": "null",
    }


def test_encode_name_keyed_map_with_mixed_values(spark):
    df = spark.createDataFrame([("item", 10, True)], "col string, blocks int, flag boolean")
    mixed = F.create_map(
        F.lit("itemCol"), F.col("col").cast("variant"),
        F.lit("itemBlocks"), F.col("blocks").cast("variant"),
        F.lit("implicitPrefs"), F.col("flag").cast("variant"),
    )
    assert df.select(J.encode(mixed)).first()[0] == '{"itemCol":"item","itemBlocks":10,"implicitPrefs":true}'


def test_text_must_be_exactly_one_json_value(spark):
    # Made-up payloads: whole objects, then objects with something else around or in them.
    cases = {
        '{"k":1}': "ok", ' \t{"k":1}\n': "ok", '{"k":1} x': "error", '{"k":1}{"k":2}': "error",
        '{"k":1,"z":NaN}': "error", '{"k":1}],["#end"': "error", '{"k":1},"#end"]': "error", "\n": "null", "\tnull\n": "null",
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: r.s for r in df.select("t", J.decode_with_status("t", "k bigint")["status"].alias("s")).collect()}
    assert got == cases
    for text, status in cases.items():
        one = spark.createDataFrame([(text,)], "t string").select(J.decode_strict("t", "k bigint")["k"])
        if status == "error":
            with pytest.raises(Exception):
                one.collect()
        else:
            assert one.first()[0] == (1 if status == "ok" else None)


@pytest.mark.parametrize(
    "text, entries",
    [
        ('{"a":12345678901234567890.10}', {"a": "12345678901234567890.10"}),
        ('{"a":1.50,"b":-1e3,"c":"1.50","d":"x\\"2.0","e":-0}', {"a": "1.50", "b": "-1e3", "c": "1.50", "d": 'x"2.0', "e": "-0"}),
        ('{"a": {"b": [1.50, "2.0", null]}, "c": 7}', {"a": '{"b":[1.50,"2.0",null]}', "c": "7"}),
        ('{"a":1.5} {"b":2}', None),
        ('{"a":1.5}}', None),
        ('{"a":NaN}', None),
        ('{"a":01.5}', None),
        ('[1.5]', None),
    ],
)
def test_numbers_keep_their_digits(spark, text, entries):
    got = spark.createDataFrame([(text,)], "t string").select(J.decode_object_entries("t").alias("e")).first().e
    assert (None if got is None else {e.key: e.value for e in got}) == entries


def test_repeated_keys_inside_values(spark):
    J.accept_repeated_keys(spark)
    rows = spark.createDataFrame([('{"n":{"b":1,"b":2},"s":"5","t":"[q]"}',), ('{"a":{"b":1,"b":2},"a":5}',)], "t string")
    types, typed = rows.select(J.decode_object_types("t"), J.decode_typed_map("t", "bigint")).collect()
    assert {e.key: e.type for e in types[0]} == {"n": "object", "s": "string", "t": "string"} and types[1] is None
    assert [tuple(e) for e in typed[1]] == [("a", 5)]
