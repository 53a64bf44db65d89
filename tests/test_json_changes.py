"""Changes inside JSON texts; small rows made up for the tests."""

import json
from itertools import groupby

from ringload.operators.json_changes import changes_per_key
from ringload.plans import ratings


def flat(value, path=()):
    """Every node of a JSON value by path; numbers as floats, which the test tables hold exactly."""
    kind = "number" if type(value) in (int, float) else type(value).__name__
    nodes = {path: (kind, None if isinstance(value, (dict, list)) else value)}
    for name, inner in value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ():
        nodes |= flat(inner, (*path, name))
    return nodes


def plain_changes(old, new):
    """Changes by comparing all nodes of both values, dropping those below another change."""
    a, b = flat(old), flat(new)
    changed = {p: "removed" if p not in b else "added" if p not in a else "replaced" for p in a.keys() | b.keys() if a.get(p) != b.get(p)}
    top = {p: c for p, c in changed.items() if not any(p[:i] in changed for i in range(len(p)))}
    return {("".join("/" + str(n).replace("~", "~0").replace("/", "~1") for n in p), c) for p, c in top.items()}


def test_changes_match_a_comparison_of_all_nodes(spark, sf001):
    rows = {r.rating_id: r for r in ratings.ratings(spark, sf001).collect()}.values()
    key = lambda r: (r.user_id, r.item_id)
    want = set()
    for _, writes in groupby(sorted(rows, key=lambda r: (*key(r), r.write_ts, r.seq, r.rating_id)), key):
        last = None
        for r in writes:
            try:
                value = json.loads(r.props or "")
            except ValueError:
                continue
            if isinstance(value, dict):
                want |= {(*key(r), r.rating_id, *c) for c in plain_changes(last, value)} if last is not None else set()
                last = value
    got = [tuple(r) for r in ratings.json_changes_per_key(spark, sf001).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == want


def test_odd_texts(spark):
    texts = [
        '{"a":1,"b":{"c":[1,{"d":2}]},"~/":0,"":5}',
        "{'a':2}", None, "", "null", "[1]", '{"a":NaN}', '{"a":1} {}',  # none of these is a version
        ' {"b":{"c":[1.0,{"d":"2"},[7]]},"a":9,"a":10e-1,"~/":false,"A":null}',
        '{"A":12345678901234567890.10,"a":1e999999999999999999999}',
        '{"A":12345678901234567890.1,"a":1e999999999999999999999,"\\u0041":12345678901234567890.11}',
        '{"x":' + "[" * 100_000 + "]" * 100_000 + "}",  # too deep to read: left out
    ]
    rows = [(1, i, t) for i, t in enumerate(texts)] * 2 + [(2, 50, '{"z":1}'), (None, 60, "{}"), (None, 61, '{"z":1}')]
    got = {tuple(r) for r in changes_per_key(spark.createDataFrame(rows, "k int, i long, body string"), ["k"], ["i"], "i", "body").collect()}
    assert got == {
        (1, 8, "/b/c/1/d", "replaced"), (1, 8, "/b/c/2", "added"), (1, 8, "/~0~1", "replaced"), (1, 8, "/", "removed"), (1, 8, "/A", "added"),
        (1, 9, "/b", "removed"), (1, 9, "/~0~1", "removed"), (1, 9, "/A", "replaced"), (1, 9, "/a", "replaced"),
        (1, 10, "/A", "replaced"),
    }
    assert changes_per_key(spark.createDataFrame([], "k int, i long, body string"), ["k"], ["i"], "i", "body").count() == 0
