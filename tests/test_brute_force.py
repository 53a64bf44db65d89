"""Jobs without reference SQL against plain-Python versions over the same tables."""

import codecs
import json

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ringload.plans import catalog, payloads, ratings, recs
from tests.helpers import norm


class Bad(Exception):
    pass


def parse_obj(text):
    """None for null-like text, a dict (last repeat wins) for one object, else Bad."""
    if text is None or text.strip() in ("", "null"):
        return None
    try:
        value = json.loads(text, object_pairs_hook=dict, parse_constant=lambda c: (_ for _ in ()).throw(Bad(c)))
    except (ValueError, Bad):
        raise Bad(text)
    if not isinstance(value, dict):
        raise Bad(text)
    return value


def as_int(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not -(1 << 31) <= v < (1 << 31):
        raise Bad(v)
    return v


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def status_of(text, fields):
    try:
        d = parse_obj(text)
    except Bad:
        return ("error",) + (None,) * len(fields)
    if d is None:
        return ("null",) + (None,) * len(fields)
    out = []
    try:
        for name, kind in fields:
            v = d.get(name)
            if kind == "int":
                out.append(as_int(v))
            elif kind == "text":
                out.append(as_text(v))
            elif v is None:
                out.append(None)
            elif not isinstance(v, list):
                raise Bad(v)
            else:
                out.append(tuple(as_int(x) for x in v))
    except Bad:
        return ("error",) + (None,) * len(fields)
    return ("ok",) + tuple(out)


def by_first(rows):
    return {r[0]: tuple(norm(x) for x in r[1:]) for r in rows}


def table(sf, name, cols=None):
    return pq.read_table(f"{sf}/{name}.parquet", columns=cols).to_pylist()


def test_props_quarantine(spark, sf001):
    want = {r["rating_id"]: status_of(r["props"], [("device", "text"), ("pos", "int"), ("ctx", "text")])
            for r in table(sf001, "ratings", ["rating_id", "props"])}
    assert by_first(ratings.json_decode_quarantine(spark, sf001).collect()) == want


def test_catalog_attrs(spark, sf001):
    want = {r["item_id"]: status_of(r["attrs"], [("color", "text"), ("weight_g", "int"), ("dims", "ints")])
            for r in table(sf001, "catalog", ["item_id", "attrs"])}
    assert by_first(catalog.json_decode_catalog_attrs(spark, sf001).collect()) == want


def test_payload_bytes(spark, sf001):
    want = {}
    for r in table(sf001, "payloads", ["payload_id", "raw", "charset"]):
        raw, cs = r["raw"], (r["charset"] or "utf-8").strip().lower()
        if raw is None:
            want[r["payload_id"]] = ("null", None, None)
            continue
        enc = {"utf-8": "utf-8", "utf8": "utf-8", "utf-16le": "utf-16-le"}.get(cs)
        try:
            if enc == "utf-8" and raw.startswith(codecs.BOM_UTF8):
                raw = raw[3:]
            if enc == "utf-16-le" and raw.startswith(codecs.BOM_UTF16_LE):
                raw = raw[2:]
            text = raw.decode(enc)
        except (UnicodeDecodeError, TypeError):
            want[r["payload_id"]] = ("error", None, None)
            continue
        want[r["payload_id"]] = status_of(text, [("k", "int"), ("m", "text")])
    assert by_first(payloads.json_decode_bytes(spark, sf001).collect()) == want


def test_payload_entries_and_key_types(spark, sf001):
    entries, kinds = {}, {}

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", list: "array", dict: "object"}[type(v)]

    for r in table(sf001, "payloads", ["payload_id", "body"]):
        try:
            d = parse_obj(r["body"])
        except Bad:
            continue
        for k, v in (d or {}).items():
            entries[(r["payload_id"], k)] = as_text(v)
            e = kinds.setdefault(k, [0, set()])
            e[0] += 1
            e[1].add(kind(v))
    got = {(r.payload_id, r.key): r.value for r in payloads.json_decode_map(spark, sf001).collect()}
    assert got == entries
    got_types = {r.key: (r.docs, tuple(r.types)) for r in payloads.json_key_types(spark, sf001).collect()}
    assert got_types == {k: (n, tuple(sorted(t))) for k, (n, t) in kinds.items()}


def test_null_violations(spark, sf001):
    want = set()
    for r in table(sf001, "user_recs"):
        faults = []
        if r["label"] is None:
            faults.append(("label", "null_text"))
        for col in ("items", "item_paths"):
            v = r[col]
            if v is None:
                faults.append((col, "null_list"))
            elif any(x is None for x in v):
                faults.append((col, "null_element"))
        if r["item_paths"] is not None and any(x is not None and any(y is None for y in x) for x in r["item_paths"]):
            faults.append(("item_paths", "null_inner_element"))
        for col, reason in faults:
            want.add((r["batch_row"], r["user_id"], r["config_id"], col, reason))
    got = {tuple(r) for r in recs.null_text_violations(spark, sf001).collect()}
    assert got == want


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_device_counts(spark, sf001):
    seen, counts = set(), {}
    for r in table(sf001, "ratings", ["rating_id", "source", "props"]):
        if r["rating_id"] in seen:
            continue
        seen.add(r["rating_id"])
        st = status_of(r["props"], [("device", "text"), ("pos", "int"), ("ctx", "text")])
        if st[0] != "ok":
            continue
        key = (r["source"].strip().lower() if r["source"] is not None else None,
               st[1].lower() if st[1] is not None else None)
        counts[key] = counts.get(key, 0) + 1
    got = {(r.source, r.device): r.writes for r in ratings.props_device_counts(spark, sf001).collect()}
    assert got == counts


def test_token_layout_rows(spark, sf001):
    from tests.test_properties import scalar_token

    got = recs.layout_by_token(spark, sf001).collect()
    assert len(got) == pq.read_metadata(f"{sf001}/user_recs.parquet").num_rows
    for r in got:
        token = scalar_token(int(r.user_id).to_bytes(8, "big", signed=True))
        assert r.token == token
        assert r.range_id == (((token >> 32) + (1 << 31)) * 16) >> 32


def test_balanced_ranges_on_ratings(spark, sf001):
    from tests.test_properties import scalar_token

    out = sorted(ratings.balanced_token_ranges(spark, sf001).collect(), key=lambda r: r.range_id)
    users = [r["user_id"] for r in table(sf001, "ratings", ["user_id"])]
    per_token = {}
    for u in users:
        t = scalar_token(int(u).to_bytes(8, "big", signed=True))
        per_token[t] = per_token.get(t, 0) + 1
    n, m = len(users), max(per_token.values())
    assert [r.range_id for r in out] == list(range(8)) and sum(r.rows for r in out) == n
    for r in out:
        inside = sum(c for t, c in per_token.items()
                     if r.lower <= t < r.upper or (r.range_id == 7 and t == r.upper))
        assert inside == r.rows and r.rows <= -(-n // 8) + m


def test_writer_spread(spark, sf001):
    got = {r.writer: r.rows for r in catalog.repartition_writers(spark, sf001).collect()}
    assert sorted(got) == list(range(10))
    assert sum(got.values()) == pq.read_metadata(f"{sf001}/catalog.parquet").num_rows
    assert min(got.values()) > 0


def test_export_by_balanced_tokens(spark, sf001):
    got = sorted(ratings.export_by_balanced_tokens(spark, sf001).collect(), key=lambda r: r.range_id)
    want = sorted(ratings.balanced_token_ranges(spark, sf001).collect(), key=lambda r: r.range_id)
    assert [(r.range_id, r.lower, r.upper, r.rows) for r in got] == [
        (r.range_id, r.lower, r.upper, r.rows) for r in want
    ]
