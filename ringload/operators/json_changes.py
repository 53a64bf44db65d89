"""What changed inside JSON texts from one write of a key to its next."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _number(text: str) -> Decimal | tuple[str]:
    try:
        return Decimal(text)
    except InvalidOperation:  # an exponent of some 18 digits
        return (text,)


def _refused(name: str) -> None:
    raise ValueError(name)


def parsed_object(text: str | None) -> dict | None:
    """The JSON object that a text holds, with exact numbers; None for anything else. The last of a repeated name counts."""
    try:
        value = json.loads(text or "", parse_int=_number, parse_float=_number, parse_constant=_refused)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def json_changes(before: dict, after: dict) -> Iterator[tuple[str, str]]:
    """``(path, change)`` for each difference of two parsed objects, paths as JSON Pointers (RFC 6901).

    Objects compare by name, arrays by position. What only one side has is one
    change, ``added`` or ``removed``, whatever it contains; unequal scalars
    and values of different types are ``replaced``.
    """
    open_pairs = [("", before, after)]
    while open_pairs:
        path, old, new = open_pairs.pop()
        if type(old) is not type(new):
            yield path, "replaced"
        elif isinstance(old, (dict, list)):
            if isinstance(old, list):
                old, new = dict(enumerate(old)), dict(enumerate(new))
            for name in old.keys() | new.keys():
                place = f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}"
                if name not in new:
                    yield place, "removed"
                elif name not in old:
                    yield place, "added"
                else:
                    open_pairs.append((place, old[name], new[name]))
        elif old != new:
            yield path, "replaced"


def changes_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], write_id: str, text: str) -> DataFrame:
    """One row per change that a write made to its key's JSON ``text``: keys, ``write_id``, ``path``, ``change``.

    A key's writes follow each other by ``order_by``; copies of a write next
    to each other count once. Texts other than one valid JSON object are left
    out, and so are rows without a key. Each text is parsed once, as the sorted
    rows pass by, and a task holds one of them at a time, however many writes
    a key has.
    """
    names = [*keys, write_id]
    rows = df.dropna(subset=names).select(*names, *(c for c in order_by if c not in names), text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last_id, last_text, last = None, None, None, None
        for batch in batches:
            found, paths, kinds = [], [], []
            columns = [batch.column(c).to_pylist() for c in (*names, text)]
            for at, (*own, write, body) in enumerate(zip(*columns, strict=True)):
                if own != key:
                    key, last_id, last_text, last = own, None, None, None
                if write == last_id or (last is not None and body == last_text):
                    continue
                value = parsed_object(body)
                if value is None:
                    continue
                for path, kind in json_changes(last, value) if last is not None else ():
                    found.append(at)
                    # A lone surrogate has no place in UTF-8.
                    paths.append(path.encode("utf-8", "replace").decode())
                    kinds.append(kind)
                last_id, last_text, last = write, body, value
            own_columns = batch.select(names).take(pa.array(found, pa.int64())).columns
            yield pa.RecordBatch.from_arrays([*own_columns, pa.array(paths, pa.string()), pa.array(kinds, pa.string())], [*names, "path", "change"])

    schema = rows.select(*names, F.lit("").alias("path"), F.lit("").alias("change")).schema
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order_by).mapInArrow(run, schema)
