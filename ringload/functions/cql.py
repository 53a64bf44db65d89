"""Keyed-store (CQL) type names and statements derived from Spark schemas.

The same rules serve two callers: the export jobs, which read the Spark
schema of a DataFrame, and the export-log reports, which only have the
schema as text (``name type, name type, ...``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type names the keyed store spells the same way.
SAME_NAME_TYPES = (
    "tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp",
)


class UnsupportedType(ValueError):
    """A Spark type with no keyed-store counterpart (struct, interval)."""


def split_top_level(text: str, sep: str = ",") -> list[str]:
    """Split at ``sep`` where no ``<>`` or ``()`` bracket is open."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    return [p for p in parts if p.strip()]


def _inner(spark_type: str, nested: bool) -> str:
    t = spark_type.strip()
    low = t.lower()
    if low == "string":
        return "text"
    if low in SAME_NAME_TYPES:
        return low
    if low == "timestamp_ntz":
        return "timestamp"
    if low.startswith("decimal"):
        return "decimal"
    if low == "binary":
        return "blob"
    if low.startswith("struct") or low.startswith("interval"):
        raise UnsupportedType(t)
    if low.startswith("array<") and low.endswith(">"):
        body = f"list<{_inner(t[6:-1], True)}>"
        return f"frozen<{body}>" if nested else body
    if low.startswith("map<") and low.endswith(">"):
        kv = split_top_level(t[4:-1])
        if len(kv) != 2:
            raise UnsupportedType(t)
        body = f"map<{_inner(kv[0], True)},{_inner(kv[1], True)}>"
        return f"frozen<{body}>" if nested else body
    return low


def cql_type(spark_type: str) -> str:
    """Keyed-store type for a Spark type name; raises UnsupportedType.

    ``array<array<string>>`` keeps the spelling the store's bulk writer
    expects (``LIST<frozen<LIST<text>>>``).
    """
    if spark_type.strip().lower().replace(" ", "") == "array<array<string>>":
        return "LIST<frozen<LIST<text>>>"
    return _inner(spark_type, False)


def parse_schema_text(schema_text: str) -> list[tuple[str, str]]:
    """``name type, name type`` -> [(name, type)], split outside brackets."""
    out = []
    for part in split_top_level(schema_text or ""):
        part = part.strip()
        name, _, rest = part.partition(" ")
        out.append((name, rest.strip()))
    return out


def schema_columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def options_clause(ttl: int | None, gc_grace: int | None) -> str:
    """``WITH`` options: a negative or missing value leaves the option out."""
    opts = []
    if ttl is not None and ttl >= 0:
        opts.append(f"default_time_to_live = {int(ttl)}")
    if gc_grace is not None and gc_grace >= 0:
        opts.append(f"gc_grace_seconds = {int(gc_grace)}")
    return (" WITH " + " AND ".join(opts)) if opts else ""


def create_statement(
    keyspace: str,
    table: str,
    columns: Sequence[tuple[str, str]],
    keys: Iterable[str],
    ttl: int | None = None,
    gc_grace: int | None = None,
) -> str:
    defs = ", ".join(f"{name} {cql_type(t)}" for name, t in columns)
    return (
        f"CREATE TABLE if not exists {keyspace}.{table} ({defs}, PRIMARY KEY ({','.join(keys)}))"
        + options_clause(ttl, gc_grace)
    )


def insert_statement(keyspace: str, table: str, names: Sequence[str]) -> str:
    return (
        f"insert into {keyspace}.{table} ({','.join(names)}) "
        f"values ({','.join('?' for _ in names)})"
    )


# ---- column versions, for tables of export requests ----------------------------

_COLUMN_MAPPING = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("spark_type", T.StringType()),
            T.StructField("cql_type", T.StringType()),
            T.StructField("supported", T.BooleanType()),
        ]
    )
)


@F.pandas_udf(_COLUMN_MAPPING)
def _schema_mapping(schema_text: pd.Series) -> pd.Series:
    def one(text):
        if text is None:
            return None
        rows = []
        for pos, (name, spark_type) in enumerate(parse_schema_text(text), start=1):
            try:
                cql, ok = cql_type(spark_type), True
            except UnsupportedType:
                cql, ok = None, False
            rows.append(
                {"position": pos, "name": name, "spark_type": spark_type,
                 "cql_type": cql, "supported": ok}
            )
        return rows

    return schema_text.map(one)


def schema_mapping(schema_text: Column) -> Column:
    """Per column of a schema text: position, name, Spark type, CQL type, supported."""
    return _schema_mapping(schema_text)


def create_statement_col(
    keyspace: Column, table: Column, mapping: Column, keys: Column, ttl: Column, gc_grace: Column
) -> Column:
    """CREATE text from a ``schema_mapping`` column, null if a type is unsupported."""
    defs = F.array_join(
        F.transform(mapping, lambda c: F.concat_ws(" ", c["name"], c["cql_type"])), ", "
    )
    ttl_set = ttl.isNotNull() & (ttl >= 0)
    gc_set = gc_grace.isNotNull() & (gc_grace >= 0)
    opts = (
        F.when(ttl_set, F.concat(F.lit(" WITH default_time_to_live = "), ttl.cast("string")))
        .otherwise(F.lit(""))
    )
    opts = F.concat(
        opts,
        F.when(
            gc_set,
            F.concat(
                F.when(ttl_set, F.lit(" AND ")).otherwise(F.lit(" WITH ")),
                F.lit("gc_grace_seconds = "),
                gc_grace.cast("string"),
            ),
        ).otherwise(F.lit("")),
    )
    text = F.concat(
        F.lit("CREATE TABLE if not exists "), keyspace, F.lit("."), table, F.lit(" ("), defs,
        F.lit(", PRIMARY KEY ("), F.array_join(keys, ","), F.lit("))"), opts,
    )
    return F.when(F.forall(mapping, lambda c: c["supported"]), text)


def unsupported_error_col(mapping: Column) -> Column:
    bad = F.filter(mapping, lambda c: ~c["supported"])
    return F.when(
        F.size(bad) > 0, F.concat(F.lit("unsupported type: "), bad[0]["spark_type"])
    )


def insert_statement_col(keyspace: Column, table: Column, mapping: Column) -> Column:
    names = F.transform(mapping, lambda c: c["name"])
    marks = F.transform(mapping, lambda c: F.lit("?"))
    return F.concat(
        F.lit("insert into "), keyspace, F.lit("."), table, F.lit(" ("),
        F.array_join(names, ","), F.lit(") values ("), F.array_join(marks, ","), F.lit(")"),
    )
