"""Jobs over ``catalog`` (one row per item): JSON encode/decode and batched export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.json import decode_with_status, encode, encode_fields
from ringload.operators.layout import DEFAULT_WRITERS, rows_per_partition
from ringload.plans.export import export_batched as _export_batched
from ringload.plans.keyed_table import KeyedTable
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import scan_parquet


def catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, "catalog"))


def json_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """item_id and a compact JSON object of id, title, category and tags (nulls written)."""
    return catalog(spark, sf_dir).select(
        "item_id", encode_fields("item_id", "title", "category", "tags").alias("json")
    )


def json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every row whole and decode it back; count rows that come back different.

    Nulls equal nulls, NaN equals NaN, lists compare element by element and
    timestamps keep microseconds (the encoder writes all six digits).
    """
    df = catalog(spark, sf_dir)
    schema = df.schema
    text = encode(F.struct(*[F.col(c) for c in df.columns]))
    back = F.from_json(text, schema, {"allowSingleQuotes": "false", "mode": "FAILFAST",
                                      "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    same = None
    for c in df.columns:
        eq = F.col(c).eqNullSafe(back[c])
        same = eq if same is None else (same & eq)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~same).alias("mismatches"),
    )


ATTRS_SCHEMA = "color string, weight_g int, dims array<int>"


def json_decode_catalog_attrs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode attrs into color, weight_g and dims with a per-row status."""
    d = decode_with_status("attrs", ATTRS_SCHEMA)
    return catalog(spark, sf_dir).select(
        "item_id",
        d["status"].alias("status"),
        d["value"]["color"].alias("color"),
        d["value"]["weight_g"].alias("weight_g"),
        d["value"]["dims"].alias("dims"),
    )


def export_batched(spark: SparkSession, sf_dir: str, writers: int = DEFAULT_WRITERS,
                   target: str | None = None) -> DataFrame:
    """Append catalog into a table keyed by item_id through ``writers`` writers; read back."""
    path = table_path(sf_dir, "catalog")
    target = target or fresh_dir(spark, "export_batched")
    _export_batched(spark, path, target, keys=("item_id",), keyspace="shop", table="catalog",
                    writers=writers)
    return KeyedTable(spark, target).read()


def repartition_writers(spark: SparkSession, sf_dir: str, writers: int = DEFAULT_WRITERS) -> DataFrame:
    """Rows per writer when catalog is spread round-robin over ``writers`` writers."""
    df = catalog(spark, sf_dir).repartition(int(writers))
    return rows_per_partition(df, writers, name="writer")


JSON_ENCODE_SQL = """
select item_id, '{"item_id":' || item_id || ',"title":' || coalesce(to_json(title), 'null')
  || ',"category":' || coalesce(to_json(category), 'null')
  || ',"tags":' || coalesce(to_json(tags), 'null') || '}' as json
from catalog
"""

EXPORT_BATCHED_SQL = "select * from catalog"

JSON_ROUNDTRIP_SQL = "select count(*) as rows, 0::bigint as mismatches from catalog"
