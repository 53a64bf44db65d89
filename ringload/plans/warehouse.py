"""Keyed-table jobs over the order-warehouse tables (nation, orders, lineitem)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.json import encode_fields
from ringload.operators.tokens import with_token
from ringload.operators.upsert import latest_by_key
from ringload.session import table_path
from ringload.sources.parquet import scan_parquet

LINEITEM_KEYS = ("l_orderkey", "l_linenumber")
# lineitem carries no write time: the tie-break runs through the other columns.
LINEITEM_ORDER = (
    "l_shipdate", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice",
    "l_discount", "l_tax", "l_returnflag", "l_linestatus",
)


def json_encode_pretty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each nation row as indented JSON text."""
    nation = scan_parquet(spark, table_path(sf_dir, "nation"))
    return nation.select(
        "n_nationkey",
        encode_fields("n_nationkey", "n_name", "n_regionkey", pretty=True).alias("pretty"),
    )


def token_range_counts(spark: SparkSession, sf_dir: str, n_ranges: int = 4) -> DataFrame:
    """orders rows in each of ``n_ranges`` equal token ranges of o_orderkey."""
    orders = scan_parquet(spark, table_path(sf_dir, "orders")).select("o_orderkey")
    counts = with_token(orders, "o_orderkey", n_ranges).groupBy("range_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    ids = spark.range(n_ranges).select(F.col("id").cast("int").alias("range_id"))
    return ids.join(counts, "range_id", "left").select(
        "range_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def upsert_lineitem_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One lineitem row per (l_orderkey, l_linenumber), chosen repeatably."""
    li = scan_parquet(spark, table_path(sf_dir, "lineitem"))
    return latest_by_key(li, LINEITEM_KEYS, LINEITEM_ORDER)


UPSERT_LINEITEM_LINES_SQL = """
select * from lineitem
qualify row_number() over (partition by l_orderkey, l_linenumber order by
  l_shipdate desc nulls last, l_partkey desc nulls last, l_suppkey desc nulls last,
  l_quantity desc nulls last, l_extendedprice desc nulls last, l_discount desc nulls last,
  l_tax desc nulls last, l_returnflag desc nulls last, l_linestatus desc nulls last) = 1
"""

JSON_ENCODE_PRETTY_SQL = """
select n_nationkey, '{' || chr(10) || '  "n_nationkey" : ' || n_nationkey || ',' || chr(10)
  || '  "n_name" : ' || to_json(n_name) || ',' || chr(10)
  || '  "n_regionkey" : ' || n_regionkey || chr(10) || '}' as pretty
from nation
"""
