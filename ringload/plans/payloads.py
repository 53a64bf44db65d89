"""Jobs over ``payloads`` (received JSON documents) and strict decoding of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload import cli
from ringload.functions.json import (
    STATUS_ERROR,
    STATUS_NULL,
    accept_repeated_keys,
    decode_bytes,
    decode_object_entries,
    decode_object_types,
    decode_strict,
    decode_typed_map,
    decode_with_status,
    is_null_text,
)
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import scan_parquet

KM_SCHEMA = "k int, m string"


def payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, "payloads"))


def json_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """events.props decoded strictly into k, one row per event; malformed text fails the job.

    Every row is decoded (so a malformed copy still fails the job); repeated
    deliveries of an event then collapse to one row.
    """
    events = scan_parquet(spark, table_path(sf_dir, "events"))
    return events.select("event_id", decode_strict("props", "k bigint")["k"].alias("k")).distinct()


def json_decode_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """payloads.raw decoded in its charset, then into (k, m), with a status per row.

    Each step is its own projection over named columns, so the decoded text
    and the parsed struct are computed once per row, not once per use.
    """
    p = payloads(spark, sf_dir).select("payload_id", "raw", "charset")
    b = decode_bytes("raw", "charset")
    staged = p.select("payload_id", F.col("raw").isNull().alias("_no_raw"), b.alias("_b"))
    staged = staged.select("payload_id", "_no_raw", F.col("_b.text").alias("_text"),
                           F.col("_b.valid").alias("_valid"))
    staged = staged.withColumn("_d", decode_with_status(F.col("_text"), KM_SCHEMA))
    status = (
        F.when(F.col("_no_raw"), F.lit(STATUS_NULL))
        .when(~F.col("_valid"), F.lit(STATUS_ERROR))
        .otherwise(F.col("_d.status"))
    )
    return staged.select(
        "payload_id",
        status.alias("status"),
        F.when(status == "ok", F.col("_d.value.k")).alias("k"),
        F.when(status == "ok", F.col("_d.value.m")).alias("m"),
    )


def json_decode_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (payload, top-level key) of bodies that are one JSON object."""
    return (
        payloads(spark, sf_dir)
        .select("payload_id", F.explode(decode_object_entries("body")).alias("e"))
        .select("payload_id", F.col("e.key").alias("key"), F.col("e.value").alias("value"))
    )


def json_key_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per top-level key: documents carrying it and the JSON types its values take."""
    accept_repeated_keys(spark)
    entries = payloads(spark, sf_dir).select(
        "payload_id", F.explode(decode_object_types("body")).alias("e")
    )
    return entries.groupBy(F.col("e.key").alias("key")).agg(
        F.count_distinct("payload_id").alias("docs"),
        F.sort_array(F.collect_set("e.type")).alias("types"),
    )


def json_decode_typed_map(spark: SparkSession, sf_dir: str, value_type: str = "bigint", quarantine: str | None = None) -> DataFrame:
    """One row per (payload, key) of bodies whose values all have ``value_type`` (or are null).

    Bodies that are malformed or hold any other value go whole to the
    ``quarantine`` folder with their payload_id; null and empty ones are left out.
    """
    accept_repeated_keys(spark)
    decoded = payloads(spark, sf_dir).select("payload_id", "body", decode_typed_map("body", value_type).alias("entries"))
    refused = decoded.where(F.col("entries").isNull() & ~is_null_text("body"))
    refused.select("payload_id", "body").write.parquet(quarantine or fresh_dir(spark, "json_decode_typed_map"))
    return decoded.select("payload_id", F.explode("entries").alias("e")).select("payload_id", "e.key", "e.value")


def append_by_connector(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Append payloads through a named output format by the command line's ``append``, and read the target back."""
    target = target or fresh_dir(spark, "append_by_connector")
    command = ["append", "--input", table_path(sf_dir, "payloads"), "--markers", f"{target}/markers", "--keys", "payload_id",
               "--format", "parquet", "--option", f"path={target}/rows"]
    cli.run(spark, cli.build_parser().parse_args(command))
    return spark.read.format("parquet").load(f"{target}/rows")


JSON_DECODE_SQL = "select distinct event_id, cast(json_extract(props, '$.k') as bigint) as k from events"

APPEND_BY_CONNECTOR_SQL = "select * from payloads"
