"""Parquet inputs: whole-table scans and on-disk input sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringload.sources import fs


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet path, with its stored schema.

    Nothing is projected or filtered here, so callers' own selections and
    predicates still reach the scan (column pruning, pushed filters).
    """
    return spark.read.parquet(path)


def input_bytes(spark: SparkSession, path: str) -> int:
    """On-disk size of an input folder or file, as the file system reports it."""
    return fs.content_bytes(spark, path)


def normalize_input_uri(path: str) -> str:
    """Input identity: the path with one trailing slash removed."""
    return path[:-1] if path.endswith("/") and len(path) > 1 else path
