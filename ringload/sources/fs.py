"""Small metadata operations on the Hadoop file system the session uses.

Only tiny files (table specs, completion markers) and sizes go through here;
row data is always read and written by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file; fails if it exists unless ``overwrite``.

    The text is written under a hidden name first and renamed when complete,
    so no reader meets half a file and a crash leaves none under ``path``.
    """
    fs, p = _path(spark, path)
    jvm = spark.sparkContext._jvm
    hidden = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if overwrite else rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(hidden), fs.makeQualified(p), how)
    except Exception:
        fs.delete(hidden, False)
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        length = int(fs.getFileStatus(p).getLen())
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def content_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under a file or folder, summed by the file system itself.

    This is one metadata call (the name node or the object store listing
    does the work), not a task per file.
    """
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def summary(spark: SparkSession, path: str) -> tuple[int, int]:
    """(bytes, files) under a folder, hidden files included, in one metadata call."""
    fs, p = _path(spark, path)
    c = fs.getContentSummary(p)
    return int(c.getLength()), int(c.getFileCount())
