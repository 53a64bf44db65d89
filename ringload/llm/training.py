"""Choice of labelled documents to learn from: folds kept apart, and samples of a bounded size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept away from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, balanced: bool = False) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, chosen by hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; others are left out).
    ``balanced`` takes up to half of the rows from each label; otherwise labels
    keep their shares. The choice is made on ids alone and sent to all tasks,
    so texts don't move.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
    parts = [(usable.where(F.col("label") == kind), rows // 2) for kind in (0, 1)] if balanced else [(usable, rows)]
    chosen = reduce(DataFrame.unionByName, (part.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(n) for part, n in parts))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
