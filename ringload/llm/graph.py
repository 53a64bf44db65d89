"""Connected components of an edge table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ringload.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back: lineage ends there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's neighbours on its least neighbour.

    ``larger`` does so for the neighbours above the node, seen from both ends
    of every edge; otherwise for those below it, and for the node itself.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        least = least.withColumn("least", F.least("a", "least"))
        return edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of the undirected edges ``(a, b)``.

    The component is its least node. Rounds alternate the two star steps until
    no edge changes, which takes about log(nodes) rounds; a node with many
    edges is reduced before each shuffle. Self-edges and nulls are ignored;
    an empty table gives an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = saved(_star(_star(edges, True).where("a <> b"), False), "edges")


def meetings(group: str, key: str, blocks: str) -> Column:
    """Where a member of a group meets the others, if the group is split into blocks by hash of ``key``.

    Every pair of blocks meets in one unit: an array of ``(unit, side)``, with
    side 0 where a block meets itself, else 1 for the lower block and 2 for the
    higher. No unit holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(key), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1),
        lambda other: F.struct(
            F.xxhash64(group, F.least(own, other), F.greatest(own, other)).alias("unit"),
            F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        ),
    )
