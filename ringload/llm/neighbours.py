"""Near-duplicate vectors by NN-descent.

Equal vectors are compared once, with the number of their copies. Every
distinct vector keeps a short list of neighbours. The first lists come from
vectors that random hyperplanes put side by side; then, round after round,
the neighbours of each vector are introduced to each other, and better ones
replace worse. Before the result is given, samples of vectors are compared
with all others, drawn once from all vectors and once from the components
found, so that small groups count as much as large ones. While too many links
lead out of the components, lists full of links get twice the room, further
hyperplanes put vectors side by side, and further rounds follow. A full list
stands for more links than it holds, so links are counted over whole
components, in blocks.

Vectors link only with vectors of their own length. Lengths that few vectors
have are compared whole, in the same blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ringload.llm.graph import components, meetings, saved
from ringload.llm.text import whole_groups
from ringload.session import table_path

NEIGHBOURS = 10
_TABLES = 8
_MOST_GROUPS = 16
_SIDE_BY_SIDE = 256
_INTRODUCED = 24
_BLOCK = 1000
#: Entries of the vectors that one block of a component or a rare length holds.
_BLOCK_ENTRIES = 4_000_000
#: Besides the most common length, those that more vectors have are searched by NN-descent as well.
_RARE = 20_000
#: Sizes of the samples that an audit tries until so many of their vectors have links.
_AUDITS = (1000, 8000)
_LINKED = 100


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scale first: squares of very large or small components would leave the range of doubles.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def table_groups(bits: int, least: float, wanted: float = 0.99) -> int:
    """Groups of hyperplane tables after which two vectors at a cosine of ``least`` have shared a code with the wanted chance.

    Longer codes are shared less often, so they need more tables. At most 16
    groups come first; the audit of the result asks for more where needed.
    """
    shared = (1 - math.acos(min(1.0, max(-1.0, least))) / math.pi) ** bits
    tables = math.log(1 - wanted) / math.log1p(-min(max(shared, 1e-9), 1 - 1e-9))
    return min(_MOST_GROUPS, max(1, math.ceil(tables / _TABLES)))


def _coded(bits: int, group: int):
    """Vectors to one row per table of the group's random hyperplanes, keyed by the sides they lie on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix(batch.column("vector"))
            if planes is None:
                planes = np.random.Generator(np.random.PCG64(7 + group)).standard_normal((unit.shape[1], _TABLES * bits))
            side = (unit @ planes > 0).reshape(len(unit), _TABLES, bits)
            code = side @ (1 << np.arange(bits, dtype=np.int64)) + (np.arange(_TABLES, dtype=np.int64) << bits)
            for table in range(_TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(code[:, table]), batch.column("id"), batch.column("vector")], ["code", "id", "vector"])

    return run


def best(ids: np.ndarray, unit: np.ndarray, least: float, count: int) -> pa.RecordBatch:
    """For each vector, its ``count`` best partners among the others given, as edges ``(a, b, likeness)``.

    Links (at or above ``least``) are as good as each other, so that lists
    within a large group spread over it at random.
    """
    like = unit @ unit.T
    order = np.where(like >= least, 2 + np.random.Generator(np.random.PCG64(len(ids))).random(like.shape), like)
    np.fill_diagonal(order, -9)
    count = min(count, len(ids) - 1)
    top = np.argpartition(-order, count - 1, axis=1)[:, :count]
    a = np.repeat(np.arange(len(ids)), count)
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[top.ravel()]), pa.array(like[a, top.ravel()])], ["a", "b", "likeness"])


def _side_by_side(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SIDE_BY_SIDE):
                part = batch.slice(at, _SIDE_BY_SIDE)
                if part.num_rows > 1:
                    yield best(part.column("id").to_numpy(), matrix(part.column("vector")), least, 4)

    return run


def _introduced(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, ids, vectors = table["unit"].to_numpy(), table["v"].to_numpy(), matrix(table["vector"])
            cuts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
            found = [best(ids[a:b], vectors[a:b], least, 3) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return run


def _reached(link: np.ndarray) -> np.ndarray:
    """For each vector, the first one that links reach."""
    root = np.arange(len(link))
    while True:
        least = np.where(link, root[None, :], root[:, None]).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _counted(least: float, joined: bool = False):
    """Blocks of vectors to the number of links each has within the block or across the pair of blocks.

    All copies of a linked vector count, and so do the vector itself and its own
    copies. ``joined`` adds edges ``(id, other)`` that connect what links connect.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            unit, side = table["unit"].to_numpy(), table["side"].to_numpy()
            copies, ids = table["copies"].to_numpy(), table["id"].to_numpy()
            counts, other = np.zeros(len(unit), np.int64), ids.copy()
            cuts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                vectors, own, edges = matrix(table["vector"].slice(a, b - a)), side[a:b], []
                step = max(1, _BLOCK_ENTRIES // (b - a))
                for at in range(0, b - a, step):
                    part = slice(at, at + step)
                    link = vectors[part] @ vectors.T >= least
                    link &= (own[part, None] == 0) | (own[part, None] != own[None, :])
                    counts[a:b][part] = link @ copies[a:b]
                    if joined:
                        edges.append(link)
                if joined:
                    whole = np.concatenate(edges)
                    other[a:b] = ids[a:b][_reached(whole | whole.T)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(other)], ["id", "n", "other"])

    return run


def _block_links(grouped: DataFrame, vectors: DataFrame, least: float, size: int, joined: bool = False) -> DataFrame:
    """``(id, n, other)``, from comparing all vectors ``(id, component)`` of a group, in pairs of blocks."""
    # Edges need the links of whole blocks at once.
    block = _BLOCK if joined else min(_RARE, max(_BLOCK, _BLOCK_ENTRIES // size))
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = grouped.join(sizes, "component").select("id", F.inline(meetings("component", "id", "blocks")))
    return (
        placed.join(vectors, "id").select("unit", "side", "id", "vector", "copies").repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(_counted(least, joined), "id long, n long, other long")
    )


def _kept(edges: DataFrame, least: float, room: int = NEIGHBOURS) -> DataFrame:
    """The best neighbours of each vector; among links, any. Lists full of links may hold ``room`` of them."""
    order = F.when(F.col("likeness") >= least, F.lit(2.0) + F.pmod(F.xxhash64("a", "b"), F.lit(1000)) / 1000).otherwise(F.col("likeness"))
    ranked = edges.groupBy("a", "b").agg(F.max("likeness").alias("likeness")).withColumn(
        "nth", F.row_number().over(Window.partitionBy("a").orderBy(F.desc(order), "b"))
    )
    linked = F.col("likeness") >= least
    return ranked.where((F.col("nth") <= NEIGHBOURS) | (linked & (F.col("nth") <= room))).drop("nth")


def _descended(edges: DataFrame, vectors: DataFrame, least: float, room: int) -> DataFrame:
    """One round: introduce to each other all vectors that list, or are listed by, the same vector."""
    both = edges.select(F.col("a").alias("w"), F.col("b").alias("v")).union(edges.select("b", "a")).distinct()
    # A vector that very many list has its company split into several rounds of introductions.
    tables = both.groupBy("w").agg(F.ceil(F.count("*") / _INTRODUCED).alias("tables"))
    seated = both.join(tables, "w").select(F.xxhash64("w", F.pmod(F.xxhash64("v", "w"), "tables")).alias("unit"), "v")
    met = (
        seated.join(vectors, seated["v"] == vectors["id"]).select("unit", "v", "vector")
        .repartition("unit").sortWithinPartitions("unit").mapInArrow(_introduced(least), "a long, b long, likeness double")
    )
    return saved(_kept(edges.unionByName(met), least, room), "neighbours")


def _proposed(vectors: DataFrame, bits: int, group: int, least: float) -> DataFrame:
    """The best neighbours among vectors that a group of hyperplane tables puts side by side."""
    coded = vectors.mapInArrow(_coded(bits, group), vectors.select(F.lit(0).cast("long").alias("code"), "id", "vector").schema)
    ranged = coded.repartitionByRange("code", F.xxhash64("id")).sortWithinPartitions("code", F.xxhash64("id"))
    return saved(_kept(ranged.mapInArrow(_side_by_side(least), "a long, b long, likeness double"), least), "proposed")


def _audited(placed: DataFrame, drawn: DataFrame, least: float) -> float:
    """Mean over a sample of ``drawn`` of the share of a vector's links that stay within its component.

    Vectors without links say nothing; while too few have any, the sample grows.
    """
    count, share = drawn.count(), 1.0
    for sample in _AUDITS:
        chance = F.lit(int(min(1.0, sample / max(count, 1)) * (1 << 30)))
        queries = drawn.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < chance).toArrow()
        if not queries.num_rows:
            continue
        ids, unit, home = queries["id"].to_numpy(), matrix(queries["vector"]), queries["component"].to_numpy()

        def run(batches: Iterator[pa.RecordBatch], ids=ids, unit=unit, home=home) -> Iterator[pa.RecordBatch]:
            links, inside = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, _BLOCK):
                    part = batch.slice(at, _BLOCK)
                    link = matrix(part.column("vector")) @ unit.T >= least
                    link &= part.column("id").to_numpy()[:, None] != ids[None, :]
                    links += link.sum(0)
                    inside += (link & (part.column("component").to_numpy()[:, None] == home[None, :])).sum(0)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(inside[some])], ["id", "links", "inside"])

        each = placed.mapInArrow(run, "id long, links long, inside long").groupBy("id").agg((F.sum("inside") / F.sum("links")).alias("share"))
        linked, mean = each.agg(F.count("*"), F.avg("share")).first()
        share = mean if linked else 1.0
        if linked >= _LINKED or sample >= count:
            break
    return share


def recall(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """Share of a vector's links, against all others, that stay within a component found.

    The lower of two means: over vectors drawn from all, and over one vector
    of each component drawn, where a vector without links found is a component
    of its own. A large group hardly counts in the second, so links missed
    between small groups show.
    """
    placed = vectors.join(found, "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component"))
    return min(_audited(placed, placed, least), _audited(placed, placed.where("id = component"), least))


def _descent(vectors: DataFrame, least: float, size: int, rounds: int, wanted_recall: float, most_rounds: int) -> DataFrame:
    """``(id, n, component)`` of all linked vectors among those of one length, by NN-descent."""
    compared = vectors.select("id", "vector")
    bits = min(40, max(1, round(math.log2(max(vectors.count(), 2) / 64))))
    groups = table_groups(bits, least)
    first = reduce(DataFrame.unionByName, (_proposed(compared, bits, group, least) for group in range(groups)))
    edges = saved(_kept(first, least), "neighbours")
    room = NEIGHBOURS
    for done in range(1, most_rounds + 1):
        edges = _descended(edges, compared, least, room)
        if done >= min(rounds, most_rounds):
            found = saved(components(edges.where(F.col("likeness") >= least).select("a", "b")), "components")
            reached = recall(compared, found, least)
            if reached >= wanted_recall:
                break
            room *= 2
            edges = edges.unionByName(_proposed(compared, bits, groups, least))
            groups += 1
    else:
        raise RuntimeError(f"after {most_rounds} rounds, {reached:.1%} of links are found, less than the {wanted_recall:.1%} wanted; allow more rounds")
    counts = _block_links(found, vectors, least, size).groupBy("id").agg(F.sum("n").alias("n"))
    return found.join(counts, "id").select("id", "n", "component")


def _compared_whole(vectors: DataFrame, least: float) -> DataFrame:
    """``(id, n, component)`` of vectors whose lengths are rare: each length is compared whole."""
    links = saved(_block_links(vectors.select("id", F.size("vector").cast("long").alias("component")), vectors, least, 1, joined=True), "rare-lengths")
    found = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return links.groupBy("id").agg(F.sum("n").alias("n")).join(found, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def linked_vectors(df: DataFrame, least: float = 0.9, rounds: int = 3, wanted_recall: float = 0.99, most_rounds: int = 10) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors of one length link at a cosine of ``least`` or more, in double
    precision. ``component_id`` is the smallest vec_id that links reach;
    ``kept`` marks its vector. Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing, nor do rows without a
    vec_id. Rows that repeat a vec_id count as one vector, the least by value.
    ``df`` has ``vec_id`` and ``embedding``; other columns are ignored, and an
    empty table gives none. If the links found still miss ``wanted_recall``
    after ``most_rounds``, a RuntimeError says so.
    """
    usable = df.where("vec_id is not null and embedding is not null").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"))
    # Two hashes of 64 bits name a vector's value.
    named = saved(
        usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("embedding").alias("vector"))
        .withColumns({"value": F.xxhash64("vector"), "value2": F.xxhash64(F.lit(1), "vector")}),
        "vectors",
    )
    vectors = saved(
        named.groupBy("value", "value2").agg(F.min("id").alias("id"), F.min("vector").alias("vector"), F.count("*").alias("copies")), "distinct-vectors"
    )
    length = F.size("vector")
    lengths = vectors.groupBy(length.alias("length")).count()
    top = lengths.orderBy(F.desc("count"), "length").first()
    if top is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    common = sorted({top["length"], *(r["length"] for r in lengths.where(F.col("count") > _RARE).collect())})
    parts = [_descent(vectors.where(length == size), least, size, rounds, wanted_recall, most_rounds) for size in common]
    if lengths.where(~F.col("length").isin(common)).count():
        parts.append(_compared_whole(vectors.where(~length.isin(common)), least))
    linked = reduce(DataFrame.unionByName, parts)
    known = vectors.select("value", "value2", "id", "copies").join(linked, "id", "left").select(
        "value", "value2", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    known = named.join(known, ["value", "value2"]).select(F.col("id").alias("vec_id"), "n_links", "component_id")
    result = rows.join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links among all embeddings at a cosine of 0.9 or more."""
    return linked_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
