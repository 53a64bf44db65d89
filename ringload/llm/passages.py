"""Removal of passages that earlier documents already hold.

Every run of ``span`` consecutive words is an edge of the corpus's De Bruijn
graph. Neighbouring edges that share their least short word sequence, their
seed, travel as one row, and equal edges always share it, so one shuffle by it
brings all copies of an edge together. Edges of seeds that very many texts
hold travel alone, by their own hash. Each repeated edge learns the coordinates
(document, position) of its first copy. Repeats that go on side by side in the
same two documents are unbranched: they are joined into one long span. Before
anything is cut, the words at both ends of each span are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ringload.llm.graph import saved
from ringload.llm.text import SPACE, Words, hash_spans, least_of, map_texts, mix, sequences, slices, text_array, text_bytes, whole_runs, words
from ringload.session import table_path

_SEED_WORDS = 5
_EDGE_BYTES = 6


_SEED_GROUPS = 1 << 20
_COORDINATES = "doc_id long, text_key long, start long, end long"


def _seeds(data: np.ndarray, found: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, which of them start an edge, and each edge's seed."""
    at = whole_runs(found, span)
    h = hash_spans(data, found.starts, found.ends) if len(at) else np.zeros(0, np.uint64)
    seed_words = min(_SEED_WORDS, span)
    return h, at, least_of(sequences(h, seed_words), span - seed_words + 1)[at]


def _seed_group(seed: np.ndarray) -> np.ndarray:
    return (mix(seed) % np.uint64(_SEED_GROUPS)).astype(np.int64)


def _counted(span: int):
    """Rows of text to the number of paths in each of a fixed count of groups of seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SEED_GROUPS, np.int64)
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            seed = _seeds(data, words(data, bounds), span)[2]
            np.add.at(counts, _seed_group(seed[np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]][: len(seed)])]), 1)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["seeds", "n"])

    return run


def common_seeds(texts: DataFrame, span: int, most: int) -> np.ndarray:
    """Groups of seeds with over ``most`` paths more than eight times the mean; all texts count, and the driver gets at most a million numbers."""
    counts = map_texts(texts.select("text"), _counted(span), "seeds long, n long").groupBy("seeds").agg(F.sum("n").alias("n"))
    total, many = counts.agg(F.sum("n"), F.collect_list(F.when(F.col("n") > most, F.struct("seeds", "n")))).first()
    return np.array(sorted(r["seeds"] for r in many if r["n"] > most + 8 * total / _SEED_GROUPS), np.int64)


def _paths(span: int, common: np.ndarray):
    """Rows of text to paths: the seed, where the path starts, and its edges' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            found = words(data, bounds)
            h, at, seed = _seeds(data, found, span)
            if not len(at):
                continue
            edges = sequences(h, span)[at]
            if len(common):
                seed = np.where(np.isin(_seed_group(seed), common), mix(seed ^ edges), seed)
            row = found.rows()[at]
            new = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])])
            packed = edges.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_EDGE_BYTES]
            ends = np.r_[new, len(at)].astype(np.int64) * _EDGE_BYTES
            hashes = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(packed))]
            ).cast(pa.binary())
            own = batch.take(pa.array(row[new]))
            start = at[new] - found.first[row[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed[new].view(np.int64)), own.column("doc_id"), own.column("text_key"), pa.array(start), hashes],
                ["seed", "doc_id", "text_key", "start", "edges"],
            )

    return run


def _repeats(span: int):
    """Paths sorted by (seed, doc_id) to ranges of words whose edges also start in a smaller doc_id, and where they do.

    Only the distinct edges of the current seed are held across batches, each
    with the coordinates of its first copy.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Held edges: hash, document, text, position.
        held_seed, held = None, [np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))]
        for batch in batches:
            if not batch.num_rows:
                continue
            seed, doc = batch.column("seed").to_numpy(), batch.column("doc_id").to_numpy()
            if held_seed != seed[0]:
                held = [column[:0] for column in held]
            starts = np.flatnonzero(np.r_[True, seed[1:] != seed[:-1]])
            group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(seed)]))
            # A seed met in one document only repeats nothing, but the last one may go on in the next batch.
            compare = doc[starts] != doc[np.r_[starts[1:], len(seed)] - 1]
            compare[-1] = True
            compare[0] |= len(held[0]) > 0
            rows = np.flatnonzero(compare[group])
            part, salt = batch.take(pa.array(rows)), mix(seed[rows].view(np.uint64))
            hashes, counts = _unpacked(part.column("edges"))
            owner = np.repeat(np.arange(len(rows)), counts)
            place = part.column("start").to_numpy()[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            own = [mix(hashes ^ salt[owner]), doc[rows][owner], part.column("text_key").to_numpy()[owner], place]
            edge, edge_doc, edge_text, edge_at = (np.r_[a, b] for a, b in zip(held, own, strict=True))
            order = np.argsort(edge, kind="stable")
            lead = np.r_[True, edge[order][1:] != edge[order][:-1]]
            source = np.empty(len(order), np.int64)
            source[order] = order[lead][np.cumsum(lead) - 1]
            n_held = len(held[0])
            current = np.r_[np.full(n_held, len(starts) == 1), group[rows][owner] == group[-1]]
            keep = order[lead & current[order]]
            held_seed, held = seed[-1], [edge[keep], edge_doc[keep], edge_text[keep], edge_at[keep]]
            on = np.flatnonzero((edge_doc[source] < edge_doc)[n_held:])
            if not len(on):
                continue
            path, first = owner[on], source[n_held:][on]
            goes_on = (np.diff(on) == 1) & (path[1:] == path[:-1]) & (np.diff(edge_at[first]) == 1)
            goes_on &= (edge_doc[first][1:] == edge_doc[first][:-1]) & (edge_text[first][1:] == edge_text[first][:-1])
            begin = np.flatnonzero(np.r_[True, ~goes_on])
            length = on[np.r_[begin[1:], len(on)] - 1] - on[begin] + span
            start, first = place[on[begin]], first[begin]
            yield pa.RecordBatch.from_arrays(
                [*(own[i][on[begin]] for i in (1, 2)), start, start + length, edge_doc[first], edge_text[first], edge_at[first] - start],
                ["doc_id", "text_key", "start", "end", "source_id", "source_key", "shift"],
            )

    return run


def joined_spans(ranges: DataFrame) -> DataFrame:
    """Join ranges of one document that overlap or touch and repeat the same place of the same source."""
    pair = "doc_id", "text_key", "source_id", "source_key", "shift"
    order = Window.partitionBy(*pair).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
    return marked.withColumn("nth", F.sum("opens").over(order)).groupBy(*pair, "nth").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("nth")


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and ranges of words to a digest of 128 bits of each range's words."""
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        found, asked = words(data, bounds), batch.column("asked")
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(asked).to_numpy())
        flat = asked.flatten()
        start, end = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        # One space after each word, whatever was there.
        gap = found.ends[found.ends < bounds[1:][found.rows()]]
        data, kept = data.copy(), ~SPACE[data]
        data[gap], kept[gap] = 32, True
        place, plain = np.r_[0, np.cumsum(kept)], data[kept].tobytes()
        lows, highs = place[found.starts[found.first[row] + start]], place[found.ends[found.first[row] + end - 1]]
        digests = [hashlib.blake2b(plain[a:b], digest_size=16).digest() for a, b in zip(lows.tolist(), highs.tolist(), strict=True)]
        own = batch.select(["doc_id", "text_key"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(start), pa.array(end), pa.array(digests, pa.binary())], ["doc_id", "text_key", "start", "end", "digest"])


def confirmed(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """The spans whose words are the same at both coordinates."""
    source = F.struct(
        F.col("source_id").alias("doc_id"), F.col("source_key").alias("text_key"),
        (F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end"),
    )
    both = spans.select(F.struct("doc_id", "text_key", "start", "end").alias("own"), source.alias("source"))
    asked = both.select(F.inline(F.array("own", "source"))).distinct().groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("asked"))
    held = texts.join(asked.hint("shuffle_hash"), ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "asked")
    # Repeated rows spell the same words again.
    spelled = saved(map_texts(held, _spelled, f"{_COORDINATES}, digest binary").distinct(), "spelled")
    place = F.struct("doc_id", "text_key", "start", "end")
    return (
        both.join(spelled.select(place.alias("own"), "digest"), "own")
        .join(spelled.select(place.alias("source"), F.col("digest").alias("there")), "source").where("digest = there").select("own.*")
    )


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All edge hashes of a packed column end to end, and how many each row has."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, _EDGE_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :_EDGE_BYTES] = raw
    return wide.view("<u8").ravel(), np.diff(offsets) // _EDGE_BYTES


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the ranges of words out of each text, with the white space after each removed word."""
    for batch in slices(batches):
        text, repeats = batch.column("text"), batch.column("repeats")
        data, bounds = text_bytes(text)
        found = words(data, bounds)
        row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(repeats), 0).to_numpy())
        flat, change = repeats.flatten(), np.zeros(len(found.starts) + 1, np.int64)
        np.add.at(change, found.first[row] + flat.field("start").to_numpy(), 1)
        np.add.at(change, found.first[row] + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.diff(np.r_[0, np.cumsum(gone)][found.first])
        if gone.any():
            until = np.minimum(np.r_[found.starts[1:], len(data)], bounds[1:][found.rows()])
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, found.starts[gone], 1)
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change[:-1]) == 0
            text = pc.if_else(pa.array(removed > 0), text_array(data[keep], np.r_[0, np.cumsum(keep)][bounds]), text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), text, pa.array(np.diff(found.first)), pa.array(removed)],
            ["row", "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, span: int = 50, common_paths: int = 20_000) -> DataFrame:
    """Cut every word covered by ``span`` words in a row that also start in a document with a smaller doc_id.

    Repeats are judged on the texts as given, not on what is left of them.
    Words are taken unchanged, so case and punctuation count. Returns the
    columns of ``docs`` with ``text`` shortened (untouched where nothing
    repeats), then ``n_words`` and ``n_removed``; input columns of these two
    names are replaced. Rows with a null or empty text stay as they are with
    no words; rows without a doc_id are kept whole and repeat nothing. Rows
    that share a doc_id don't shorten each other. An empty table gives none.
    ``common_paths`` says how often a word sequence may occur before its edges
    are spread over tasks; it changes no result.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    common = common_seeds(texts, span, common_paths)
    paths = map_texts(texts, _paths(span, common), "seed long, doc_id long, text_key long, start long, edges binary")
    ranges = (
        paths.repartition("seed")
        .sortWithinPartitions("seed", "doc_id")
        .mapInArrow(_repeats(span), f"{_COORDINATES}, source_id long, source_key long, shift long")
    )
    spans = saved(joined_spans(ranges), "repeated-spans")
    repeats = confirmed(spans, texts).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    whole = docs.select(
        F.struct(*others).alias("row"), "text", F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key")
    )
    found = repeats.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "repeats")
    joined = whole.join(found.hint("shuffle_hash"), ["id", "key"], "left").select("row", "text", "repeats")
    schema = T.StructType([joined.schema["row"], joined.schema["text"]]).add("n_words", "long").add("n_removed", "long")
    cut = map_texts(joined, _cut, schema)
    return cut.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c in [*others, "text"]), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many repeat earlier documents, and a digest of the words kept."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
