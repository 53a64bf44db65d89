"""Packing of tokenised documents into sequences of a fixed length, by best fit over a length histogram.

Which lengths go together depends on how many pieces there are of each length,
not on which documents they come from. So the plan is made from the histogram
alone, which has one entry per possible length however large the corpus is.
Each piece then looks up its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ringload.llm.graph import saved
from ringload.llm.parts import PartEncoder, opens_word
from ringload.llm.text import held, map_texts, slices
from ringload.session import table_path

_GROUP = 1000


class Encoder(PartEncoder):
    """Token ids of texts by a byte-level BPE tokenizer file, each distinct word encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(self._learn)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.width[i] = len(token)  # one character stands for one byte

    def _learn(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts that open a word in long joined texts, the others one by one."""
        ids, counts = [], np.zeros(len(parts), np.int64)
        joined = [i for i, p in enumerate(parts) if opens_word(p)]
        groups = [joined[i : i + _GROUP] for i in range(0, len(joined), _GROUP)] + [[i] for i, p in enumerate(parts) if not opens_word(p)]
        encoded = self.tokenizer.encode_batch_fast([b"".join([parts[i] for i in g]).decode() for g in groups], add_special_tokens=False)
        places = np.zeros(len(parts), np.int64)
        total = 0
        for group, found in zip(groups, encoded, strict=True):
            own = np.array(found.ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.width[own]), np.cumsum([len(parts[i]) for i in group])) + 1
            counts[group] = np.diff(np.r_[0, ends])
            places[group] = total + np.r_[0, ends[:-1]]
            total += len(own)
            ids.append(own)
        # Back into the order of the parts.
        at = np.repeat(places - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.concatenate(ids)[at], counts


def _pieces(path: str, capacity: int, end_id: int):
    """Texts to pieces of at most ``capacity`` ids, numbered within the task by length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, size=4 << 20, owner="packing"):
            ids, bounds = held("packing", path, lambda: Encoder(path)).encode(batch.column("text"))
            # Each document ends with one more id.
            own = np.full(len(ids) + batch.num_rows, end_id, "<u4")
            own[np.arange(len(ids)) + np.repeat(np.arange(batch.num_rows), np.diff(bounds))] = ids
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            count = -(-size // capacity)
            row = np.repeat(np.arange(batch.num_rows), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            # The first piece takes what the full ones leave.
            short = size - (count - 1) * capacity
            start = np.where(piece > 0, short[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, short[row])
            at = bounds[:-1][row] + start
            view = memoryview(own).cast("B")
            digest = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(digest, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(nth),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    return run


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest first, over counts: ``(length, first rank, count, first sequence, offset)``.

    Ranks ``first .. first + count - 1`` of a length go to as many consecutive
    sequences, each at ``offset``. Sequences filled alike are handled as one
    range, so the work depends on the number of lengths.
    """
    open_: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, count)
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = next((r for r in range(length, capacity) if open_[r]), capacity)
            fit = min(room // length, left)
            if room < capacity:
                first, count = open_[room].pop()
            else:
                first, count = sequences, left // fit
                sequences += count
            used = min(count, left // fit)
            if used < count:
                open_[room].append((first + used, count - used))
            for i in range(fit):
                slots.append((length, rank, used, first, capacity - room + i * length))
                rank += used
            left -= fit * used
            open_[room - fit * length].append((first, used))
    return slots


def _places(slots: list[tuple[int, int, int, int, int]]):
    """Turn ranks, given as ``sequence_id``, into sequences and offsets.

    The plan has a few entries per length, whatever the number of documents,
    and those of a length follow each other by rank.
    """
    length, first, _, sequence, offset = np.array(slots, np.int64).reshape(-1, 5).T
    order = np.lexsort((first, length))
    first, sequence, offset = first[order], sequence[order], offset[order]
    bounds = np.searchsorted(length[order], np.arange(length.max(initial=0) + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("length", "sequence_id"))
            slot = np.empty(len(size), np.int64)
            by_size = np.argsort(size, kind="stable")
            cuts = np.flatnonzero(np.diff(size[by_size])) + 1
            for rows in np.split(by_size, cuts) if len(size) else ():
                low, high = bounds[size[rows[0]]], bounds[size[rows[0]] + 1]
                slot[rows] = low + np.searchsorted(first[low:high], rank[rows], "right") - 1
            columns = [*batch.columns[:-2], pa.array(sequence[slot] + rank - first[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids by the tokenizer file, then ``end_id``; null
    and empty texts have that id alone. Documents of more than ``capacity``
    ids are cut into pieces of that length, the first one shorter where they
    don't divide. Sequences hold at most ``capacity`` ids without gaps.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit
    numbers. The file must be reachable by every executor. Rows that repeat a
    doc_id are packed once each; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    schema = T.StructType([texts.schema["doc_id"]])
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("task", "integer"), ("nth", "long")):
        schema = schema.add(name, kind)
    # Written once, so that a piece keeps its number whatever is computed again later.
    pieces = saved(map_texts(texts, _pieces(tokenizer, capacity, end_id), schema), "pieces")
    counts = pieces.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    histogram = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    ranked = pieces.join(bases, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return ranked.mapInArrow(_places(plan(histogram, capacity)), ranked.schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 ids; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(table_path(sf_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"))
