"""Language identification by cross-parsing with suffix automata.

For each language, a suffix automaton of labelled text yields, from any
position of a new text, the longest match that the language has seen. Reading
a text as a chain of such matches splits it into phrases; the language that
needs the fewest phrases per character wins. Texts are folded to lower case,
with runs of spaces, digits and ASCII punctuation read as one separator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ringload.llm.text import held, map_texts, slices, text_bytes
from ringload.llm.training import held_out
from ringload.session import table_path

UNKNOWN = "und"
_BLOCK = 256
#: Bytes of folded text that an automaton is made of. Its table takes up to 8 MB for an alphabet, 30 MB for a script with many bytes.
_LEARNT = 24_000

#: Bytes that separate words once texts are in lower case: all ASCII but a-z.
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[97:123] = False
_SEPARATOR[128:] = False


def folded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of the rows with each run of separators as one zero, and the rows' bounds."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    if not len(data):
        return data, bounds
    gap = _SEPARATOR[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(gap[1:] & gap[:-1])
    return np.where(gap, 0, data)[keep].astype(np.uint8), np.r_[0, np.cumsum(keep)][bounds]


def _automaton(codes: list[int], classes: int) -> np.ndarray:
    """Transition table of the suffix automaton of a sequence of codes below ``classes``.

    An entry is ``2 * next state + 1`` where the match ends before the code and
    a new phrase begins with it, else ``2 * next state``.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    start = np.ones(classes, np.int32)
    for code, target in moves[0].items():
        start[code] = 2 * target + 1
    table = np.tile(start, (len(moves), 1))
    for state, found in enumerate(moves):
        table[state, list(found)] = [2 * target for target in found.values()]
    return table.ravel()


def _automata(samples: tuple[str, ...]) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """For each sample: a class for each byte, the number of classes, and the transition table.

    Bytes that the sample lacks share class 0, which no match goes on with.
    """
    out = []
    for text in samples:
        part = folded(pa.array([text]))[0][:_LEARNT]
        seen = np.unique(part)
        classes = np.zeros(256, np.int32)
        classes[seen] = np.arange(1, len(seen) + 1)
        out.append((classes, len(seen) + 1, _automaton(classes[part].tolist(), len(seen) + 1)))
    return out


def phrases(column: pa.Array, samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases each text needs by each sample's automaton, and its folded length.

    Texts are parsed in blocks of 256 folded characters side by side; a phrase
    ends with its block.
    """
    automata = held("language", samples, lambda: _automata(samples))
    data, bounds = folded(column)
    size = np.diff(bounds)
    blocks = -(-size // _BLOCK)
    row = np.repeat(np.arange(len(size)), blocks)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = bounds[:-1][row] + nth * _BLOCK
    length = np.minimum(size[row] - nth * _BLOCK, _BLOCK)
    order = np.argsort(-length, kind="stable")
    begin, length, row = begin[order], length[order], row[order]
    counts = np.zeros((len(size), len(automata)))
    live = np.searchsorted(-length, -np.arange(1, _BLOCK + 1), "right")
    state = [np.zeros(len(row), np.int32) for _ in automata]
    found = [np.ones(len(row), np.int32) for _ in automata]
    for step in range(_BLOCK):
        n = live[step]
        if not n:
            break
        byte = data[begin[:n] + step]
        for own, ended, (classes, width, table) in zip(state, found, automata, strict=True):
            move = table[own[:n] * width + classes[byte]]
            ended[:n] += move & 1
            own[:n] = move >> 1
    for i, ended in enumerate(found):
        counts[:, i] = np.bincount(row, ended, minlength=len(size))
    return counts, size


def language_samples(labelled: DataFrame, characters: int = 24_000, texts: int = 48, longest: int = 20_000) -> dict[str, str]:
    """Bounded training text per language: ``{language: text}``.

    ``labelled`` has ``text`` and ``lang``. Up to ``texts`` different texts per
    language, chosen by hash, give up to ``characters`` characters; of longer
    texts only the first ``longest`` characters are read. Rows with a null text
    or language teach nothing; texts under 20 characters teach where there are
    too few longer ones. Repeated texts teach once. An empty table gives no
    samples. The result fits the driver whatever the table's size.
    """
    usable = (
        labelled.where("text is not null and lang is not null")
        .select("lang", F.substring("text", 1, longest).alias("text"))
        .select("*", F.xxhash64("text").alias("hash"), (F.length("text") < 20).alias("short"))
    )
    hashes = usable.select("lang", "short", "hash").distinct().withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("short", "hash")))
    # An equal share of every chosen text, so that one odd text can't fill a sample.
    share = F.greatest(F.lit(200), F.floor(characters / F.count("*").over(Window.partitionBy("lang")))).cast("int")
    chosen = hashes.where(F.col("nth") <= texts).withColumn("share", share)
    excerpts = usable.join(F.broadcast(chosen), ["lang", "short", "hash"]).select("lang", "nth", F.expr("substring(text, 1, share)").alias("text"))
    found = excerpts.groupBy("lang", "nth").agg(F.min("text").alias("text")).collect()
    parts: dict[str, list[str]] = {}
    for row in sorted(found, key=lambda row: (row.lang, row.nth)):
        parts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(pieces)[:characters] for lang, pieces in parts.items()}


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """All columns of ``docs``, then ``lang_pred`` and ``score``; input columns of these names are replaced.

    ``lang_pred`` is the sample language whose automaton needs the fewest
    phrases per character (the first by name among equals), ``und`` for a text
    that is null, empty or has no letters, or if there are no samples.
    ``score`` is the winner's share of belief (0 to 1) if every further phrase
    of a text makes a language less likely by the same factor; 0 for ``und``.
    """
    names = sorted(samples)
    texts = tuple(samples[name] for name in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, owner="language"):
            text = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
            if names:
                counts, _ = phrases(text, texts)
                best = counts.argmin(1)
                belief = 1 / np.exp(np.maximum(counts.min(1, keepdims=True) - counts, -500)).sum(1)
            else:
                best, belief = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
                letters = pa.array(np.zeros(batch.num_rows, bool))
            lang = pc.if_else(letters, pa.array(names or [UNKNOWN]).take(pa.array(best)), UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), text, lang, pc.if_else(letters, pa.array(belief), 0.0)], ["row", "text", "lang_pred", "score"]
            )

    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    packed = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text")
    schema = T.StructType([*packed.schema.fields]).add("lang_pred", "string").add("score", "double")
    named = map_texts(packed, run, schema)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return named.select(*columns, "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    samples = language_samples(docs.where(~held_out(3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
