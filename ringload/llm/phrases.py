"""Collocations: phrases whose words meet more often than their parts would let one expect.

Phrases are counted by Rabin-Karp fingerprints. A prefix polynomial over a
slice of text gives the fingerprint of any run of words by one subtraction, so
no phrase is ever cut out to be counted. The shuffle adds up fingerprints, each
with a pointer to one place where its phrase stands; only phrases that turn out
to be frequent are read from the texts again.

Counting goes by length. A phrase can't be more frequent than the phrases
inside it, so longer ones are only counted where the shorter ones are frequent.
That is looked up in a bitmap of fixed size: a false hit costs a shuffled row,
never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ringload.llm.graph import saved
from ringload.llm.text import LOWER, SLICE_BYTES, map_texts, mix, slices, text_bytes
from ringload.session import table_path

#: Bits of the bitmap of frequent phrases, 16 MB whatever the size of the corpus.
BITMAP_BITS = 1 << 27

_BREAK = np.zeros(256, bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_GAP = np.zeros(256, bool)
_GAP[[0x20, 0x09]] = True
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_PRIME, _PRIME_BASE = (1 << 31) - 1, 1_103_515_245
#: Parts in which a language's phrases are ranked before they are ranked together.
_PARTS = 64
_USUAL = SLICE_BYTES + 1


@cache
def _usual_powers(base: int, prime: int) -> np.ndarray:
    return _powers(base, _USUAL, prime)


def _powers(base: int, n: int, prime: int = 0) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64 or a prime below 2^32; kept for slices of the usual size."""
    if n < _USUAL:
        return _usual_powers(base, prime)[:n]
    out = np.ones(max(n, 1), np.uint64)
    size = 1
    while size < n:
        step = np.uint64(pow(base, size, prime or 1 << 64))
        out[size : 2 * size] = out[: min(size, n - size)] * step
        if prime:
            out[size : 2 * size] %= np.uint64(prime)
        size *= 2
    return out


class Spelled:
    """The words of a slice, lower-case and one space apart, with the fingerprint of any run of them."""

    def __init__(self, column: pa.Array):
        data, bounds = text_bytes(column)
        word = ~(_BREAK[data] | _GAP[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | edge[1:-1]
        ends[:-1] &= ~word[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        kept = word.copy()
        kept[:-1] |= _GAP[data[:-1]] & word[1:]
        place = np.cumsum(kept)
        self.data = np.where(_GAP[data], np.uint8(32), LOWER[data])[kept]
        self.starts, self.ends = place[starts] - 1, place[np.flatnonzero(ends)]
        self.row = np.searchsorted(bounds, starts, "right") - 1
        #: Words of one piece of one row share a number; so do no others.
        self.piece = np.cumsum(_BREAK[data])[starts] + self.row
        #: Each row's first byte here, so that a place holds wherever its row is sliced.
        self.first = np.r_[0, place][bounds[:-1]]
        n = len(self.data)
        symbols = _SYMBOLS[self.data]
        self._sums = np.r_[np.uint64(0), np.cumsum(symbols * _powers(_BASE, n))]
        self._back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
        terms = (symbols & np.uint64(0x7FFFFFFF)) * _powers(_PRIME_BASE, n, _PRIME) % np.uint64(_PRIME)
        self._checks = np.r_[np.uint64(0), np.cumsum(terms)]
        self._check_back = _powers(pow(_PRIME_BASE, -1, _PRIME), n + 1, _PRIME)

    def runs(self, n: int) -> np.ndarray:
        """First word of every run of ``n`` words within a piece."""
        last = self.piece[n - 1 :]
        return np.flatnonzero(self.piece[: len(last)] == last)

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        begin, end = self.starts[first], self.ends[first + n - 1]
        return mix((self._sums[end] - self._sums[begin]) * self._back[begin])

    def checks(self, first: np.ndarray, n: int) -> np.ndarray:
        """A second fingerprint, by a prime: phrases that share the first one differ in it."""
        begin, end = self.starts[first], self.ends[first + n - 1]
        return (self._checks[end] - self._checks[begin]) % np.uint64(_PRIME) * self._check_back[begin] % np.uint64(_PRIME)

    def phrases_at(self, row: np.ndarray, begin: np.ndarray, size: np.ndarray) -> list[str]:
        """The phrases of so many words that begin at places within rows; at -1 is the empty one."""
        there = begin >= 0
        word = np.searchsorted(self.starts, (begin + self.first[row])[there])
        start, end = np.zeros((2, len(begin)), np.int64)
        start[there], end[there] = self.starts[word], self.ends[word + size[there] - 1]
        whole = self.data.tobytes()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def _name_hash(name: str) -> int:
    value = 0
    for byte in name.encode():
        value = (value + byte + 1) * _BASE % (1 << 64)
    return value


_COUNTED = "fingerprint long, check long, count long, text_id long, begin long"


def _count(n: int, frequent: Broadcast | None, fingerprint_bits: int, spelled: bool):
    """Count the phrases of ``n`` words of each slice, leaving out those with a rare part.

    The language is part of the fingerprints. Single words come with one more
    row per language: the empty phrase, which occurs once for every word and
    stands nowhere, at -1.
    """
    shift = np.uint64(64 - fingerprint_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value if frequent is not None else None
        for batch in slices(batches, owner="phrases"):
            text = Spelled(batch.column("text"))
            languages = pc.dictionary_encode(batch.column("lang"))
            own = languages.indices.to_numpy()[text.row]
            salt = np.array([_name_hash(name) for name in languages.dictionary.to_pylist()], np.uint64)[own]
            at = text.runs(n)
            if known is not None:
                ok = np.ones(len(at), bool)
                for part in (at, at + 1):
                    bit = text.fingerprints(part, n - 1) + salt[part] >> shift & np.uint64(BITMAP_BITS - 1)
                    ok &= known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                at = at[ok]
            prints = text.fingerprints(at, n) + salt[at] >> shift
            order = np.argsort(prints)
            at, prints = at[order], prints[order]
            checks = text.checks(at, n) ^ salt[at] >> np.uint64(33)
            # Phrases that share a fingerprint stay apart here, so that the sums show it.
            new = np.ones(len(at), bool)
            new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
            head = np.flatnonzero(new)
            at, count = at[head], np.diff(np.r_[head, len(at)])
            row = text.row[at]
            columns = [prints[head], checks[head], count, row, text.starts[at] - text.first[row]]
            if n == 1:
                _, one, words = np.unique(own, return_index=True, return_counts=True)
                empty = [salt[one] >> shift, salt[one] >> np.uint64(33), words, text.row[one], np.full(len(one), -1)]
                columns = [np.r_[a, b] for a, b in zip(columns, empty, strict=True)]
            prints, checks, count, row, begin = columns
            out = [pa.array(prints.view(np.int64)), pa.array(checks.view(np.int64)), pa.array(count), batch.column("text_id").take(pa.array(row)), pa.array(begin)]
            names = ["fingerprint", "check", "count", "text_id", "begin"]
            if spelled:
                out += [batch.column("lang").take(pa.array(row)), pa.array(text.phrases_at(row, begin, np.full(len(row), n)), pa.string())]
                names += ["lang", "phrase"]
            yield pa.RecordBatch.from_arrays(out, names)

    return run


def _bitmap(counted: DataFrame) -> np.ndarray:
    """The bits of all frequent phrases; the driver gets at most 16 MB, eight bytes at a time."""
    bits = counted.select((F.col("fingerprint").bitwiseAND(BITMAP_BITS - 1)).alias("bit"))
    words = bits.groupBy(F.expr("bit div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    got = words.toArrow()
    bits = np.zeros(BITMAP_BITS // 64, np.int64)
    bits[got.column("at").to_numpy()] = got.column("bits").to_numpy()
    return bits.view(np.uint8)


def _read_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that stand at each text's list of places."""
    for batch in slices(batches, owner="phrases"):
        text, places = Spelled(batch.column("text")), batch.column("places")
        row = pc.list_parent_indices(places).to_numpy()
        begin, size, count = pc.list_flatten(places).flatten()
        phrases = text.phrases_at(row, begin.to_numpy(), size.to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(row)), pa.array(phrases, pa.string()), size, count], ["lang", "phrase", "size", "count"]
        )


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, fingerprint_bits: int = 64) -> DataFrame:
    """``(lang, phrase, size, count)`` of all phrases of 1 to ``longest`` words that occur at least ``least`` times in their language.

    ASCII letters are lower-cased. Words are apart by spaces and tabs, and
    phrases don't cross ``. , ; : ! ?`` or line breaks. Overlapping occurrences
    count. The empty phrase, of size 0, counts all words of a language, however
    few. Null and empty texts hold no words; a null ``lang`` is ``und``. Rows
    that repeat count each time, long texts count whole, and other columns are
    ignored. An empty table gives an empty result.

    Phrases that share a fingerprint are seen by a second one and then counted
    by their text; tests shorten ``fingerprint_bits`` to make that happen.
    """
    texts = docs.where("text is not null").select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.xxhash64("doc_id", "lang", "text").alias("text_id")
    )
    enough, words = (F.col("count") >= least) | (F.col("first") < 0), lambda place: F.when(F.col(place) < 0, 0).otherwise(size).alias("size")
    pointed, respelled, frequent = [], [], None
    for size in range(1, longest + 1):
        grams = map_texts(texts, _count(size, frequent, fingerprint_bits, False), _COUNTED)
        # Each slice has added up its own phrases. Most are rare, so adding up once more before the shuffle would only cost time.
        sums = grams.repartition("fingerprint").groupBy("fingerprint").agg(
            F.sum("count").alias("count"), F.min("check").alias("check"), F.max("check").alias("other_check"),
            F.min("text_id").alias("text_id"), F.min_by("begin", "text_id").alias("begin"), F.min("begin").alias("first"),
        )
        counted = saved(sums.where(enough), "phrase-counts")
        pointed.append(counted.where("check = other_check").select("text_id", "begin", words("begin"), "count"))
        shared = counted.where("check <> other_check").select("fingerprint")
        if not shared.isEmpty():
            spelled = map_texts(texts, _count(size, frequent, fingerprint_bits, True), f"{_COUNTED}, lang string, phrase string")
            apart = spelled.join(shared, "fingerprint", "left_semi").groupBy("lang", "phrase").agg(F.sum("count").alias("count"), F.min("begin").alias("first"))
            respelled.append(apart.where(enough).select("lang", "phrase", words("first"), "count"))
        if size < longest:
            frequent = docs.sparkSession.sparkContext.broadcast(_bitmap(counted))
    # A text's list is no longer than the text: at each of its places stands one phrase of each size.
    places = reduce(DataFrame.unionByName, pointed).groupBy("text_id").agg(F.collect_list(F.struct("begin", "size", "count")).alias("places"))
    read = map_texts(texts.join(places, "text_id").select("lang", "text", "places"), _read_places, "lang string, phrase string, size int, count long")
    # Rows that repeat as a whole are read once each.
    return reduce(DataFrame.unionByName, [read.distinct(), *respelled])


def collocations(phrases: DataFrame, per_language: int = 2000, share: int = 50) -> DataFrame:
    """The best phrases of each language, from a table as :func:`frequent_phrases` returns it.

    A phrase that occurs ``a`` times is cut in two at each place; with parts
    that occur ``l`` and ``r`` times its score is ``floor(10^6 a^2 / (l r))``,
    and the lowest-scoring cut counts (the first of equal ones). Phrases are
    left out if a longer one around them has at least ``share`` percent of their
    occurrences. Equal scores go by ``a``, then by the phrase's bytes.

    Returns ``lang, rank, phrase, a, l, r, n, score``, with ``n`` the words of the language.
    """
    counts = phrases.where("size > 0").select("lang", "phrase", "count")
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.select("*", F.expr("explode(sequence(1, size - 1))").alias("k")).select(
        "lang", "phrase", "size", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # 14 digits a count keep the products within 38.
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in "alr")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r)
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = candidates.where("size > 2").select("lang", "a", "words", "size", F.expr("explode(sequence(2, size - 1))").alias("n"))
    inner = inner.select("lang", "a", "words", "n", F.expr("explode(sequence(1, size - n + 1))").alias("first"))
    around = inner.groupBy("lang", F.expr("array_join(slice(words, first, n), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    best, parts = (F.desc("cut.score"), F.desc("a"), F.col("phrase")), F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    own = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    # The best of each part first, so that no task gets all phrases of a language.
    ranked = own.withColumn("part", parts)
    for group in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= per_language)
    total = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases of two and three words of each language in all documents."""
    phrases = frequent_phrases(spark.read.parquet(table_path(sf_dir, "documents")))
    return collocations(saved(phrases, "phrases"))
