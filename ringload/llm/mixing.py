"""Mixing of documents to target weights when membership in a domain is a matter of degree.

A classifier learnt from labelled text reads every document in blocks and gives
each domain a share of it; a domain noted with the document adds to its share. Projected gradient descent then fits a rate per
document, how often it should be used, so that the expected tokens of every
domain match its target. Only sums over domains reach the driver: a document's
rate follows from its own shares and the short list of steps taken.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ringload.llm.graph import saved
from ringload.llm.language import folded, language_samples
from ringload.llm.text import map_texts, mix, slices, text_bytes, words
from ringload.session import table_path

_BITS = 15
_BLOCK = 256
_STEPS = 100

#: How much of a document belongs to the source it comes from; its text tells which sources share the rest.
ORIGIN = 0.5


class Classifier(NamedTuple):
    """Domain names, log-probabilities of hashed three-byte sequences, a column per domain, and of the domains themselves."""

    domains: list[str]
    table: np.ndarray
    prior: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    data = data.astype(np.uint64)
    return (mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) >> np.uint64(64 - _BITS)).astype(np.int64)


def _table(grams: list[np.ndarray]) -> np.ndarray:
    counts = [np.bincount(g, minlength=1 << _BITS) + 0.1 for g in grams]
    return np.column_stack([np.log(c / c.sum()) for c in counts]).astype(np.float32)


def _trust(grams: list[np.ndarray]) -> float:
    """The power of likelihoods, 0 to 1, at which half of every sample tells best whose the other halves are.

    Neighbouring sequences aren't independent, so likelihoods by themselves
    are far too sure. Domains that are worded alike get a power near 0.
    """
    halves, like, own = [np.array_split(g, 2) for g in grams], [], []
    for learnt in (0, 1):
        table = _table([half[learnt] for half in halves])
        for i, half in enumerate(halves):
            other = half[1 - learnt][: 16 * _BLOCK]
            if len(other):
                like.append(np.add.reduceat(table[other], np.arange(0, len(other), _BLOCK), axis=0).astype(np.float64))
                own += [i] * len(like[-1])
    if not like:
        return 1.0
    like, own = np.vstack(like), np.array(own)
    like -= like.max(1, keepdims=True)
    each = 1 / np.bincount(own)[own]

    def told(power: float) -> float:
        return each @ (power * like[np.arange(len(own)), own] - np.log(np.exp(power * like).sum(1)))

    return max([0.0, *(2.0**-k for k in range(10, -1, -1))], key=told)


def fit(samples: dict[str, str], sizes: dict[str, float] | None = None) -> Classifier:
    """Naive Bayes over bounded samples of text per domain; without samples, a classifier that knows no domain.

    ``sizes`` tells how much text each domain has, if they differ.
    """
    domains = sorted(samples)
    if not domains:
        return Classifier([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0))
    grams = [_grams(folded(pa.array([samples[name]]))[0]) for name in domains]
    prior = np.log([max((sizes or {}).get(name, 1.0), 1.0) for name in domains])
    return Classifier(domains, _table(grams) * np.float32(_trust(grams)), prior)


def _block_sums(table: np.ndarray, gram: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Sums of the table's rows for each block of up to 256 sequences, some blocks at a time so that they stay in the cache."""
    padded = np.vstack([table, np.zeros((1, table.shape[1]), np.float32)])
    place = np.full(len(start) * _BLOCK, len(table), np.int32)
    place[np.arange(len(gram)) + np.repeat(np.arange(len(start)) * _BLOCK - start, np.diff(np.r_[start, len(gram)]))] = gram
    out, ones = np.zeros((len(start), table.shape[1])), np.ones((1, _BLOCK), np.float32)
    for i in range(0, len(start), 64):
        rows = padded.take(place[i * _BLOCK : (i + 64) * _BLOCK], axis=0)
        out[i : i + 64] = (ones @ rows.reshape(-1, _BLOCK, table.shape[1]))[:, 0]
    return out


def shares(column: pa.Array, model: Classifier) -> np.ndarray:
    """Each domain's share of each text, a row per text that adds up to 1; equal shares without text."""
    data, bounds = folded(column)
    size, n = np.diff(bounds), len(model.domains)
    count = -(-size // _BLOCK)
    row = np.repeat(np.arange(len(size)), count)
    start = bounds[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * _BLOCK
    out = np.zeros((len(size), n))
    if len(row):
        gram = np.r_[_grams(np.r_[data, 0, 0])]
        like = _block_sums(model.table, gram, start) + model.prior
        belief = np.exp(like - like.max(1, keepdims=True))
        belief *= (np.diff(np.r_[start, len(data)]) / belief.sum(1))[:, None]
        for i in range(n):
            out[:, i] = np.bincount(row, belief[:, i], minlength=len(size))
    return np.where(size[:, None] > 0, out / np.maximum(out.sum(1, keepdims=True), 1e-300), 1 / n)


def _with_domains(model: Classifier, names: dict[str, float]) -> Classifier:
    """The classifier with further domains, to which it gives no text by itself."""
    added = sorted(set(names) - set(model.domains))
    return Classifier([*model.domains, *added], np.column_stack([model.table, np.full((1 << _BITS, len(added)), -50, np.float32)]), np.r_[model.prior, np.zeros(len(added))])


def _noted_and_read(text: pa.Array, noted: pa.Array, model: Classifier, certainty: float) -> np.ndarray:
    """Shares as in :func:`shares`, but ``certainty`` of a text goes to its noted domain and only the rest by its words."""
    place = pc.fill_null(pc.index_in(noted, value_set=pa.array(model.domains, pa.string())), -1).to_numpy(zero_copy_only=False)
    out = np.zeros((len(text), len(model.domains)))
    sure, read = np.flatnonzero(place >= 0), np.flatnonzero((place < 0) | (certainty < 1))
    if len(read):
        out[read] = shares(text.take(pa.array(read)), model)
    out[sure] *= 1 - certainty
    out[sure, place[sure]] += certainty
    return out


def rates(share: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Rates after the given gradient steps, each a value per domain, never below ``least``."""
    rate = np.ones(len(share))
    for step in steps:
        rate = np.maximum(least, rate - share @ step)
    return rate


def _sums(df: DataFrame, steps: np.ndarray, least: float, domains: int) -> np.ndarray:
    """Expected tokens per domain under the rates so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(domains)
        for batch in batches:
            share = batch.column("shares").flatten().to_numpy().reshape(-1, domains)
            total += (batch.column("tokens").to_numpy() * rates(share, steps, least)) @ share
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(domains)), pa.array(total)], ["domain", "tokens"])

    rows = df.mapInArrow(run, "domain long, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()
    out = np.zeros(domains)
    for row in rows:
        out[row.domain] = row.tokens
    return out


def _overlaps(df: DataFrame, domains: int) -> np.ndarray:
    """Tokens that each pair of domains has in common: the sum of tokens times both shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((domains, domains))
        for batch in batches:
            share = batch.column("shares").flatten().to_numpy().reshape(-1, domains)
            total += share.T @ (share * batch.column("tokens").to_numpy()[:, None])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "tokens"])

    out = np.zeros(domains * domains)
    for row in df.mapInArrow(run, "cell long, tokens double").groupBy("cell").agg(F.sum("tokens").alias("tokens")).collect():
        out[row.cell] = row.tokens
    return out.reshape(domains, domains)


def fit_rates(df: DataFrame, domains: list[str], weights: dict[str, float] | None, exponent: float, least: float) -> np.ndarray:
    """Gradient steps that bring the domains' expected tokens to their targets (see :func:`mixed_rates`).

    Steps are measured by what domains have in common, so that a domain with
    few tokens gets to its target as fast as a large one. Domains that share
    nearly all of their tokens grow and shrink together: parting them would use
    a few documents very often and most never.
    """
    n = len(domains)
    overlaps = _overlaps(df, n)
    natural = overlaps.sum(1)
    want = np.array([weights.get(name, 0.0) for name in domains]) if weights else np.where(natural > 0, natural, 0) ** exponent
    if not want.sum() or not natural.sum():
        return np.zeros((0, n))
    want = want / want.sum()
    # With a least rate no domain may shrink below it, so the others grow instead.
    target = want * max(natural.sum(), least * (natural[want > 0] / want[want > 0]).max())
    scale = 1 / np.where(target > 0, target, natural.sum())
    size = np.diag(overlaps)
    unit = np.where(size > 0, 1 / np.sqrt(np.where(size > 0, size, 1)), 0)
    inverse = unit[:, None] * np.linalg.pinv(unit[:, None] * overlaps * unit, rcond=1e-2, hermitian=True) * unit
    steps, before = np.zeros((0, n)), np.full(n, np.inf)
    for _ in range(_STEPS):
        error = _sums(df, steps, least, n) - target
        off = error * scale
        if np.abs(off).max() < 2e-3 or np.abs(before - off).max() < 1e-5:
            break
        steps, before = np.vstack([steps, inverse @ error]), off
    missed = [f"{domains[i]} ({off[i]:+.1%})" for i in np.flatnonzero(np.abs(off) >= 1e-2)]
    if missed:
        warnings.warn(f"Domains whose tokens miss their target: {', '.join(missed)}", stacklevel=2)
    return steps


def mixed_rates(
    docs: DataFrame, model: Classifier, weights: dict[str, float] | None = None, exponent: float = 0.7, least: float = 0.0,
    noted: Column | None = None, certainty: float = 1.0, lift: Column | None = None,
) -> DataFrame:
    """All columns of ``docs``, then ``tokens``, ``shares`` (by domain name) and ``rate``; input columns of these names are replaced.

    ``weights`` gives domains their shares of all tokens; without it each has
    its natural share raised to ``exponent``, which lifts small domains. The
    total stays as it is, or grows so that no rate must fall below ``least``.
    A warning names the domains whose target can't be reached, such as those
    that no text belongs to. ``noted`` is the domain of each row where it is
    known: ``certainty`` (0 to 1) of the row belongs to it, and the classifier
    shares out the rest, and other rows whole. Tokens are words. Null, empty
    and blank texts have none, and what is read of them belongs to all domains
    alike. ``lift`` tells how often to use each row whatever its domains are:
    targets are met with it, and ``rate`` contains it. Without any domain, every
    rate is 1 but for the lift.
    """
    model = _with_domains(model, weights or {})
    domains, count = model.domains, max(len(model.domains), 1)
    noted = (F.lit(None) if noted is None else noted).cast("string").alias("noted")
    lift = (F.lit(1.0) if lift is None else lift).cast("double").alias("lift")

    def known(batches: Iterator[pa.RecordBatch], steps: np.ndarray, carry: list[str]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            share = _noted_and_read(text, batch.column("noted"), model, certainty) if domains else np.ones((batch.num_rows, 1))
            tokens = np.diff(words(*text_bytes(text)).first)
            packed = pa.ListArray.from_arrays(pa.array(np.arange(len(share) + 1, dtype=np.int32) * count), pa.array(share.ravel()))
            values = [pa.array(tokens), packed, pa.array(rates(share, steps, least) if domains else np.ones(len(share)))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *values], [*carry, "tokens", "shares", "rate"])

    added = [T.StructField("tokens", T.LongType()), T.StructField("shares", T.ArrayType(T.DoubleType())), T.StructField("rate", T.DoubleType())]
    none = np.zeros((0, count))
    read = map_texts(docs.select("text", noted, lift), lambda b: known(b, none, ["lift"]), T.StructType([T.StructField("lift", T.DoubleType()), *added]))
    measured = saved(read.select((F.col("tokens") * F.col("lift")).alias("tokens"), "shares"), "shares")
    steps = fit_rates(measured, domains, weights, exponent, least) if domains else none
    others = [c for c in docs.columns if c not in ("text", "tokens", "shares", "rate")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text", lift, noted)
    made = map_texts(rows, lambda b: known(b, steps, ["row", "text", "lift"]), T.StructType([*rows.drop("noted").schema.fields, *added]))
    names = F.array(*(F.lit(name) for name in domains)) if domains else F.array(F.lit("all"))
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c == "text" or c in others]
    return made.select(*columns, "tokens", F.map_from_arrays(names, "shares").alias("shares"), (F.col("rate") * F.col("lift")).alias("rate"))


def repeated(df: DataFrame) -> DataFrame:
    """Use each row as often as its ``rate`` says: its whole part, and once more with the chance of the rest.

    The draw depends on doc_id and text alone, so it can be repeated.
    """
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("rate") + chance).cast("int")
    return df.select("*", F.explode(F.array_repeat(F.lit(0), times)).alias("one more copy")).drop("one more copy")


def _sizes(docs: DataFrame, column: str) -> dict[str, float]:
    """Characters of text per value of ``column``."""
    rows = docs.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(F.length("text")).alias("size")).collect()
    return {row[column]: float(row["size"] or 0) for row in sorted(rows)}


def source_weights(docs: DataFrame, exponent: float = 0.7) -> dict[str, float]:
    """Target weight of each source: its share of all characters raised to ``exponent``, so that large sources lose weight to small ones."""
    lifted = {source: size**exponent for source, size in _sizes(docs, "source").items()}
    total = sum(lifted.values()) or 1.0
    return {source: value / total for source, value in lifted.items()}


def language_lift(docs: DataFrame, lang: Column, exponent: float = 0.7) -> Column:
    """How often to use a document in the language ``lang``, so that every language has its share of the characters of ``docs`` raised to ``exponent``.

    1 for the largest language and for documents without one, more for smaller ones.
    """
    sizes = {lang: max(size, 1.0) for lang, size in _sizes(docs, "lang").items()}
    lifts = [F.lit(x) for lang, size in sizes.items() for x in (lang, (size / max(sizes.values())) ** (exponent - 1))]
    return F.coalesce(F.create_map(*lifts)[lang], F.lit(1.0)) if lifts else F.lit(1.0)


def source_classifier(docs: DataFrame) -> Classifier:
    """A classifier of sources, learnt from the documents that have one noted."""
    return fit(language_samples(docs.select("text", F.col("source").alias("lang"))), _sizes(docs, "source"))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use each document so that every source gets its target weight.

    Half of a document belongs to the source it comes from, the other half to
    the sources whose texts it reads like.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text", "source")
    return mixed_rates(docs, source_classifier(docs), source_weights(docs), noted=F.col("source"), certainty=ORIGIN).drop("text", "source")
