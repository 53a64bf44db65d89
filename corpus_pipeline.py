"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
again; the last returns the place of every piece of text in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ringload.llm.graph import saved
from ringload.llm.language import identify_languages, language_samples
from ringload.llm.mixing import ORIGIN, language_lift, mixed_rates, repeated, source_classifier, source_weights
from ringload.llm.near_duplicates import near_duplicate_groups
from ringload.llm.packing import pack
from ringload.llm.passages import remove_repeated_passages
from ringload.session import table_path


def narrowed(docs: DataFrame) -> DataFrame:
    """Identity and text as they are, all else set aside in one column, safe from columns that operators add."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("other"))


def restored(df: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of documents again, some of them with new values."""
    kept = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"other.`{c}`") for c in columns}
    return df.select(*(value.alias(c) for c, value in (kept | changed).items()))


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters; set the language of the others by their text, 'und' if no labelled text teaches any."""
    named = identify_languages(narrowed(docs), language_samples(docs))
    return restored(named.where(F.col("text").rlike(r"\p{L}")), docs.columns, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is at least 80% alike, and one of repeated rows."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that earlier documents hold; drop documents of which nothing is left."""
    cut = remove_repeated_passages(narrowed(docs)).where("n_removed = 0 or n_removed < n_words")
    return restored(cut, docs.columns, n_chars=F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller languages and sources until each source has its target weight; every document stays at least once."""
    lift = language_lift(docs, F.col("other.lang"))
    mixed = mixed_rates(narrowed(docs), source_classifier(docs), source_weights(docs), least=1.0, noted=F.col("other.source"), certainty=ORIGIN, lift=lift)
    return restored(repeated(mixed), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", name_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
