"""The pipeline's stages and the operators on empty tables and on odd rows made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from ringload.llm import fingerprints, language, mixing, near_duplicates, neighbours, packing, passages, quality, toxicity, warc

# Columns that operators also use as names inside, next to those of the documents table.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, tokens long, rate string, id string, component string, score string, copy string"


def made_up_documents():
    draw = random.Random(4)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(200)] for lang, letters in (("aa", "abcdefg"), ("bb", "nopqrst"))}
    text = lambda lang, n: " ".join(draw.choices(words[lang], k=n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["aa", "bb", "bb"] * 20)]
    passage = text("aa", 70)
    rows += [(100, passage + " " + text("aa", 40), "aa"), (101, text("aa", 40) + " " + passage, None), (102, passage, "aa")]
    rows += [(103, rows[0][1], "aa"), rows[1], rows[1], (104, None, "aa"), (105, "", None), (106, " \n", "bb"), (107, "123 456", "bb"), (108, text("bb", 9000), "bb")]
    rows += [(None, text("aa", 30), "aa"), (None, None, None)]
    return [(i, t, lang, None, None if t is None else len(t), "r", None, "x", "y", "z", "s", "c") for i, t, lang in rows]


@pytest.fixture
def tables(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        return scratch

    return write


def test_stages_keep_columns_and_clean_documents(spark, tables):
    folder = tables(made_up_documents())
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), SCHEMA)
        assert docs.columns == columns
        assert {(r.row, r.tokens, r.rate, r.id, r.component, r.score, r.copy) for r in docs.collect()} == {("r", None, "x", "y", "z", "s", "c")}
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(60)) | {100, 108}
    assert set(kept["language"]) == clean | {101, 102, 103, None}
    assert kept["language"][101].lang == "aa"
    assert set(kept["near duplicates"]) == clean | {101, 102, None}
    assert set(kept["repeated passages"]) == clean | {101, None}
    assert len(kept["repeated passages"][101].text.split()) == 40
    assert set(kept["mixing"]) == clean | {101, None}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == clean | {101, None}


def test_languages_read_from_texts_decide_the_mix(spark, tables):
    """Made-up documents in two languages, three without a label; the smaller language is used more often."""
    folder = tables([(i, t, None if i in (0, 3, 6) else lang, *rest) for i, t, lang, *rest in made_up_documents()[:60]])
    named = corpus_pipeline.name_languages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r.doc_id: r.lang for r in named.collect()} == {i: "bb" if i % 3 else "aa" for i in range(60)}
    used = {r.lang: r["count"] for r in corpus_pipeline.mix_sources(spark, named, folder).groupBy("lang").count().collect()}
    assert used["bb"] == 40 and 20 < used["aa"] < 30


def test_documents_without_labels_stay(spark, tables):
    folder = tables([(i, t, None, *rest) for i, t, _, *rest in made_up_documents()])
    kept = corpus_pipeline.name_languages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert {r.doc_id for r in kept} == set(range(60)) | {100, 101, 102, 103, 108, None}
    assert {r.lang for r in kept} == {"und"}


def test_empty_documents_pass_all_stages(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


def test_operators_on_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    samples = language.language_samples(none)
    labels = spark.createDataFrame([], "doc_id long, label int")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        language.identify_languages(none, samples), fingerprints.with_fingerprints(none), passages.remove_repeated_passages(none),
        mixing.mixed_rates(none, mixing.fit(samples)), near_duplicates.near_duplicate_groups(none), packing.pack(none, tokenizer),
        neighbours.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        toxicity.score_texts(none, toxicity.train(none, labels)), quality.score_quality(none, quality.train(none, labels)),
        warc.write_warc(spark.createDataFrame([], "id long, uri string, body string"), f"{scratch}/none"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_scores_of_models_without_labels(spark):
    """Nothing learnt: every text still gets a score between 0 and 1."""
    docs, labels = spark.createDataFrame(made_up_documents(), SCHEMA), spark.createDataFrame([], "doc_id long, label int")
    for module, score in ((toxicity, toxicity.score_texts), (quality, quality.score_quality)):
        rows = score(docs, module.train(docs, labels)).collect()
        assert len(rows) == len(made_up_documents()) and all(0 <= r.score <= 1 for r in rows)
