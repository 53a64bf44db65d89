"""Each operator against a plain version over small rows made up for the tests, odd rows included."""

import hashlib
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from ringload.llm import fingerprints, language, mixing, near_duplicates, neighbours, packing, passages, quality, toxicity, warc

SCHEMA = "doc_id long, text string, start string, row string"  # two extra columns with names that operators use inside


def made_up_rows(seed=3):
    """Random words with shared passages, copies, near copies, a null, an empty, a blank and a very long text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 12))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, texts = text(80), [text(draw.randint(1, 200)) for _ in range(30)]
    texts += [texts[0], texts[0], texts[3] + " tail", text(20) + "\n" + passage + " " + text(9), passage, text(5) + " " + passage]
    texts += [None, "", " \n\t ", "the " * 70, text(20_000), "x" * 3000]
    return [(i, t, "a", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def word_lists():
    return {i: (t or "").encode().split() for i, t, *_ in made_up_rows()}


@pytest.mark.parametrize("common_paths", [20_000, 0])
def test_repeated_passages(docs, common_paths):
    lists, first = word_lists(), {}
    for i, w in lists.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs, common_paths=common_paths).collect()}
    for i, w in lists.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), sum(gone))
        assert (rows[i].text or "").encode().split() == [x for x, g in zip(w, gone, strict=True) if not g]
        assert (rows[i].start, rows[i].row) == ("a", "b")


def test_spans_are_joined_and_their_words_compared(spark):
    ranges = [(5, 0, 0, 60, 1, 0, 2), (5, 0, 11, 70, 1, 0, 2), (5, 0, 70, 130, 1, 0, 2), (5, 0, 131, 190, 1, 0, 2), (5, 0, 0, 60, 2, 0, 2)]
    joined = passages.joined_spans(spark.createDataFrame(ranges, "doc_id long, text_key long, start long, end long, source_id long, source_key long, shift long"))
    assert {(r.start, r.end, r.source_id) for r in joined.collect()} == {(0, 130, 1), (131, 190, 1), (0, 60, 2)}
    texts = spark.createDataFrame([(1, 0, "x y  é b\tc"), (2, 0, "é b c"), (2, 0, "é b c"), (3, 0, " y é bc ")], "doc_id long, text_key long, text string")
    claims = [(2, 0, 0, 3, 1, 0, 2), (3, 0, 0, 2, 1, 0, 1), (3, 0, 1, 3, 1, 0, 1)]  # the last one is wrong
    spans = spark.createDataFrame(claims, "doc_id long, text_key long, start long, end long, source_id long, source_key long, shift long")
    assert {tuple(r)[:1] + tuple(r)[2:] for r in passages.confirmed(spans, texts).collect()} == {(2, 0, 3), (3, 0, 2)}


def test_near_duplicates(docs):
    sets = {i: {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()) for i, w in word_lists().items()}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_packing(docs):
    from tokenizers import Tokenizer
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, sequences, seen = Tokenizer.from_file(path), {}, {}
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in made_up_rows()}
    for r in packing.pack(docs, path).collect():
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        seen.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans, end in [(sorted(seen[i]), len(ids[i])) for i in ids] + [(sorted(s), None) for s in sequences.values()]:
        ends = np.cumsum([n for _, n in spans])
        assert [a for a, _ in spans] == [0, *ends[:-1]] and (ends[-1] == end if end else ends[-1] <= 1024)
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_linked_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((150, 16))
    rows = np.vstack([base, base[:40] + 0.05 * draw.standard_normal((40, 16)), base[0] + 0.05 * draw.standard_normal((60, 16)), base[[5] * 70 + [149]]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(link.astype(float), 8) > 0
    want = {i: (int(link[i].sum()) - 1, int(reach[i].argmax())) for i in range(len(rows))} | {len(rows) + i: (0, len(rows) + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in neighbours.linked_vectors(df).collect()} == want


def test_vectors_link_within_their_length(spark):
    draw = np.random.default_rng(8)
    common = draw.standard_normal((60, 16))
    rare = draw.standard_normal((1500, 2))
    rows = [*common.tolist(), *rare.tolist(), [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [5.0]]
    assert len(common) < len(rare)
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.linked_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    few = neighbours._compared_whole(spark.createDataFrame([(i, v, 1) for i, v in enumerate(rare.tolist())], "id long, vector array<double>, copies long"), 0.9)
    assert len(got) == len(rows)
    for vectors, first in ((common, 0), (rare, 60)):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert [got[first + i][0] for i in range(len(unit))] == (np.sum(unit @ unit.T >= 0.9, 1) - 1).tolist()
    assert {(r.id, r.n - 1, r.component + 60) for r in few.collect()} == {(i, got[60 + i][0], got[60 + i][1]) for i in range(len(rare))}
    assert got[1560] == got[1561] == (1, 1560) and got[1562] == (0, 1562)


def test_missed_pairs_show_beside_a_large_family(spark):
    draw = np.random.default_rng(6)
    family, base = draw.standard_normal(32) + 0.05 * draw.standard_normal((200, 32)), draw.standard_normal((20, 32))
    rows = np.vstack([family, base, base + 0.01 * draw.standard_normal((20, 32))]).tolist()
    vectors = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>")
    whole = [(i, 0) for i in range(200)]
    pairs = [(i, 200 + (i - 200) % 20) for i in range(200, 240)]
    found = lambda rows: spark.createDataFrame(rows, "id long, component long")
    assert neighbours.recall(vectors, found(whole + pairs), 0.9) == 1
    assert neighbours.recall(vectors, found(whole), 0.9) < 0.1
    with pytest.raises(RuntimeError, match="wanted"):
        neighbours.linked_vectors(vectors.toDF("vec_id", "embedding"), rounds=1, wanted_recall=1.1, most_rounds=1)


def test_longer_codes_get_more_tables():
    assert [neighbours.table_groups(bits, 0.9) for bits in (1, 7, 14, 17)] == [1, 2, 5, 8]


def test_archives_round_trip(spark, scratch):
    bodies = ["é" * 900, "é" * 900, "short", "short", None, "WARC/1.1\r\n\r\n" * 200]
    pages = spark.createDataFrame([(i, f"http://x/{i}", b) for i, b in enumerate(bodies)], "id long, uri string, body string")
    warc.write_warc(pages, f"{scratch}/a").write.parquet(f"{scratch}/files")
    found = warc.read_warc(spark, f"{scratch}/a", manifest=f"{scratch}/files")
    got = {r.target_uri: (r.record_type, r.refers_to, r.payload_length, r.payload) for r in found.collect()}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        same = ("revisit", "<urn:page:1>", len(data), None) if i == 0 else ("response", None, len(data), data)
        assert got[f"http://x/{i}"] == same
    digest = "sha1:" + hashlib.sha1(("é" * 900).encode()).hexdigest()
    assert {r.payload_digest for r in found.where("record_type = 'revisit'").collect()} == {digest}


def test_fingerprints_follow_likeness(docs):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprints(docs).collect()}
    same = lambda a, b: np.mean([rows[a][k : k + 4] == rows[b][k : k + 4] for k in range(0, 256, 4)])
    assert rows[0] == rows[30] == rows[31] and rows[36] == rows[37] == rows[38]
    assert same(3, 32) > 0.7 and same(1, 2) < 0.3


def test_fingerprints_tell_long_texts_apart(spark):
    """Made-up texts of 60,000 distinct words each: one, another, and the first half of each."""
    one, other = ([f"{name}{i}" for i in range(60_000)] for name in "ab")
    texts = [" ".join(w) for w in (one, other, one[:30_000] + other[:30_000], one + one[:30_000])]
    marks = [r.fingerprint for r in fingerprints.with_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    same = lambda a, b: np.mean([marks[a][k : k + 4] == marks[b][k : k + 4] for k in range(0, 256, 4)])
    assert same(0, 1) < 0.05
    assert abs(same(0, 2) - 1 / 3) < 0.2 and abs(same(0, 3) - 2 / 3) < 0.2


def test_classifiers_learn_and_bear_odd_texts(spark, docs):
    draw = random.Random(8)
    word = lambda letters: "".join(draw.choices(letters, k=5))
    rows = [(i, " ".join(word("abcd" if i % 2 else "wxyz") for _ in range(40)) + (" rotten" if i % 3 == 0 else "") + (" ###" * 9 if i % 5 == 0 else "")) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    named = df.selectExpr("*", "if(doc_id % 2 = 1, 'first', 'second') as lang")
    samples = language.language_samples(named)
    assert language.identify_languages(named, samples).where("lang <> lang_pred").count() == 0
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, samples).collect()}
    assert odd[36] == odd[37] == odd[38] == "und"
    for module, score, every in ((toxicity, toxicity.score_texts, 3), (quality, quality.score_quality, 5)):
        labels = df.selectExpr("doc_id", f"cast(doc_id % {every} = 0 as int) as label")
        model = module.train(df.where("doc_id < 400"), labels)
        held = score(df.where("doc_id >= 400"), model).collect()
        assert np.mean([(r.score >= 0.5) == (r.doc_id % every == 0) for r in held]) > 0.95
        assert all(0 <= r.score <= 1 for r in score(docs, model).collect())
    mixed = mixing.mixed_rates(named, mixing.fit(samples), {"first": 0.75, "second": 0.25}).selectExpr("sum(tokens * rate * shares['first']) / sum(tokens * rate)")
    assert abs(mixed.first()[0] - 0.75) < 0.01


def test_samples_hold_long_texts_and_each_text_once(spark):
    """Made-up texts: one language with only long texts, one with 100 copies of each of 60 texts."""
    rows = [("long word " * 3000 + str(i), "aa") for i in range(2)] + [(f"text number {i} of this language", "bb") for i in range(60)] * 100
    samples = language.language_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert samples["aa"].startswith("long word")
    assert len(set(samples["bb"].split("\n"))) == len(samples["bb"].split("\n")) == 48


def test_rare_and_absent_domains(spark):
    """Made-up texts: one domain with less than 0.01% of all tokens, and one that is asked for but has no text."""
    docs = spark.createDataFrame([("some words " * 50, "big")] * 600 + [("few words", "rare")], "text string, domain string")
    model = mixing.fit({"big": "some words", "rare": "few words"})
    mixed = mixing.mixed_rates(docs, model, {"big": 0.99, "rare": 0.01}, noted=docs["domain"])
    assert abs(mixed.selectExpr("sum(tokens * rate * shares['rare']) / sum(tokens * rate)").first()[0] - 0.01) < 1e-4
    with pytest.warns(UserWarning, match="absent"):
        mixing.mixed_rates(docs, model, {"big": 0.5, "absent": 0.5}, noted=docs["domain"])


def test_sources_reach_their_weights(spark, scratch):
    """Made-up documents: one source with most of the text, one with less than 0.01% of it, all in the same words."""
    rows = [(i, "some words " * 50, "big" if i % 3 else "small") for i in range(600)] + [(600, "few words only in here", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    weights = mixing.source_weights(docs)
    assert weights["big"] < 0.65 and weights["rare"] > 5 / 60_005
    names = list(weights)
    weight = [f"sum(tokens * rate * shares['{name}']) / sum(tokens * rate)" for name in names]
    got = mixing.document_rates(spark, scratch).selectExpr(*weight).first()
    assert all(abs(x / weights[name] - 1) < 0.01 for name, x in zip(names, got, strict=True))


def test_texts_count_for_the_sources_they_read_like(spark, scratch):
    """Made-up documents: one of source "a" is written like those of source "b"."""
    like = {"a": "green apple orchards bloom ", "b": "stormy wind hits dusk "}
    rows = [(i, like["ab"[i % 2]] * 60 + str(i), "ab"[i % 2]) for i in range(40)] + [(40, like["b"] * 60, "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    shares = {r.doc_id: r.shares for r in mixing.document_rates(spark, scratch).collect()}
    assert shares[0]["a"] > 0.9 and shares[1]["b"] > 0.9
    assert 0.4 < shares[40]["b"] <= 0.5


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert language.identify_languages(none, language.language_samples(none.selectExpr("*", "row as lang"))).count() == 0
