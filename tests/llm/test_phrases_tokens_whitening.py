"""Collocations, token ids and whitened vectors against plain versions, over small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ringload.llm.bpe import Tokens, decode_tokens, encode_texts
from ringload.llm.packing import pack
from ringload.llm.phrases import collocations, frequent_phrases
from ringload.llm.whitening import whiten

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = "doc_id long, text string, lang string, count string, phrase string"  # two extra columns with names used inside


def prose(seed=5):
    """Random words with odd separators; nulls, empty and long texts, repeated rows and a repeated id."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdEé", k=draw.randint(1, 3))) for _ in range(25)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n", " ? "]) for _ in range(n))
    rows = [(i, text(draw.randint(0, 120)), draw.choice(["en", "de", None])) for i in range(40)]
    rows += [(90, text(4000), "en"), (91, None, "en"), (92, "", "en"), (93, " .\t", "xx"), (94, "alone", "yy"), (0, text(50), "en"), rows[3], rows[3]]
    return [(*row, "a", "b") for row in rows]


def plain_collocations(rows, least, top, share=50):
    found, total = defaultdict(Counter), Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words, lang = re.findall(r"[^\x20\x09]+", piece), lang or "und"
            total[lang] += len(words)
            for n in (1, 2, 3):
                found[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations(spark, bits):
    """With 9 bits nearly all phrases share their fingerprint with others and are told apart by their text."""
    rows = prose()
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    got = collocations(frequent_phrases(docs, least=4, fingerprint_bits=bits), per_language=60)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 60)


def test_collocations_of_an_empty_table(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], TEXTS))).count() == 0


def odd_texts():
    draw = random.Random(8)
    letters = "aabcdehilnorstt  \n\t'.,!19éßü中😀 　"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 80))) for _ in range(600)]
    marks = [" the", "<|endoftext|>", " <|endoftext|>", "  ", " ", "<|endof"]
    texts += ["".join(draw.choices(marks, k=draw.randint(1, 9))) for _ in range(200)]
    return [*texts, None, "", " ", "a" * 5000, "ab" * 700, " the" * 3000, "x" * 63, "x" * 65]


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library, texts = Tokenizer.from_file(TOKENIZER), odd_texts()
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = decode_tokens(encode_texts(docs, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False) == (texts[row.doc_id] or "")
    assert decode_tokens(encode_texts(docs.limit(0), TOKENIZER), TOKENIZER).count() == 0


def test_broken_token_sequences_decode():
    """Parts of a character become replacement characters, as in the tokenizer library."""
    from tokenizers import Tokenizer

    tokens, library = Tokens(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    ids, _ = tokens.encode(pa.array(["😀ꙮ"]))
    for cut in range(1, len(ids)):
        assert tokens.decode(ids[:cut], np.array([0, cut])).to_pylist() == [library.decode(ids[:cut].tolist(), skip_special_tokens=False)]


def test_packing_many_empty_documents(spark):
    docs = spark.range(100_000).selectExpr("id doc_id", "if(id % 7 = 0, repeat('word ', int(id % 900)), '') text")
    rows = pack(docs, TOKENIZER).toPandas()
    ends = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id").agg(size=("length", "sum"), last=("offset", "max"))
    assert rows.doc_id.nunique() == 100_000 and ends["size"].max() <= 1024
    assert rows["length"].sum() <= 1024 * len(ends) < rows["length"].sum() + 1024 * 0.02 * len(ends) + 1024


def test_whitening(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(0.1, 2, 12)).tolist()
    vectors += [vectors[0], vectors[0], vectors[1][:7], [], [1e30] + [0.0] * 11]
    bad = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vectors + bad)], "vec_id long, embedding array<double>, whitened double")
    rows = whiten(table.where("vec_id <> 404").repartition(3), 5).toPandas()
    x = np.array([np.floor(64 * np.r_[v, np.zeros(12 - len(v))]) for v in vectors[:-1]], np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, found = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ found[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert got.shape == (n, 5) and set(rows.n) == {n}
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-9 and rows.identity_error.max() < 1e-9
    assert rows.groupby("vec_id").deviation.first().astype(int).tolist() == ((n * x - total) ** 2).sum(1).tolist()
    assert np.allclose(rows.groupby("component").explained.first(), values[:-6:-1] / values.sum())
    # One entry far out still gives a result, and exact sums of squares beyond 64 bits.
    far = whiten(table, 2).toPandas()
    assert set(far.n) == {n + 1} and far.identity_error.max() < 1e-4 and far.deviation.max() > 2**64


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(3)], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
