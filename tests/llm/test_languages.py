"""Languages in many scripts, and phrase counts against a plain longest-match parser; texts are made up."""

import random

import pyarrow as pa

from ringload.llm.language import folded, identify_languages, language_samples, phrases

SCRIPTS = [0x61, 0x3B1, 0x430, 0x561, 0x5D0, 0x627, 0x905, 0xE01, 0x10D0, 0x4E00]


def made_up_languages(draw, each=3):
    """Three languages of own words in each of ten scripts."""
    return {
        f"{script:x}-{i}": ["".join(chr(script + draw.randrange(25)) for _ in range(draw.randint(2, 7))) for _ in range(150)]
        for script in SCRIPTS for i in range(each)
    }


def test_many_scripts(spark):
    draw = random.Random(11)
    words = made_up_languages(draw)
    text = lambda lang, n: " ".join(draw.choices(words[lang], k=n))
    rows = [(text(lang, 60), lang) for lang in words for _ in range(8)] + [("ǝʇɐl", "short only"), ("ǝʇɐl ɹǝʌǝ", "short only")]
    samples = language_samples(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(text(lang, 25), lang) for lang in words for _ in range(4)] + [("ǝʇɐl", "short only")]
    found = identify_languages(spark.createDataFrame(asked, "text string, lang string"), samples).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.99 * len(found)
    assert all(r.lang == r.lang_pred for r in found if r.lang == "short only")


def test_phrases_equal_a_plain_parser():
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdéж中", k=draw.randint(1, 4)))
    samples = tuple(" ".join(word() for _ in range(n)) for n in (5, 80, 300))
    texts = ["", "a", "zzz", "éé é", *(" ".join(word() for _ in range(draw.randint(1, 40))) for _ in range(40))]
    counts, sizes = phrases(pa.array(texts), samples)
    for text, row, size in zip(texts, counts, sizes, strict=True):
        own = folded(pa.array([text]))[0].tobytes()
        assert size == len(own)
        for sample, count in zip(samples, row, strict=True):
            known, needed = folded(pa.array([sample]))[0].tobytes(), 0
            for block in (own[i : i + 256] for i in range(0, len(own), 256)):
                match, needed = b"", needed + 1
                for at in range(len(block)):
                    byte = block[at : at + 1]
                    if match + byte in known:
                        match += byte
                    else:
                        # The match ends; the byte begins another, unless the sample lacks it.
                        match, needed = byte if byte in known else b"", needed + 1
            assert count == needed
