"""The language model and the quality counts against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from blotter.llm import perplexity

SCHEMA = "doc_id long, text string, lang string, surprise_1 string"
PROSE = "в лесу стоял старый дом и никто не знал кто жил там раньше но вечером в окнах горел свет".split()


def plain_surprise(texts: list[str], text: str, order: int, alphabet: set[str]) -> float:
    """Mean surprise of a text's characters under a modified Kneser-Ney model of ``texts``."""
    padded = ["   " + t for t in texts]
    counts = {4: Counter(t[i:i + 4] for t in padded for i in range(len(t) - 3))}
    for n in (3, 2, 1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def chance(gram: str) -> float:
        n = len(gram)
        if n == 0:
            return 1 / len(alphabet)
        times = [sum(v == k for v in counts[n].values()) or 1 for k in range(1, 5)]
        y = times[0] / (times[0] + 2 * times[1])
        cut = [0] + [min(max(k - (k + 1) * y * times[k] / times[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        after = [v for g, v in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own = counts[n][gram]
        return (own - cut[min(own, 3)] + sum(cut[min(v, 3)] for v in after) * chance(gram[1:])) / sum(after)

    whole = "   " + text
    return sum(-math.log(chance(whole[i + 4 - order:i + 4])) for i in range(len(text))) / len(text)


def test_model_equals_plain_kneser_ney_of_the_other_half(spark):
    texts = ["the cat sat on the mat", "a second text, with 2 lines\nand more", "былъ день", "the hat on the cat",
             "and then the second cat", "日本語 text 😀", "that day the mat was red", "more lines and a hat"]
    half = {t: zlib.crc32(t.encode()) % 2 for t in texts}
    assert set(half.values()) == {0, 1}
    rows = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)
    alphabet = set("".join(texts))
    for row in perplexity.document_features(rows).collect():
        text = texts[row["doc_id"]]
        others = [t for t in texts if half[t] != half[text]]
        for order in (1, 2, 4):
            expected = plain_surprise(others, text, order, alphabet)
            assert row[f"surprise_{order}"] == pytest.approx(expected, abs=0.5 / perplexity.STEPS + 1e-9)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(5)
    pieces = ["a", "bé", "c#d", "e|", "<f>", "日本", "\n", "\n", "\t", " ", " ", "g"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)
    found = perplexity.quality_report(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + n for i, w in enumerate(windows) if times[w] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(repeated),
                                   len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_gibberish_outside_latin_script_is_rejected_and_lone_languages_are_kept(spark):
    rng = random.Random(1)
    prose = [" ".join(rng.choice(PROSE) for _ in range(60)) for _ in range(120)]
    letters = sorted({c for word in PROSE for c in word})
    noise = " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(70))
    rows = [(i, t, "ru", "x") for i, t in enumerate(prose)] + [(500, noise, "ru", "x")]
    rows += [(600, "the only text that anyone ever wrote in this language of ours", "en", "x"), (601, None, None, None)]
    found = {r["doc_id"]: r for r in perplexity.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[500]["perplexity"] > 2 * max(found[i]["perplexity"] for i in range(120))
    assert not found[500]["kept"] and found[600]["kept"] and not found[601]["kept"]
    assert sum(found[i]["kept"] or found[i]["base_failed"] for i in range(120)) == 120


def test_empty_table(spark):
    assert perplexity.quality_report(spark.createDataFrame([], SCHEMA)).count() == 0
