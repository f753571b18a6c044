"""Near duplicates against a comparison of all pairs, with blocks so small that every way is taken. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from blotter.llm import near_dedup


def lowest_linked(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id that each id reaches over links of at least 80 %."""
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    lowest, before = {i: i for i in sets}, None
    while lowest != before:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = min(lowest[a], lowest[b])
    return lowest


def form_letters(families: int, copies: int) -> dict[int, str]:
    """Letters of one form: half of the words are common, so families share bands, but only members of one are alike."""
    random.seed(5)
    common = [f"form{i}" for i in range(70)]
    texts = {}
    for family in range(families):
        own = [f"family{family}x{i}" for i in range(14)]
        for _ in range(copies):
            words = common + own
            words[random.randrange(84)] = f"typo{random.random()}"
            words[random.randrange(84)] = f"typo{random.random()}"
            texts[len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 9000])
def test_links_between_components_are_all_found(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "FREQUENT", 20)
    texts = form_letters(12, 15) | {500: "", 501: None, 502: "one", 503: "ONE"}
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_dedup.near_duplicates(rows, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(sets[i]), low) for i, low in lowest_linked(sets).items()}


def test_shared_shingles_are_counted_over_several_tiles(monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 7)
    numbers = np.random.default_rng(1)
    one, other = ([np.unique(numbers.integers(0, 90, n)).astype(np.uint64) for n in sizes] for sizes in ((1, 30, 60), (5, 80)))
    assert near_dedup._shared_shingles(one, other).tolist() == [[len(np.intersect1d(a, b)) for b in other] for a in one]
    assert near_dedup._shared_shingles([np.array([1], np.uint64)], [np.array([2], np.uint64)]).tolist() == [[0]]
