"""Odd texts and columns: unbroken text, number signs, columns of the caller. Texts and the credential are made up."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from blotter.llm import automata, language, secrets, toxicity


def test_long_pieces_end_in_the_same_state(monkeypatch):
    """Chunks of three symbols against one symbol after the other."""
    monkeypatch.setattr(automata, "CHUNK", 3)
    random = np.random.default_rng(2)
    for _ in range(200):
        table = random.integers(0, 6, (6, 3)).astype(np.int32)
        symbols = random.integers(0, 3, 60).astype(np.int32)
        starts = np.sort(random.integers(0, 60, 8))
        ends = starts + random.integers(0, 61 - starts)
        for sticky in (None, 4):
            want = []
            for start, end in zip(starts, ends):
                state = 0
                for symbol in symbols[start:end]:
                    state = state if sticky is not None and state >= sticky else table[state, symbol]
                want.append(state)
            assert automata.run(table, symbols, starts, ends, sticky).tolist() == want


def test_unbroken_text_is_scanned_fast():
    text = "x1_" * 350_000 + "AKIA" + "B" * 16 + "z" * 1000
    scanner, start = secrets.compile_rules(), time.time()
    found = secrets.spans_of(pa.array([text]), scanner)
    assert [(s, e) for s, _, e in found[0]] == [(1_050_000, 1_050_020)]
    assert time.time() - start < 3


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "½ ² 7", "en"), (3, None, "en")], "doc_id bigint, text string, lang string")
    found = language.predict_language(docs, language.fit_language_model(docs)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "en", 2: "und", 3: "und"}


def test_a_column_of_the_caller_survives_the_toxicity_stage(spark):
    docs = spark.createDataFrame([(i, f"word{i}", "mine") for i in range(5)], "doc_id bigint, text string, toxicity string")
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int")
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns and {r["toxicity"] for r in left.collect()} == {"mine"}
