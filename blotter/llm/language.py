"""Language of a document: naive Bayes over hashed character n-grams.

Tasks count the hashed 1- to 3-grams of the labelled documents per language in fixed
arrays, and Spark adds them up. The resulting matrix of log-probabilities is broadcast
(``FEATURES`` numbers per language), and whole batches are scored with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import code_points, filled, segment_sums, text_slices

FEATURES = 1 << 15
ORDERS = 3
SMOOTHING = 0.1
UNKNOWN = "und"
#: A task sends its counts on when it has met this many languages, which bounds its memory.
LANGUAGES_HELD = 64


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray  # one row per hashed n-gram, one column per language


def ngram_features(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n-gram length the hashed n-gram at every character, and the offsets of the texts."""
    gap = "\0" * (ORDERS - 1)  # keeps n-grams of neighbouring texts apart
    points, offsets = code_points([t.lower() + gap for t in texts])
    points = np.concatenate([points.astype(np.uint32), np.zeros(ORDERS, np.uint32)])
    size, grams, hashed = offsets[-1], [], np.zeros(offsets[-1], np.uint32)
    for n in range(ORDERS):
        hashed = (hashed + points[n:n + size] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        grams.append((hashed >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64))
    return grams, offsets


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of all rows of ``text`` and ``lang``; rows without a language are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            parts = [(lang, np.flatnonzero(c), c) for lang, c in held.items()]
            return pa.record_batch({
                "lang": pa.array([lang for lang, at, _ in parts for _ in range(len(at))], pa.string()),
                "feature": pa.array(np.concatenate([at for _, at, _ in parts] or [np.zeros(0, np.int64)])),
                "n": pa.array(np.concatenate([c[at] for _, at, c in parts] or [np.zeros(0, np.int64)]))})

        for part in text_slices(batches):
            langs = np.array(part.column("lang").to_pylist())
            texts = np.array(filled(part).to_pylist(), object)
            for lang in np.unique(langs).tolist():
                own = texts[langs == lang].tolist()
                counts = held.setdefault(lang, np.zeros(FEATURES + 1, np.int64))
                for gram in ngram_features(own)[0]:
                    counts[:FEATURES] += np.bincount(gram, minlength=FEATURES)
                counts[FEATURES] += len(own)  # documents, for the prior
            if len(held) > LANGUAGES_HELD:
                yield flush()
                held.clear()
        yield flush()

    rows = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(count, "lang string, feature bigint, n bigint")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    found = rows.column("lang").to_pylist()
    languages = sorted(set(found))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((FEATURES + 1, len(languages)))
    counts[rows.column("feature").to_numpy(), [place[lang] for lang in found]] = rows.column("n").to_numpy()
    smooth = counts[:FEATURES] + SMOOTHING
    documents = counts[FEATURES]
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)),
                         np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def language_scores(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Probability of each language for each text."""
    grams, offsets = ngram_features(texts)
    totals = model.prior + sum(segment_sums(model.log_probability[g], offsets) for g in grams)
    likely = np.exp(totals - totals.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and the probability ``score`` for every row of ``doc_id`` and ``text``.

    A null text, one without a letter, and any text under a model without languages give
    ``und`` with score 0. Repeated rows are predicted each for itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            texts = filled(part).to_pylist()
            known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                chances = language_scores([t for t, k in zip(texts, known) if k], model)
                names[known] = np.array(model.languages, object)[chances.argmax(axis=1)]
                scores[known] = chances.max(axis=1)
            yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(
        predict, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document; those of fold 0 of 5 are held out from the fit."""
    model = fit_language_model(docs.where(fold(5) != 0))
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
