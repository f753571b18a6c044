"""Quality rules and a language model's verdict on each document.

The model is an interpolated, modified Kneser-Ney model over windows of up to four
characters, counted by Spark over all texts. It grows with the corpus, so it stays a
table: each slice of documents asks for the n-grams it holds, once each, and gets that
part of the model as a sorted array of keys with their surprise.

Texts are dealt into two halves, and each half is judged by the model of the other, so
that no text (nor an exact copy of it) vouches for itself. A document is rejected when its
perplexity at any order lies far outside what is usual for texts of its language and
length, on either side: noise lies above, boilerplate and endless repetition below. The
short orders notice unusual characters, the long ones unusual spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.text import (SLICE_BYTES, code_points, filled, segment_sums, split_words, text_bytes,
                              text_slices)
from blotter.sources.sinks import fresh_path, write_table

ORDER = 4
#: Bits of a character in an n-gram's key: its code point, of which higher ones share keys.
BITS = 16
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: How many interquartile ranges outside the quartiles a document may lie.
REACH = 5
#: Room beyond that, in nats a character, and more of it where a band rests on few documents.
ROOM, FEW = 0.02, 1.0
#: Tasks over which the documents of one language and length are dealt.
SALTS = 32

SURPRISES = [f"surprise_{order}" for order in range(1, ORDER + 1)]
#: Steps a nat in which surprises are sent to the slices, 16 bits each.
STEPS = 500


def ngram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Key of the n-gram that ends at every character, and the offsets of the texts."""
    points, offsets = code_points([" " * (ORDER - 1) + t for t in texts])
    low = points.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    key = np.zeros(max(len(low) - ORDER + 1, 0), np.uint64)
    for n in range(ORDER):
        key = key << np.uint64(BITS) | low[n:n + len(key)]
    crossing = np.zeros(len(key) + ORDER, bool)
    for n in range(1, ORDER):
        crossing[offsets[1:] - n] = True  # n-grams that reach into the next text
    return key[~crossing[:len(key)]].view(np.int64), offsets - (ORDER - 1) * np.arange(len(offsets))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each n-gram of all texts occurs in either ``half``; 0 where only the other one has it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, offsets = ngram_keys(filled(part).to_pylist())
            halves = np.repeat(part.column("half").to_numpy(), np.diff(offsets))
            for half in (0, 1):
                grams, times = np.unique(keys[halves == half], return_counts=True)
                yield pa.record_batch({"gram": pa.array(grams), "n0": pa.array(times * (1 - half)), "n1": pa.array(times * half)})

    counted = docs.select("half", "text").mapInArrow(count, "gram bigint, n0 bigint, n1 bigint")
    both = counted.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    return both.select("gram", F.posexplode(F.array("n0", "n1")).alias("half", "n"))


def _discounts(level: DataFrame) -> Column:
    """What is taken off a row's count ``n``, by how many n-grams of its half occur once to four times."""
    met = level.where(F.col("n").between(1, 4)).groupBy("half", "n").count().collect()
    times = {(r["half"], r["n"]): r["count"] for r in met}
    table = []
    for half in (0, 1):
        t = [times.get((half, n), 1) for n in range(1, 5)]
        y = t[0] / (t[0] + 2 * t[1])
        cuts = [min(max(n - (n + 1) * y * t[n] / t[n - 1], 0.1), n - 0.1) for n in (1, 2, 3)]
        table.append(F.array(*map(F.lit, [0.0, *cuts])))
    return F.array(*table)[F.col("half")][F.least("n", F.lit(3)).cast("int")]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The model of n-gram counts: per half and n-gram the surprise of its last character at every order.

    Surprise is -log of the probability after the characters before it. Each order falls back
    on the next shorter one, which counts the different characters before an n-gram. Windows
    hold the n-grams with one beginning, at most one per character of the alphabet.
    """
    spark = counts.sparkSession
    levels = [write_table(counts, fresh_path(spark, "ngrams"))]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")
        fewer = levels[-1].groupBy("half", shorter).agg(F.sum((F.col("n") > 0).cast("long")).alias("n"))
        levels.append(write_table(fewer, fresh_path(spark, "ngrams")))
    model = None
    for order, level in enumerate(reversed(levels), 1):
        beginning = Window.partitionBy("half", F.shiftrightunsigned("gram", BITS))
        rows = level.withColumn("taken", _discounts(level)).withColumns({
            "total": F.sum("n").over(beginning), "left": F.sum("taken").over(beginning)})
        if model is None:
            lower = 1 / F.count("*").over(beginning)
        else:
            rows = rows.withColumn("ending", F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1))
            rows = rows.join(model.withColumnRenamed("gram", "ending"), ["half", "ending"])
            lower = F.exp(-F.col(SURPRISES[order - 2]))
        chance = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("left") * lower)
                        / F.greatest("total", F.lit(1))).otherwise(lower)
        model = rows.select("half", "gram", *SURPRISES[:order - 1], (-F.log(chance)).alias(SURPRISES[order - 1]))
    return model


def _repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the words that lie in a window of ``WINDOW`` words found twice or more in it."""
    windows = len(codes) - WINDOW + 1
    if windows < 2:
        return np.zeros(len(offsets) - 1, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashed = text[:windows].astype(np.uint64)
    for n in range(WINDOW):
        hashed = (hashed + mixed[n:n + windows]) * np.uint64(0xBF58476D1CE4E5B9)
        hashed ^= hashed >> np.uint64(31)
    inside = np.flatnonzero(text[:windows] == text[WINDOW - 1:])
    order = inside[np.argsort(hashed[inside])]
    same = hashed[order][1:] == hashed[order][:-1]
    found = order[np.append(same, False) | np.insert(same, 0, False)]
    marks = np.zeros(len(codes) + 1, np.int64)
    marks[found] += 1
    marks[found + WINDOW] -= 1
    return segment_sums((np.cumsum(marks[:-1]) > 0).astype(np.int64), offsets)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text its lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    worded = np.array([bool(line.encode().split()) for line in lines.dictionary.to_pylist()], bool)
    codes = lines.indices.to_numpy().astype(np.int64)
    real = worded[codes]
    distinct = np.unique(text[real] * len(worded) + codes[real]) // max(len(worded), 1)
    return np.bincount(text[real], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _byte_counts(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return segment_sums(wanted[data].view(np.int8), offsets)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with each text as zstd bytes, a third smaller in a shuffle than Spark makes them."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for part in text_slices(batches):
        texts = pa.array([squeeze(t) for t in part.column("text").cast(pa.binary()).to_pylist()], pa.binary())
        yield part.set_column(part.schema.get_field_index("text"), "text", texts)


def _texts(rows: pa.Table) -> pa.Array:
    restore = zstandard.ZstdDecompressor().decompress
    return pa.array([restore(t) for t in rows.column("text").to_pylist()], pa.binary()).cast(pa.string())


def _features(texts: pa.Array, grams: np.ndarray, surprises: list[np.ndarray]) -> dict[str, pa.Array]:
    """Counts for the quality rules and mean surprise per text, given the sorted n-grams of all texts."""
    byte = np.arange(256)
    in_word = ~np.isin(byte, list(b" \t\n\v\f\r")) & ((byte & 0xC0) != 0x80)
    data, offsets = text_bytes(texts)
    codes, _, words = split_words(texts)
    keys, ends = ngram_keys(texts.to_pylist())
    place = np.searchsorted(grams, keys)
    length = np.diff(ends)
    counts = {"n_words": np.diff(words), "word_chars": _byte_counts(data, offsets, in_word),
              "n_symbols": _byte_counts(data, offsets, np.isin(byte, list(SYMBOLS))),
              "n_dup_lines": _repeated_lines(texts), "n_repeat_words": _repeated_words(codes, words), "n_chars": length}
    means = {name: segment_sums(values[place], ends) / np.maximum(length, 1) for name, values in zip(SURPRISES, surprises)}
    return {name: pa.array(values) for name, values in (counts | means).items()}


def document_features(docs: DataFrame) -> DataFrame:
    """Counts for the quality rules, and the mean surprise of a character at every order, per row.

    Texts are brought together in slices of about ``SLICE_BYTES``, a longer text in one of its own size.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"),
                         F.pmod(F.crc32(text), F.lit(2)).cast("int").alias("half"))
    model = kneser_ney(count_ngrams(narrow))
    slices = (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // SLICE_BYTES + 1
    dealt = narrow.withColumn("slice", 2 * F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)) + F.col("half"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    dealt = dealt.mapInArrow(_compressed, f"doc_id {id_type}, lang string, text binary, half int, slice bigint")

    def distinct(rows: pa.Table) -> pa.Table:
        grams = np.unique(ngram_keys(_texts(rows).to_pylist())[0])
        first = rows.slice(0, 1)
        return pa.table({name: pa.array(np.full(len(grams), first.column(name)[0].as_py()), kind)
                         for name, kind in (("slice", pa.int64()), ("half", pa.int32()))} | {"gram": pa.array(grams)})

    def features(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("gram")
        packed = known.column("surprises").to_numpy().view(np.uint64)
        parts = [(packed >> np.uint64(16 * n) & np.uint64(0xFFFF)) / STEPS for n in range(ORDER)]
        found = _features(_texts(rows), known.column("gram").to_numpy(), parts)
        return pa.table({"doc_id": rows.column("doc_id"), "lang": rows.column("lang")} | found)

    asked = dealt.groupBy("slice").applyInArrow(distinct, "slice bigint, half int, gram bigint")
    steps = [F.least(F.round(F.col(name) * STEPS), F.lit(0xFFFF)).cast("long") for name in SURPRISES]
    packed = reduce(Column.bitwiseOR, [F.shiftleft(value, 16 * n) for n, value in enumerate(steps)])
    other = model.select((1 - F.col("half")).alias("half"), "gram", packed.alias("surprises"))
    answers = asked.join(other, ["half", "gram"]).select("slice", "gram", "surprises")
    return dealt.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        features, f"doc_id {id_type}, lang string, n_words bigint, "
        "word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_chars bigint, "
        + ", ".join(f"{name} double" for name in SURPRISES))


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's rule counts, perplexity and whether it is kept.

    The simple rules reject texts of under 10 words, and those with over a fifth of their
    words in repeated windows; so null, empty and blank texts are rejected. The others are
    kept if their perplexity at every order is within the band of their ``lang`` and length
    (by powers of two), where a null language has its own bands. The only document of its
    language and length is kept. Every row is judged for itself, also a repeated one; an
    empty table gives an empty report, and further columns are not read.
    """
    rows = write_table(document_features(docs), fresh_path(docs.sparkSession, "text_features"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "lang": F.coalesce("lang", F.lit("")),
                             "size": F.floor(F.log2(F.col("n_chars") + 1))})
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 10000).alias(f"{name}_band") for name in SURPRISES]
    bands = rows.where(~F.col("base_failed")).groupBy("lang", "size").agg(F.count("*").alias("documents"), *quartiles)
    bands = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    usual = F.lit(True)
    for name in SURPRISES:
        low, high = F.col(f"{name}_band")[0], F.col(f"{name}_band")[1]
        reach = REACH * (high - low) + ROOM + FEW / F.col("documents")
        usual &= F.col(name).between(low - reach, high + reach)
    salted = rows.withColumn("salt", F.pmod(F.hash("doc_id", SURPRISES[-1]), F.lit(SALTS)))
    return salted.join(bands, ["lang", "size", "salt"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
        F.exp(SURPRISES[-1]).alias("perplexity"))
