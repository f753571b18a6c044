"""Toxicity of a document from abusive words, also misspelled ones, in their context.

The lexicon is learned: words that labelled toxic documents use far more often than
others. Groups of its terms form a trie each, and the Levenshtein automata of a group's
terms (one edit) are intersected with it into a deterministic automaton, which reads every
distinct word of a batch at once. How much a term counts, exact or misspelled, is the log-odds
that documents with it are toxic; a term inside quotation marks or next to a reporting
word counts less, since it is likelier cited than meant.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.automata import determinise, run
from blotter.llm.text import code_points, filled, split_words, text_slices

#: The fit uses at most so many labelled documents, chosen by a hash of their id.
LABELLED = 50_000
#: So many terms share an automaton.
TERMS = 300
#: A term needs this many toxic documents, and this share of its documents toxic.
TERM_DOCUMENTS = 5
TERM_SHARE = 0.6
#: Shorter terms must match exactly; one edit would turn them into other common words.
FUZZY_LENGTH = 5
SMOOTHING = 2.0
#: Share of a term's weight that remains when it is quoted within ``CONTEXT`` words.
QUOTED = 0.4
CONTEXT = 4

_QUOTES = "\"“”„«»‹›"
_REPORTING = frozenset("said says wrote writes called quoted quote allegedly dit écrit sagte schrieb dijo escribió".split())
_STRIP = "".join(map(chr, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])) + _QUOTES + "¿¡…’‘"


class TermAutomaton(NamedTuple):
    """Automaton over ``letters``; ``term[state]`` is 2 * term + misspelled at a word's end, or -1."""

    letters: np.ndarray
    table: np.ndarray
    term: np.ndarray


class Lexicon(NamedTuple):
    terms: list[str]
    automata: list[TermAutomaton]


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    base: float  # log-odds of a document without terms
    weight: np.ndarray  # by 2 * term + misspelled


def compile_lexicon(terms: list[str], together: int = TERMS) -> Lexicon:
    """The automata of all terms, ``together`` in each."""
    return Lexicon(terms, [_term_automaton(terms[n:n + together], n) for n in range(0, len(terms), together)])


def _term_automaton(terms: list[str], first: int) -> TermAutomaton:
    """Intersect the one-edit Levenshtein automata of the terms, numbered from ``first``, with their trie."""
    children: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    letters = np.array(sorted({ord(c) for t in terms for c in t}), np.int64)
    number = {int(c): i for i, c in enumerate(letters)}
    for n, term in enumerate(terms):
        node = 0
        for char in term:
            node = children[node].setdefault(number[ord(char)], len(children))
            if node == len(children):
                children.append({})
        ends[node] = n

    def skipped(states: set) -> frozenset:
        """With the states reached by leaving out a letter of the term; an exact state covers its misspelled twin."""
        states |= {(child, 1) for node, edits in states if not edits for child in children[node].values()}
        return frozenset(s for s in states if not s[1] or (s[0], 0) not in states)

    def step(states: frozenset, symbol: int) -> frozenset:
        after = set()
        for node, edits in states:
            if symbol in children[node]:
                after.add((children[node][symbol], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in children[node].values())
        return skipped(after)

    def output(states: frozenset) -> int:
        found = [(edits, ends[node]) for node, edits in states
                 if node in ends and (not edits or len(terms[ends[node]]) >= FUZZY_LENGTH)]
        return 2 * (first + min(found)[1]) + min(found)[0] if found else -1

    table, out = determinise(skipped({(0, 0)}), step, len(letters) + 1, output)
    return TermAutomaton(letters, table, np.array(out))


def match_words(words: list[str], lexicon: Lexicon) -> np.ndarray:
    """Per word 2 * term + misspelled, or -1 for no term; signs around a word are ignored.

    An exact term goes before a misspelled one, and then an earlier term before a later one.
    """
    best = np.full(len(words), -1)
    if not words:
        return best
    points, offsets = code_points([w.strip(_STRIP).lower() for w in words])
    for letters, table, term in lexicon.automata:
        place = np.minimum(np.searchsorted(letters, points), len(letters) - 1)
        symbols = np.where(letters[place] == points, place, len(letters)).astype(np.int32)
        match = term[run(table, symbols, offsets[:-1], offsets[1:])]
        best = np.where((match >= 0) & ((best < 0) | (match % 2 < best % 2)), match, best)
    return best


def _labelled_words(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list]:
    """Per word the number of labelled and of toxic documents with it, and the totals."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes, distinct, offsets = split_words(filled(part))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False) > 0
            names = pa.array([w.strip(_STRIP).lower() for w in [*distinct, ""]]).dictionary_encode()
            word = names.indices.to_numpy().astype(np.int64)
            text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            pairs = np.unique(np.concatenate([text * len(names) + word[codes],  # the empty word stands for all texts
                                              np.arange(part.num_rows) * len(names) + word[-1]]))
            n = np.bincount(pairs % len(names), minlength=len(names.dictionary))
            bad = np.bincount(pairs % len(names), toxic[pairs // len(names)], len(names.dictionary))
            yield pa.record_batch({"word": names.dictionary, "n": pa.array(n), "toxic": pa.array(bad.astype(np.int64))})

    words = (texts.mapInArrow(count, "word string, n bigint, toxic bigint")
             .groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")))
    return words


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the lexicon and its weights from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``LABELLED`` labels are used; null labels are left out, and an id labelled
    twice is toxic if one label says so. Without labels no term is learned, and every
    document gets the same low score.
    """
    words = _labelled_words(docs, labels).persist()
    total = words.where("word = ''").agg(F.sum("n"), F.sum("toxic")).first()
    found = (words.where((F.col("word") != "") & (F.col("toxic") >= TERM_DOCUMENTS) & (F.col("toxic") >= TERM_SHARE * F.col("n")))
             .orderBy(F.desc("toxic"), "word").select("word").toArrow().column(0).to_pylist())
    lexicon = compile_lexicon(found)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            term = match_words(part.column("word").to_pylist(), lexicon)
            yield pa.record_batch([pa.array(term), part.column("n"), part.column("toxic")], ["term", "n", "toxic"])

    use = (words.mapInArrow(matched, "term bigint, n bigint, toxic bigint").where("term >= 0")
           .groupBy("term").agg(F.sum("n"), F.sum("toxic")).collect())
    words.unpersist()
    documents, toxic = total[0] or 0, total[1] or 0
    share = (toxic + 0.5) / (documents + 1)
    weight = np.zeros(2 * len(found))
    for term, n, bad in use:
        chance = (bad + SMOOTHING * share) / (n + SMOOTHING)
        weight[term] = max(0.0, np.log(chance / (1 - chance)) - np.log(share / (1 - share)))
    weight[weight < 1] = 0  # hardly likelier than in any document
    return ToxicityModel(lexicon, float(np.log(share / (1 - share))) - 1, weight)


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Score of each text; every term counts once, where its context speaks most for abuse."""
    codes, distinct, offsets = split_words(texts)
    match = match_words(distinct, model.lexicon)
    counts = np.append(np.where(match >= 0, np.append(model.weight, 0)[match], 0), 0)
    hits = np.flatnonzero(counts[codes] > 0)
    evidence = np.zeros(len(texts))
    if len(hits):
        cites = np.array([w.strip(_STRIP).lower() in _REPORTING for w in distinct], bool)
        opens = np.array([any(q in w for q in _QUOTES) for w in distinct], bool)
        text = np.searchsorted(offsets, hits, side="right") - 1
        first, last = np.maximum(hits - CONTEXT, offsets[text]), np.minimum(hits + CONTEXT + 1, offsets[text + 1])
        reported = np.concatenate([[0], np.cumsum(cites[codes])])
        marks = np.concatenate([[0], np.cumsum(opens[codes])])
        quoted = (marks[hits + 1] > marks[first]) & (marks[last] > marks[hits])
        quoted |= reported[last] > reported[first]
        value = counts[codes[hits]] * np.where(quoted, QUOTED, 1)
        key = text * len(model.weight) + match[codes[hits]]
        order = np.lexsort((-value, key))
        best = order[np.insert(key[order][1:] != key[order][:-1], 0, True)]
        evidence = np.bincount(text[best], value[best], len(texts))
    return 1 / (1 + np.exp(-(model.base + evidence)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """The documents with a column ``name`` from 0 to 1; all rows stay, and null texts count as empty.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.append_column(name, pa.array(toxicity_scores(filled(part), shared.value)))

    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score is below ``threshold``, after a fit on ``labels``; columns stay as they are."""
    name = "toxicity"
    while name in map(str.lower, docs.columns):
        name += "_score"
    return score_toxicity(docs, fit_toxicity(docs, labels), name).where(F.col(name) < threshold).drop(name)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict for every document; a quarter of the labels, by checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
