"""Operators for training data against plain Python on random texts; all texts and credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from blotter.llm import exact_dedup, perplexity, perspectives, secrets

WORD = r"[^\x20\x09-\x0D]+"


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_groups_of_equal_texts_by_broadcast_and_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT", 2)  # so most groups take the ordinary shuffle
    draw = random.Random(3)
    texts = [draw.choice(["a{}b", "a{}b", "x{}%d" % draw.randrange(60), "{}"]).format(draw.choice([" ", "  ", "\t\n", " \r"])) for _ in range(400)]
    texts += [None, "", " ", "a b"]
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    first, size = {t: plain.index(t) for t in plain}, Counter(plain)
    docs = table(spark, texts)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_dedup.duplicate_groups(docs).collect()}
    assert got == {i: (first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)}
    assert {r["doc_id"] for r in exact_dedup.drop_duplicates(docs).collect()} == set(first.values())


def test_common_secrets_in_random_texts(spark):
    draw = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey", "secret", "passwd", "=", ":", " = ", '"', "'", " ", "\n", ",", "é", "AKIA", "ABCDEFGH1234",
             "abcdef01" * 4, "0123456789abcdef", "hunter2", "x", "/+", "-", "."]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(1500)] + [None]
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    want = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), n, kind, m.end()) for n, (kind, rule, holds) in enumerate(rules) for m in re.finditer(rule, text or "") if holds(m)]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        count = Counter(kind for _, _, kind, _ in spans)
        want[i] = (count["assign"], count["access"], count["hex"], hashlib.sha256(base.encode()).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:5] for r in secrets.secret_report(table(spark, texts)).collect()}
    assert got == want and sum(w[0] for w in want.values()) > 100


def test_counts_of_words_and_repeats(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "b", "c#", " ", "  ", "\n", "\r\n", "é|", " "], k=draw.randrange(120))) for _ in range(300)] + [None]
    want = {}
    for i, text in enumerate(texts):
        words, repeated, seen, lines = re.findall(WORD, text or ""), set(), set(), 0
        windows = Counter(tuple(words[n:n + 5]) for n in range(len(words) - 4))
        for n in range(len(words) - 4):
            if windows[tuple(words[n:n + 5])] > 1:
                repeated |= set(range(n, n + 5))
        for line in (text or "").split("\n"):
            lines += line in seen and bool(re.search(WORD, line))
            seen.add(line)
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated), failed)
    rows = perplexity.quality_report(table(spark, texts).selectExpr("*", "string(null) AS lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == want
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_perspectives_with_repeated_turns_and_without_conversation(spark):
    draw, schema = random.Random(6), "conv_id long, turn long, role string, text string"
    turns = [(draw.choice([None, 1, 2]), draw.randrange(4), draw.choice(["system", "ann", "bob", None]), draw.choice(["hi", "", None])) for _ in range(60)]
    want = Counter()
    for conversation in (None, 1, 2):
        own = [t for t in turns if t[0] == conversation]
        for speaker in {t[2] for t in own} - {None, "system"}:
            for _, turn, role, text in own:
                header = "assistant" if role == speaker else "system" if role == "system" else f"user name={role or 'unknown'}"
                want[conversation, speaker, turn, f"<|{header}|>\n", text or "", "<|end|>\n", role == speaker] += 1
    assert Counter(map(tuple, perspectives.rotate_perspectives(spark.createDataFrame(turns, schema)).collect())) == want
    assert perspectives.rotate_perspectives(spark.createDataFrame([], schema)).count() == 0
