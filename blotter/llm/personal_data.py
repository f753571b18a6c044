"""Personal data in texts: labelers vote on candidate spans, and a classifier learns from the weighed votes.

Four kinds are exact patterns and always reported: e-mail and IP addresses, card numbers and
international phone numbers. Others (names, street addresses, national phone numbers, account
and social security numbers, disguised e-mail addresses) are found by loose patterns first.
Labelers then vote for or against each candidate, or abstain: by its form or checksum, by lists
of known words, by the words before and after it, and by its surroundings.

Nobody labels data for this. How far each labeler can be trusted is estimated from how they
agree, by expectation-maximisation over the candidates of all texts, and the resulting chances
train a logistic classifier that also sees features on which no labeler votes. A candidate is
described by few small numbers, so all texts come down to a bounded table of counted patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.text import filled, text_slices
from blotter.sources.sinks import fresh_path, write_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "name", "address", "national_phone", "account", "social_security", "hidden_email")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
#: Characters before and after a candidate that context labelers read.
REACH = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_LOOSE = {
    "hidden_email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[\w-]{1,63}(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[\w-]{1,63}){1,4}"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    "social_security": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "national_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){1,4}(?![\w.-])"),
    "address": re.compile(rf"(?<!\w)(?:[0-9]{{1,5}}\x20(?:{_WORD}\x20){{1,3}}(?:Street|Road|Avenue|Lane|Drive|Boulevard)"
                          rf"|[0-9]{{1,5}},?\x20(?:rue|avenue|boulevard)\x20(?:d[eu]s?\x20(?:la\x20)?)?{_WORD}"
                          rf"|(?:Calle|Avenida|Plaza)\x20(?:de\x20(?:la\x20)?)?{_WORD},?\x20[0-9]{{1,5}}"
                          r"|[A-ZÄÖÜ][a-zäöüß]{1,40}(?:straße|strasse|weg|platz|gasse)\x20[0-9]{1,5})(?!\w)"),
    "name": re.compile(rf"(?<!\w){_WORD}(?:\x20{_WORD}){{1,2}}(?!\w)"),
}

#: Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset("""
Alexander Alice Ana Andreas Anna Anne Anthony Antonio Barbara Carlos Carmen Catherine Charles Christian Christine
Claire Claudia Daniel David Elena Elizabeth Emily Emma Eva Fernando Francisco Frank George Hans Heinrich Helen Henri
Isabel Jack James Jan Javier Jean Jennifer Jessica Johannes John Jorge Jose Joseph Juan Julia Karl Katharina Klaus Laura
Linda Louis Lucas Lucia Luis Manuel Maria Marie Mark Markus Martin Mary Matthew Michael Michel Miguel Monika Nicolas
Olivia Oliver Pablo Patricia Paul Pedro Peter Philippe Pierre Rafael Richard Robert Sabine Sarah Sofia Sophie Stefan
Stephen Susan Thomas Ursula Walter William Wolfgang
""".split())
#: Capitalised words that start sentences or name dates, companies and documents, not people.
NOT_NAMES = frozenset("""
The This That These And But For From With Der Die Das Ein Eine Und Les Des Une Dans Pour Los Las Del Una Para
Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April June July August September
October November December License Public General University Company Street New North South East West United
""".split())
#: Words that announce a kind of personal data.
CUES = {
    "email": "mail contact kontakt correo courriel", "hidden_email": "mail contact kontakt correo courriel",
    "ip": "ip address host login server adresse", "card": "card visa mastercard carte karte tarjeta credit",
    "phone": "phone tel call fax mobile telefon teléfono appel", "national_phone": "phone tel call fax mobile telefon teléfono appel",
    "name": "mr mrs ms dr prof herr frau señor señora monsieur madame name signed regards contact",
    "address": "address lives live adresse dirección wohnt home visit",
    "account": "iban account konto compte cuenta", "social_security": "ssn social security",
}
#: Words that announce a number or word of another kind.
CONTRARY = frozenset("version isbn issn invoice order page section chapter build figure table copyright license".split())
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_TOKENS = re.compile(r"[^\W\d_]+")

#: Labelers: form, word lists, words before, words after, surroundings. Votes are 0 (no), 1 (abstains), 2 (yes).
LABELERS = 5
FEATURES = 4
#: Share of true candidates of a kind before any vote.
USUAL_SHARE = 0.3


def luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The exact kinds as (start, kind number, end): leftmost matches first, without overlap within a kind."""
    found, after = [], 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        after = max(after, text.rfind("@", after, at) + 1)  # so that no stretch is read twice
        start = after + len(text[after:at].rstrip(LOCAL_PART))
        if start < at:
            found.append((start, 0, match.end()))
            after = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() < 38 and 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def loose_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates of the other kinds that overlap neither ``taken`` nor each other; earlier patterns come first."""
    found = []
    for kind, pattern in _LOOSE.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    if not found:
        return found
    order, free, last = {KINDS.index(k): i for i, k in enumerate(_LOOSE)}, [], None
    for start, kind, end in sorted([*((s, -1, e) for s, _, e in taken), *found], key=lambda s: (s[0], order.get(s[1], -1))):
        if last and start < last[2]:
            if kind >= 0:
                continue
            if free and free[-1] == last:
                free.pop()  # an exact kind begins inside the candidate
        if kind >= 0:
            free.append((start, kind, end))
        last = (start, kind, max(end, last[2]) if last and kind < 0 else end)
    return free


def _form(kind: str, span: str) -> int:
    """Votes on the span itself: checksums, ranges and shapes."""
    digits = _digits(span)
    if kind == "account":
        moved = span.replace(" ", "")
        moved = moved[4:] + moved[:4]
        return 2 if int("".join(str(int(c, 36)) for c in moved)) % 97 == 1 else 0
    if kind == "social_security":
        return 2 if digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" else 0
    if kind == "national_phone":
        date = re.fullmatch(r"(?:(?:19|20)\d\d[-./]\d\d[-./]\d\d|\d\d[-./]\d\d[-./](?:19|20)\d\d)", span)
        return 0 if date or not 7 <= len(digits) <= 12 else 2 if span[0] in "(0" else 1
    if kind == "name":
        words = span.split()
        return 0 if len(set(words)) < len(words) else 1
    if kind == "ip":
        return 0 if span.startswith(("0.", "127.")) else 2
    if kind == "card":
        return 2 if span[0] in "23456" else 1
    return 2


def _listed(kind: str, span: str) -> int:
    """Votes by lists of known words."""
    if kind != "name":
        return 1
    words = span.split()
    return 0 if NOT_NAMES.intersection(words) else 2 if words[0] in GIVEN_NAMES else 1


def describe(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes and the classifier's further features as one small number."""
    name, span = KINDS[kind], text[start:end]
    before = [w.lower() for w in _TOKENS.findall(text[max(0, start - REACH):start])][-4:]
    after = [w.lower() for w in _TOKENS.findall(text[end:end + REACH])][:3]
    near, cues = text[max(0, start - 1):start] + text[end:end + 1], _CUE_WORDS[name]
    votes = (
        _form(name, span), _listed(name, span),
        2 if cues.intersection(before) else 0 if CONTRARY.intersection(before) else 1,
        2 if cues.intersection(after) else 0 if CONTRARY.intersection(after) else 1,
        0 if any(c in "|={}[]<>/\\_#$%&*" for c in near) else 2 if near[:1] in (":", "(") else 1)
    features = (start == 0 or text[start - 1] == "\n", text[max(0, start - 2):start - 1] in (".", "!", "?") and start > 1,
                end - start > 16, text[end:end + 1] in (",", ".", ";", ")", "\n"))
    code = kind
    for vote in votes:
        code = code * 3 + vote
    for feature in features:
        code = code * 2 + feature
    return code


def decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes (a column per labeler) and features of the numbers that ``describe`` gives."""
    features = (codes[:, None] >> np.arange(FEATURES)[::-1]) & 1
    votes = (codes >> FEATURES)[:, None] // 3 ** np.arange(LABELERS)[::-1]
    return votes[:, 0] // 3, votes % 3, features


def weigh_votes(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each pattern is personal data, by expectation-maximisation over the labelers' votes.

    Each labeler is right in a share of its votes, and each kind has a share of true candidates;
    both are estimated from all patterns. Labelers are taken to be right more often than wrong,
    which keeps the two classes from changing places. Who abstains says nothing.
    """
    side = votes.astype(int) - 1  # -1 against, 0 abstains, 1 for
    right = np.full(votes.shape[1], 0.8)
    share = np.full(len(KINDS), USUAL_SHARE)
    chance = np.full(len(counts), USUAL_SHARE)
    for _ in range(rounds):
        odds = np.log(share / (1 - share))[kinds] + side @ np.log(right / (1 - right))
        before, chance = chance, 1 / (1 + np.exp(-odds))
        agreed = np.where(side > 0, chance[:, None], 1 - chance[:, None]) * (side != 0)
        right = (counts @ agreed + 8) / (counts @ (side != 0) + 10)
        right = np.clip(right, 0.55, 0.99)
        share = (np.bincount(kinds, counts * chance, len(KINDS)) + 10 * USUAL_SHARE) / (np.bincount(kinds, counts, len(KINDS)) + 10)
        if np.abs(chance - before).max(initial=0) < 1e-6:
            break
    return chance


def fit_classifier(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chance of each pattern by a logistic classifier, trained on the weighed votes of all patterns."""
    kinds, votes, features = decode(codes)
    target = weigh_votes(kinds, votes, counts)
    inputs = np.column_stack([kinds[:, None] == np.arange(len(KINDS)), (votes[:, :, None] == [0, 2]).reshape(len(codes), -1),
                              features]).astype(float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps; the ridge keeps unused inputs at zero
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (target - chance)) - weights
        bend = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document (``doc_id``, ``text``) its personal data as an array of (kind, start, end).

    Spans count code points, the end is exclusive, and they are ordered by start, then by the
    order of ``KINDS``. The exact kinds are all reported, the others if the classifier gives them
    at least ``threshold``. Every row gives one row, also repeated ones; a null or empty text has
    no spans, and a table without candidates trains nothing. Other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("code", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text in filled(part).to_pylist():
                exact = base_spans(text)
                rows.append([{"start": s, "kind": k, "end": e, "code": describe(text, s, k, e)}
                             for s, k, e in sorted([*exact, *loose_spans(text, exact)])])
            yield pa.record_batch([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    narrow = docs.select("doc_id", "text")
    found = write_table(narrow.mapInArrow(find, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
                                          "found array<struct<start:bigint,kind:int,end:bigint,code:int>>"),
                        fresh_path(docs.sparkSession, "personal_data_candidates"))
    patterns = found.select(F.explode("found.code").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).toArrow()
    codes = patterns.column("code").to_numpy().astype(np.int64)
    accepted = codes[fit_classifier(codes, patterns.column("n").to_numpy().astype(float)) >= threshold] if len(codes) else codes
    kinds = F.array(*map(F.lit, KINDS))
    kept = F.filter("found", lambda s: (s["kind"] < len(BASE_KINDS)) | s["code"].isin([int(c) for c in accepted]))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the exact kinds per document, with all spans and a digest of the exact ones."""
    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return personal_spans(docs).select("doc_id", *[count(k) for k in BASE_KINDS],
                                       F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
