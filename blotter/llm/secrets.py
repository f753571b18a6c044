"""Secret scan: one automaton for all rules finds where a document may hold a secret.

The rules' regular expressions are compiled together into one minimal deterministic
automaton over bytes. A single pass over the text follows it and marks the short
pieces in which some rule matches; only there are the exact spans read off, per rule
leftmost first and without overlap. Pieces end at bytes that no rule can contain, so
no match crosses their border. A private key goes on behind its first line, which is all
that the automaton looks for; its end is read off in the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from re import _constants as op
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.automata import determinise, minimise, run
from blotter.llm.text import filled, text_bytes, text_slices

PIECE_BYTES = 512
ACCEPT = -1

_KEY_BANNER = re.compile(rb"-----(BEGIN|END) (?:[A-Z]+ )?PRIVATE KEY-----")
_BREAK = rb"""(?:[\s"'+,>#*|]|\\[nrt])"""
#: Header lines, full lines of base64, and a last one that is shorter.
_KEY_LINES = re.compile(rb"(?:" + _BREAK + rb"*+[A-Za-z0-9-]+:\x20[^\r\n\\]*+)*+"
                        rb"(?:" + _BREAK + rb"*+[A-Za-z0-9/][A-Za-z0-9+/]{31,}+={0,2})*+"
                        rb"(?:" + _BREAK + rb"""*+[A-Za-z0-9/][A-Za-z0-9+/]*+(?:={1,2}|(?=\x20*(?:[\r\n"'\\]|\Z))))?""")


def private_key_end(data: memoryview, start: int, stop: int) -> int:
    """Where the private key ends whose first line ends at ``start``, in a document that ends at ``stop``.

    That is behind its END line. If the document ends or another key begins before one, it
    is behind the lines that can belong to the key.
    """
    banner = _KEY_BANNER.search(data, start, stop)
    if banner and bytes(banner[1]) == b"END":
        return banner.end()
    return _KEY_LINES.match(data, start, banner.start() if banner else stop).end()


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the fewest characters that ``group`` must have.

    ``end`` finds the end of a secret that goes on behind its pattern.
    """

    kind: str
    pattern: bytes
    group: int = 0
    at_least: int = 1
    end: Callable[[memoryview, int, int], int] | None = None


RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", rb"[0-9a-f]{32,}"),
    Rule("private_key", rb"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----", end=private_key_end),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("jwt", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner(NamedTuple):
    """The combined automaton; state 0 is the start and the last state means a match."""

    table: np.ndarray
    symbol_of_byte: np.ndarray
    border: np.ndarray
    rules: Sequence[Rule]


def _add(edges: list, tree, at: int, any_case: bool) -> int:
    """Add the states of a parsed pattern behind state ``at``; return its last state."""
    def new() -> int:
        edges.append([])
        return len(edges) - 1

    for kind, value in tree:
        if kind in (op.LITERAL, op.IN):
            items = [(kind, value)] if kind is op.LITERAL else value
            chars = {c for k, v in items for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
            if any_case:
                chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
            end = new()
            edges[at].append((frozenset(chars), end))
        elif kind is op.SUBPATTERN:
            end = _add(edges, value[3], at, any_case or bool(value[1] & re.IGNORECASE))
        elif kind is op.BRANCH:
            end = new()
            for branch in value[1]:
                edges[_add(edges, branch, at, any_case)].append((None, end))
        elif kind is op.MAX_REPEAT:
            low, high, body = value
            for _ in range(low):
                at = _add(edges, body, at, any_case)
            end = new()
            edges[at].append((None, end))
            if high is op.MAXREPEAT:
                edges[_add(edges, body, end, any_case)].append((None, end))
            else:
                for _ in range(high - low):
                    at = _add(edges, body, at, any_case)
                    edges[at].append((None, end))
        else:
            raise ValueError(f"secret rules cannot use {kind}")
        at = end
    return at


def compile_rules(rules: Sequence[Rule] = RULES) -> Scanner:
    """Build the automaton that accepts as soon as any rule's pattern has matched."""
    edges: list[list] = [[]]
    for rule in rules:
        edges[_add(edges, regex_parser.parse(rule.pattern), 0, False)].append((None, ACCEPT))

    def closure(states: set[int]) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            state = todo.pop()
            for chars, after in edges[state] if state != ACCEPT else ():
                if chars is None and after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset({ACCEPT}) if ACCEPT in found else frozenset(found)

    used = sorted({chars for out in edges for chars, _ in out if chars}, key=sorted)
    members = {b: tuple(b in chars for chars in used) for b in range(256)}
    symbols = {m: i for i, m in enumerate(dict.fromkeys(members.values()))}
    example = {symbols[m]: b for b, m in reversed(members.items())}

    def step(states: frozenset, symbol: int) -> frozenset:
        if ACCEPT in states:
            return states
        byte = example[symbol]
        return closure({0} | {after for s in states for chars, after in edges[s] if chars and byte in chars})

    table, accepts = minimise(*determinise(closure({0}), step, len(symbols), lambda s: ACCEPT in s))
    hit, last = accepts.index(True), len(table) - 1
    swap = np.arange(len(table))
    swap[[hit, last]] = last, hit
    return Scanner(swap[table][swap].astype(np.int32), np.array([symbols[members[b]] for b in range(256)], np.int32),
                   np.array([not any(members[b]) for b in range(256)]), rules)


def _pieces(data: np.ndarray, documents: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Offsets that cut the bytes at document ends and behind border bytes, some ``PIECE_BYTES`` apart."""
    borders = np.flatnonzero(border[data]) + 1
    wanted = np.searchsorted(borders, np.arange(PIECE_BYTES, len(data), PIECE_BYTES))
    return np.unique(np.concatenate([documents, borders[wanted[wanted < len(borders)]]]))


def spans_of(texts: pa.Array, scanner: Scanner) -> dict[int, list[tuple[int, int, int]]]:
    """Secrets of each text that has any: (start, rule number, end) in code points, in order."""
    data, documents = text_bytes(texts)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if not len(data):
        return found
    cuts = _pieces(data, documents, scanner.border)
    states = run(scanner.table, scanner.symbol_of_byte[data], cuts[:-1], cuts[1:])
    compiled = [re.compile(rule.pattern) for rule in scanner.rules]
    for piece in np.flatnonzero(states == len(scanner.table) - 1):
        start, stop = int(cuts[piece]), int(cuts[piece + 1])
        document = int(np.searchsorted(documents, start, side="right")) - 1
        raw = data[start:stop].tobytes()
        for number, rule in enumerate(scanner.rules):
            for match in compiled[number].finditer(raw):
                if len(match.group(rule.group)) >= rule.at_least:
                    end = start + match.end()
                    if rule.end:
                        end = rule.end(memoryview(data), end, int(documents[document + 1]))
                    found.setdefault(document, []).append((start + match.start(), number, end))
    for document, spans in found.items():
        first = documents[document]
        points = np.cumsum((data[first:documents[document + 1]] & 0xC0) != 0x80)
        found[document] = sorted((int(points[s - first]) - 1, n, int(points[e - first - 1])) for s, n, e in spans)
    return found


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document (``doc_id``, ``text``) its secrets as an array of (kind, start, end).

    Every row gives one row, also repeated ones; ids are passed on as they are. A null
    or empty text has no secrets. Spans count code points, the end is exclusive, and
    they are ordered by start, then by the order of the rules. Other columns are ignored.
    """
    scanner = compile_rules(rules)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = spans_of(filled(part), scanner)
            rows = [[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in found.get(i, ())]
                    for i in range(part.num_rows)]
            yield pa.record_batch([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "secrets"])

    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(scan, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, "
                                   "secrets array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[removed]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets are replaced together. A column ``n_chars`` follows the new text.
    Null and empty texts stay as they are.
    """
    scanner = compile_rules(rules)
    schema = docs.schema

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = spans_of(filled(part), scanner)
            if found:
                texts = part.column("text").to_pylist()
                for document, spans in found.items():
                    text, kept, at = texts[document], [], 0
                    for start, _, end in spans:
                        if start >= at:
                            kept += [text[at:start], mark]
                        at = max(at, end)
                    texts[document] = "".join([*kept, text[at:]])
                place = part.schema.get_field_index("text")
                part = part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))
            yield part

    redacted = docs.mapInArrow(redact, schema)
    if "n_chars" in docs.columns:
        kind = schema["n_chars"].dataType
        redacted = redacted.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return redacted


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the common kinds of secrets per document, with all spans and a digest of the common ones."""
    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return secret_spans(docs).select("doc_id", *[count(k) for k in BASE_KINDS],
                                     F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
