"""Personal data: exact kinds against plain regular expressions, the others on invented texts."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from blotter.llm import personal_data
from blotter.llm.personal_data import KINDS, base_spans, decode, describe, personal_data_report, personal_spans

SCHEMA = "doc_id bigint, text string, spans string, found int"


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def digits(match):
        return re.sub(r"[^0-9]", "", match)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, right) in enumerate(rules)
                  for m in re.finditer(pattern, text) if right(m[0]))


def test_exact_kinds_equal_plain_patterns():
    parts = ["a", "b.", "@", "c", ".", "1", "2", "+", "-", " ", "(", ")", "12", "255", "300", "4539578763621486", "_", "é", "\n"]
    made = random.Random(3)
    for _ in range(20_000):
        text = "".join(made.choices(parts, k=made.randint(0, 25)))
        assert base_spans(text) == plain_spans(text)


def test_long_unbroken_texts_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1", "Abcd", "a.b-"):
        text, start = part * (1_000_000 // len(part)), time.time()
        personal_data.loose_spans(text, base_spans(text))
        assert time.time() - start < 5


def test_people_and_addresses_are_found_among_look_alikes(spark):
    """All texts are made up for the test. No label is given: the labelers' agreement has to do."""
    made = random.Random(4)
    names, words = ["Anna", "Peter", "Maria", "Paul"], ["Schmidt", "Miller", "Lopez", "Durand"]
    texts, true, false = [], [], []
    for i in range(400):
        name = f"{made.choice(names)} {made.choice(words)}"
        phone = f"(0{made.randint(20, 99)}) 555 {made.randint(1000, 9999)}"
        if i % 2:
            texts.append(f"please contact {name}, phone {phone}, for more")
            true += [(i, "name", name), (i, "national_phone", phone)]
        else:
            texts.append(f"rain. The Public was told on 2020-0{made.randint(1, 9)}-11 of version 10 20 30|")
            false += [(i, "name", "The Public"), (i, "national_phone", "10 20 30")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {(r["doc_id"], s["kind"], texts[r["doc_id"]][s["start"]:s["end"]])
             for r in personal_spans(docs).collect() for s in r["spans"]}
    assert found >= set(true) and not found & set(false)
    assert not {doc for doc, _, _ in found} & set(range(0, 400, 2))


def test_report_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é a@b.cd +1 (234) 555-6789"), (3, "é a@b.cd +1 (234) 555-6789"), (None, "1.2.3.4")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["n_email"], r["n_ip"], r["n_phone"], r["spans"]) for r in personal_data_report(docs).collect())
    both = (3, 1, 0, 1, "email:2:8,phone:9:26")
    assert found == [(0, 0, 1, 0, "ip:0:7"), (1, 0, 0, 0, ""), (2, 0, 0, 0, ""), both, both]
    assert personal_data_report(docs.where("false")).count() == 0


def test_descriptions_can_be_read_back():
    text = "call\n+1 (234) 555-6789, thanks"
    kinds, votes, features = decode(np.array([describe(text, 5, KINDS.index("phone"), 22)]))
    assert KINDS[kinds[0]] == "phone" and votes.tolist() == [[2, 1, 2, 1, 1]] and features.tolist() == [[1, 0, 1, 1]]
