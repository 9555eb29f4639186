"""Personal data detection against brute force. All names, numbers and credentials are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from mailyard.llm.personal_data import fit_detector, personal_data, span_digests

SCHEMA = "doc_id long, text string, base string, added int"


def _digits(match):
    return re.sub("[^0-9]", "", match)


def _luhn(match):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(_digits(match)))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15)}


def _expected(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in RULES.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


@pytest.fixture(scope="module")
def accepts(spark):
    return fit_detector(spark)


def test_rules_match_brute_force(spark, accepts):
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y.z_q@w.v", "@", "+", "1.2.3.4", "001.255.0.9.", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "-",
             "+1 (555) 010-9999", "+49 30 ", "\U0001f600", "é", "7", "42", ".", "%", "4222222222222", "(", ")  "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(800)]
    texts += [None, "", "  ", "a" * 100_000, "1" * 100_000, "1." * 30_000, "a@b" + ".c" * 30_000, "+1" + " " * 50_000, "x@y.zz " * 700]
    # Python's own matcher needs minutes for runs of one character, where nothing is to be found.
    want = [_expected(t) if t is None or len(set(t[:99])) > 1 else [] for t in texts]
    rows = {r.doc_id: r for r in personal_data(spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA), accepts).collect()}
    assert len(rows) == len(texts)
    for i, spans in enumerate(want):
        assert [tuple(s) for s in rows[i].base] == spans, texts[i]


def test_proposals_are_judged_by_format_and_context(spark, accepts):
    token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    found = {f'login token = "{token}" again': token, f"fixed in commit {token} today": None, "please call 030 1234 5678 now": "030 1234 5678",
             "her ssn 078-05-1120 was": "078-05-1120", "ISBN 978-3-16-148410-0 appeared": None, "write to anna.k (at) example (dot) org": "anna.k (at) example (dot) org",
             "on 2024-03-11 12:30 we met at noon.": None, "IBAN DE44 5001 0517 5407 3249 31 please": "DE44 5001 0517 5407 3249 31",
             "mail bob@example.com today": None}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(found)], SCHEMA)
    for row in personal_data(docs, accepts).collect():
        text, want = list(found.items())[row.doc_id]
        spans = {text[s.start : s.end] for s in row.added}
        assert spans == ({want} if want else set()), (text, spans)


def test_digests_and_empty_tables(spark, accepts):
    docs = spark.createDataFrame([(1, "a@b.cd and 1.2.3.4", None, None), (1, None, None, None), (None, None, None, None)], SCHEMA)
    spans = "email:0:6,ip:11:18"
    nothing = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert {tuple(r) for r in span_digests(personal_data(docs, accepts)).collect()} == {
        (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans), (1, *nothing), (None, *nothing)}
    assert personal_data(docs.limit(0), accepts).count() == 0
