"""Exact kinds of personal data against a plain scan, and texts with very many matches.  All data here are made up for the test."""

import random
import re
import time

from tidemark.llm.personal_data import PATTERNS, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_equal_a_plain_scan(spark):
    rng = random.Random(12)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "1.2.3.4", "255.256.1.1", "a@b.co", "@", ".", "-", " ", " ", "+1 (202) 555-0143", "+", "7", "12", "é", "x", "secret=", "a1b2c3d4e5f6", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([3, 12, 60, 1500]))) for _ in range(300)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r in found:
        text = texts[r.doc_id]
        assert {(x.start, x.kind, x.end) for x in r.base} == {
            (m.start(), i, m.end()) for i, kind in enumerate(PATTERNS) for m in re.finditer(PLAIN[kind], text) if holds(kind, m.group())
        }


def test_time_is_linear_in_the_matches_of_a_text(spark):
    numbers = ", ".join(str(i) for i in range(100_000, 300_000))
    keys = " ".join(f"token=a1b2c3d4e5f6{i:06}" for i in range(40_000))
    started = time.monotonic()
    found = find_personal_data(spark.createDataFrame([(1, numbers), (2, keys)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: (len(r.base), len(r.added)) for r in found} == {1: (0, 0), 2: (0, 40_000)}
    assert time.monotonic() - started < 60
