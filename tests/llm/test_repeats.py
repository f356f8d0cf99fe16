"""Repeated passages against a count of every window."""

import random
from collections import Counter

import pytest

from tidemark.llm.repeats import remove_repeats


def plain(texts, length):
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if windows[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


def made_up_texts():
    """Texts with passages in common: nested, overlapping, periodic, and just over and under the length."""
    rng = random.Random(3)

    def fresh(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passage = fresh(90)
    texts = [fresh(rng.randrange(300)) + passage[rng.randrange(30) : 60 + rng.randrange(30)] + fresh(rng.randrange(200)) for _ in range(60)]
    texts += [texts[0], texts[1][10:], texts[2][:-7] + "x", passage * 3, "ab" * 200, "a" * 150, fresh(40), "", None, fresh(10) + passage[:39], passage[:40]]
    return texts


@pytest.mark.parametrize("array_rows", [20_000, 2])
def test_removal_equals_window_counts(spark, array_rows):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 40, 8, array_rows).collect()}
    assert found == dict(enumerate(plain([(t or "").encode() for t in texts], 40)))


def test_empty_table_and_null_ids(spark):
    schema = "doc_id bigint, text string"
    assert remove_repeats(spark.createDataFrame([], schema), 40, 8).collect() == []
    found = remove_repeats(spark.createDataFrame([(None, "abcdefghij" * 9), (1, "short")], schema), 40, 8).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == [(5, 0), (90, 90)]
