"""Near-duplicate groups against a plain comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm.simhash import Ring, near_duplicates, simhash, within


def plain_print(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(12)]
    for text in texts[:8]:  # near copies, each some words away from the one before
        for _ in range(9):
            parts = text.split()
            parts[rng.randrange(len(parts))] = rng.choice(words)
            text = " ".join(parts)
            texts.append(text)
    texts += [None, "", " \t\n", "one", "ONE", "Éa b", "éa b", texts[0], texts[0], "x " * 30_000]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, fp string, component bigint")).collect()
    prints = {i: plain_print(t) for i, t, *_ in rows}
    assert {r.doc_id: r.fp % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints, 4)
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("max_bits", [1, 3, 4, 7])
def test_every_close_pair_meets_in_a_bucket(max_bits):
    rng = np.random.default_rng(max_bits)
    ring = Ring(max_bits)
    x = rng.integers(0, 1 << 64, 300, np.uint64)
    y = x.copy()
    for i in range(len(y)):
        for bit in rng.choice(64, rng.integers(0, max_bits + 1), replace=False):
            y[i] ^= np.uint64(1 << int(bit))
    met = np.zeros(len(x), bool)
    for start in range(ring.segments):
        a, b = [{}, {}]
        for side, prints in ((a, x), (b, y)):
            for key, row in zip(*ring.keys(prints, start), strict=True):
                side.setdefault(int(row), set()).add(int(key))
        met |= within(x, y, ring.chains(start)) & np.array([bool(a[i] & b[i]) for i in range(len(x))])
    assert met.all()


def test_text_without_words_has_print_zero():
    assert simhash(None, 4) == simhash(b" \n", 4) == 0
