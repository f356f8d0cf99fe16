"""Text statistics against plain Python, and rules on held-out rows."""

import random
import re

import numpy as np

from tidemark.llm.quality_rules import judge, learn_from, learn_rules, text_statistics

SPACE = r"[\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    few, many = [f"w{i}" for i in range(3)], [f"é{i}*" for i in range(500)]
    texts = [" ".join(rng.choices(few, k=n)) for n in (1, 7, 8, 9, 30, 200)] + [" ".join(rng.choices(many, k=300))]
    block = " ".join(rng.choices(many, k=20))
    texts += [f"{block}\n{block}\nother\n\n \n{block} end", "\x0ba\x0cb c\x1cd", "", None, " ", "a\r\na\r\n\na", "x " * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, tokens int")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(0)
    table = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (table["a"] > 0.7) & (table["b"] < 0.4) | (table["c"] > 0.9)
    rules = learn_rules(table, bad)
    fresh = {k: rng.random(2000) for k in "abc"}
    rejected = np.zeros(2000, bool)
    for rule in rules:
        rejected |= np.logical_and.reduce([c.holds(fresh) for c in rule])
    assert (rejected == ((fresh["a"] > 0.7) & (fresh["b"] < 0.4) | (fresh["c"] > 0.9))).mean() > 0.97


def test_documents_are_judged_like_their_labels(spark, medium):
    docs, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    rules = learn_from(docs, labels.where("doc_id % 2 = 0"))
    judged = judge(docs, rules).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.97


def test_without_labels_only_the_limits_apply(spark):
    docs = spark.createDataFrame([(1, "word " * 5), (2, " ".join(map(str, range(40))))], "doc_id bigint, text string")
    assert learn_from(docs, spark.createDataFrame([], "doc_id bigint, quality int")) == []
    assert {r.doc_id: r.kept for r in judge(docs, []).collect()} == {1: False, 2: True}
    assert judge(docs.limit(0), []).collect() == []
