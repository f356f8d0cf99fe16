"""Boilerplate lines, benchmark items and mixing, against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_items
from tidemark.llm.line_dedup import remove_spread_lines
from tidemark.llm.mixing import mix, schedule

SCHEMA = "doc_id bigint, text string, source string, line string"


def test_lines_on_many_sites_stay_once(spark):
    rng = random.Random(2)
    lines = [f"line {i}" for i in range(30)] + ["", "  ", "\t", " line 1 ", "line 1\r", "\tline 2"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9))), f"s{rng.randrange(2 + i % 12)}", "x") for i in range(90)]
    rows += [(90, None, "s1", "x"), (91, "", None, "x"), (92, "line 1\nline 1", None, "x")]
    sites, first = {}, {}
    for i, text, source, _ in rows:
        for at, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites.setdefault(line.strip(), set()).add(source)
                first.setdefault(line.strip(), (i, at))
    spread = {x for x, s in sites.items() if len(s) >= 7}
    assert spread and spread != set(sites)
    expected = {i: text and "\n".join(x for at, x in enumerate(text.split("\n")) if x.strip() not in spread or first[x.strip()] == (i, at)) for i, text, *_ in rows}
    found = remove_spread_lines(spark.createDataFrame(rows, SCHEMA), 7)
    assert found.columns == ["doc_id", "text", "source", "line", "n_lines_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert remove_spread_lines(spark.createDataFrame([], SCHEMA), 7).collect() == []
    clash = remove_spread_lines(spark.createDataFrame(rows, SCHEMA.replace("line string", "n_lines_removed string")).withColumn("_gone", F.lit("x")), 7)
    assert clash.columns == ["doc_id", "text", "source", "_gone", "n_lines_removed"]
    assert {r.doc_id: r.text for r in clash.where("_gone = 'x' and n_lines_removed >= 0").collect()} == expected


def test_items_are_found_by_containment(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = {i: rng.choices(words, k=n) for i, n in enumerate([5, 6, 9, 15, 16, 31, 32, 60, 1, 3])}
    docs = {}
    for i in range(150):
        item = list(items[i % 10])
        for _ in range(i % 4):
            item[rng.randrange(len(item))] = "changed"
        docs[i] = rng.choices(words, k=rng.choice([0, 20, 900])) + item + rng.choices(words, k=rng.choice([0, 50]))

    def grams(x):
        return {tuple(x[i : i + 5]) for i in range(max(1, len(x) - 4))}

    def contains(x, y):
        if len(y) < 5:
            return any(x[i : i + len(y)] == y for i in range(len(x)))
        return len(grams(y) & grams(x)) / len(grams(y)) >= 0.8

    expected = {(d, i) for d, x in docs.items() for i, y in items.items() if contains(x, y)}
    rows = [(d, ", ".join(x).upper() + ".") for d, x in docs.items()] + [(900, None), (901, ""), (902, "w1")]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()] + [(10, None), (11, "")], "item_id bigint, text string")
    found = find_items(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("hash", F.lit(1)), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert len(expected) > 40


def test_schedule_stays_within_a_block_of_exact_weights():
    hot = (np.array([20_000] + [3_000] * 19), np.array([1 / 3**0.5] + [(2 / 57) ** 0.5] * 19))
    light = (np.array([30_000, 9_000, 7, 1]), np.array([0.7, 0.2997, 0.0002, 0.0001]))
    for blocks, weights in (hot, light):
        owners = schedule(blocks, weights)
        assert np.bincount(owners).tolist() == blocks.tolist()
        held, target = np.zeros(len(blocks)), np.zeros(len(blocks))
        for owner in owners:
            held[owner] += 1
            # one block's worth goes to the sources by weight; what a source cannot take goes to the others
            rest = 1.0
            while rest > 1e-9:
                left = blocks - target > 1e-7
                if not left.any():
                    break
                share = np.where(left, weights, 0) / weights[left].sum()
                step = min(rest, ((blocks - target)[left] / share[left]).min())
                target += share * step
                rest -= step
            assert np.abs(held - target).max() < 1 + 1e-6


def test_mix_places_every_row_once_at_its_weight(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", "slot") for i in range(3000)] + [(3000, None, "x"), (3000, None, "x")]
    mixed = mix(spark.createDataFrame(rows, "doc_id bigint, source string, mix_slot string"), {"big": 2, "s0": 1, "s1": 1}, 4, bucket_rows=100).collect()
    assert len(mixed) == len({r.mix_position for r in mixed}) == 3002
    slots = {}
    for r in mixed:
        slots.setdefault(r.mix_slot, set()).add(r.source)
    assert sorted(slots) == list(range(len(slots))) and all(len(s) == 1 for s in slots.values())
    start = [next(iter(slots[i])) for i in range(140)]
    assert abs(start.count("s0") - start.count("s1")) <= 1 and abs(start.count("big") - 2 * start.count("s0")) <= 3
    assert mix(spark.createDataFrame([], "doc_id bigint, source string")).collect() == []


def test_mix_takes_any_number_of_sources(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('site', id % 1300) as source")
    mixed = mix(docs, block_rows=2).collect()
    assert len({r.mix_position for r in mixed}) == len({r.doc_id for r in mixed}) == len(mixed) == 4000
