"""Versions at a moment and tables at many moments, against plain Python on made-up changes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.as_of import states_as_of, with_version_at
from tidemark.operators.latest import latest_per_key

SCHEMA = "id bigint, name string, email string, op string, ts_ms bigint, seq bigint"


def made_up(rng, count=400):
    rows = [(rng.choice([1, 1, 1, *range(2, 9), None]), rng.choice(["n", None]), f"e{i}", rng.choice("cuudr") if rng.random() < 0.95 else None, rng.randrange(0, 3000, 10), i) for i in range(count)]
    return rows + rng.sample(rows, 20)


def test_version_at_equals_a_search(spark):
    rng = random.Random(2)
    changes = made_up(rng)
    asked = [(i, rng.choice([1, 2, 3, 50, None]), rng.choice([None, *range(0, 3000, 5)]), "x") for i in range(300)]
    rows = spark.createDataFrame(asked, "row int, owner bigint, ts_ms bigint, name string")
    for chunk in (100, 10_000):
        found = {r["row"]: r["version"] and tuple(r["version"]) for r in with_version_at(rows, "owner", spark.createDataFrame(changes, SCHEMA), chunk_ms=chunk).collect()}
        assert found == {
            row: max(((ts, seq, op, name, email) for i, name, email, op, ts, seq in changes if i == owner and ts <= at), key=lambda v: v[:2], default=None) if owner and at is not None else None
            for row, owner, at, _ in asked
        }


def test_many_cutoffs_equal_one_at_a_time(spark):
    rng = random.Random(3)
    changes = spark.createDataFrame(made_up(rng), SCHEMA).where("id is not null")
    moments = [-5, 0, 1, 10, 11, 2990, 5000, *rng.sample(range(3000), 12)]
    found = states_as_of(changes, spark.createDataFrame([(m,) for m in moments], "cutoff_ms bigint"), bucket_ms=70, chunk_ms=300)
    expected = []
    for moment in moments:
        latest = latest_per_key(changes.where(F.col("ts_ms") < moment)).where("op in ('r', 'c', 'u')")
        expected += [(moment, r["id"], r["name"], r["email"]) for r in latest.collect()]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert states_as_of(changes, spark.createDataFrame([], "cutoff_ms bigint")).collect() == []
