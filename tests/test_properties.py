"""Multi-batch folds equal batch-by-batch application; chunked scans equal plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import apply as A
from tidemark.operators import latest as L
from tidemark.operators import sequence as S
from tidemark.spec import ACCOUNTS

WINNER_SCHEMA = "id bigint, name string, email string, op string, _b int"


def _random_winners(seed: int, keys: int = 40, batches: int = 6):
    rnd = random.Random(seed)
    rows = []
    for b in range(batches):
        for k in rnd.sample(range(keys), keys // 2):
            rows.append((k, f"n{b}-{k}" if rnd.random() > 0.1 else None, None, rnd.choice("cud"), b))
    return rows


def _random_target(seed: int, keys: int = 40):
    import datetime as dt

    rnd = random.Random(seed + 1000)
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(0, keys, 2):
        for _ in range(rnd.choice([1, 1, 2])):
            rows.append((k, f"stored-{k}-{rnd.randint(0, 9)}", None, t))
    return rows


def _multiset(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_strict_merge_fold_equals_sequential(spark):
    for seed in range(3):
        winners = spark.createDataFrame(_random_winners(seed), WINNER_SCHEMA)
        target = spark.createDataFrame(_random_target(seed), "id bigint, name string, email string, last_updated timestamp")
        now = F.lit("2026-02-01 00:00:00").cast("timestamp")
        folded = A.strict_merge(target, winners, ACCOUNTS, batch_col="_b", now=now)
        seq = target
        for b in range(6):
            step = A.strict_merge(seq, winners.where(F.col("_b") == b), ACCOUNTS, now=now)
            seq = spark.createDataFrame(step.collect(), target.schema)
        cols = ["id", "name", "email", "last_updated"]
        assert _multiset(folded, cols) == _multiset(seq, cols)


def test_delete_insert_fold_equals_sequential(spark):
    for seed in range(3):
        winners = spark.createDataFrame(_random_winners(seed), WINNER_SCHEMA)
        target = spark.createDataFrame([r[:3] for r in _random_target(seed)], "id bigint, name string, email string")
        folded = A.delete_insert(target, winners, ACCOUNTS, batch_col="_b")
        seq = target
        for b in range(6):
            seq = spark.createDataFrame(A.delete_insert(seq, winners.where(F.col("_b") == b), ACCOUNTS).collect(), target.schema)
        cols = ["id", "name", "email"]
        assert _multiset(folded, cols) == _multiset(seq, cols)


def _skewed_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)
        rows.append((key, i, rnd.randint(0, 5000), rnd.choice(["c", "u", "d", "r", None])))
    return rows


def test_chunked_neighbours_equal_window(spark):
    df = spark.createDataFrame(_skewed_rows(1), "id bigint, seq bigint, ts bigint, op string")
    w = Window.partitionBy("id").orderBy("ts", "seq")
    want = _multiset(df.select("seq", F.lag("op").over(w).alias("p"), F.lead("ts").over(w).alias("n")), ["seq", "p", "n"])
    for width in (None, 1, 7, 250, 10_000):
        got = S.neighbours(df, ["id"], ["ts", "seq"], ["op"], width, prev="_p", next="_n")
        got = got.select("seq", F.col("_p.op").alias("p"), F.col("_n.ts").alias("n"))
        assert _multiset(got, ["seq", "p", "n"]) == want


def test_chunked_prior_max_equals_window(spark):
    df = spark.createDataFrame(_skewed_rows(2), "id bigint, seq bigint, ts bigint, op string")
    w = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = _multiset(df.select("seq", F.max("ts").over(w).alias("m")), ["seq", "m"])
    for width in (None, 1, 13, 100_000):
        got = S.prior_max(df, ["id"], "seq", "ts", width, name="m")
        assert _multiset(got, ["seq", "m"]) == want


def test_latest_per_key_breaks_ties_by_seq(spark):
    rows = [(1, 10, 5, "a"), (1, 11, 5, "b"), (1, 9, 4, "c"), (2, 1, None, "x"), (2, 2, 1, "y")]
    df = spark.createDataFrame(rows, "id bigint, seq bigint, ts_ms bigint, name string")
    got = {r["id"]: r["name"] for r in L.latest_per_key(df, ACCOUNTS).collect()}
    assert got == {1: "b", 2: "y"}
