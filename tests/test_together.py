"""Replicas kept at one source time while one log lags, on changes made up for the test."""

from __future__ import annotations

import random

from tidemark.spec import ACCOUNTS
from tidemark.streaming.together import read_together, replicate_together

IMAGE = "struct<ID: bigint, NAME: string, EMAIL: string>"
SCHEMA = f"seq bigint, before {IMAGE}, after {IMAGE}, op string, ts_ms bigint"


def state(changes, as_of):
    latest = {}
    for seq, before, after, op, ts in changes:
        key = (after or before)[0]
        if op and key is not None and ts <= as_of:
            latest[key] = max(latest.get(key, ((-1, -1), "d", None)), ((ts, seq), op, (after or before)[1]), key=lambda v: v[0])
    return sorted((key, name) for key, (_, op, name) in latest.items() if op != "d")


def test_tables_are_read_at_one_time(spark, tmp_path):
    rng, seen = random.Random(9), {"left": [], "right": []}
    # the right log starts later and stays behind the left one until the last run
    steps = [((0, 100), None), ((100, 200), (0, 60)), ((200, 300), (60, 90)), ((300, 310), (90, 400))]
    for run, step in enumerate(steps):
        for (table, changes), span in zip(seen.items(), step, strict=True):
            new = []
            for i in range(40 if span else 1):
                row = (rng.choice([*range(8), None]), f"n{run}.{i}", None)
                op = rng.choice("ccuudr") if span else None
                new.append((run * 100 + i, row if op == "d" else None, None if op == "d" else row, op, rng.randrange(*span) if span else 999))
            new += rng.sample(changes, min(5, len(changes)))
            changes += new
            spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / table))
        logs = {table: (spark.readStream.schema(SCHEMA).parquet(str(tmp_path / table)), ACCOUNTS) for table in seen}
        replicate_together(logs, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True, compact_every=2).awaitTermination()
        as_of, tables = read_together(spark, str(tmp_path / "out"), dict.fromkeys(seen, ACCOUNTS))
        marks = [max((c[4] for c in changes if c[3] and (c[2] or c[1])[0] is not None), default=None) for changes in seen.values()]
        assert as_of == (None if None in marks else min(marks))
        for table, rows in tables.items():
            assert sorted((r["id"], r["name"]) for r in rows.collect()) == state(seen[table], -1 if as_of is None else as_of)
