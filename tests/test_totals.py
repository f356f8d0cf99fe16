"""Totals kept by retraction against a recount after every micro-batch, on changes made up for the test."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.spec import TableSpec
from tidemark.streaming.totals import maintain_totals, read_totals

ROW = "struct<ID: bigint, EMAIL: string, CREDIT: decimal(12,2)>"
SCHEMA = f"seq bigint, before {ROW}, after {ROW}, op string, ts_ms bigint"
MEMBERS = TableSpec(key=("id",), payload=("email", "credit"), image_fields={"id": "ID", "email": "EMAIL", "credit": "CREDIT"})


def made_up_changes(rng, count):
    """Changes of few keys in no order, some with a before image that never was, a null key or no operation."""
    out = []
    for seq in range(count):
        row = (rng.choice([*range(12), None]), rng.choice(["a@x.org", "b@y.org", "c@y.org", None]), rng.choice([None, Decimal("0.10"), Decimal("-7.25")]))
        op = rng.choice(["c", "u", "u", "r", "d", None, "x"])
        out.append((seq, row if op in ("u", "d") else None, None if op == "d" else row, op, rng.randrange(40)))
    return out


def recount(changes):
    latest = {}
    for seq, before, after, op, ts in changes:
        row = after or before
        if op in ("r", "c", "u", "d") and row[0] is not None:
            latest[row[0]] = max(latest.get(row[0], ((-1, -1),)), ((ts, seq), op, row), key=lambda v: v[0])
    rows, credit = Counter(), Counter()
    for _, op, (_, email, amount) in latest.values():
        if op != "d":
            domain = email and email.split("@")[1]
            rows[domain] += 1
            credit[domain] += amount or Decimal(0)
    return {d: (n, credit[d]) for d, n in rows.items()}


def test_totals_equal_a_recount_after_every_batch(spark, tmp_path):
    rng = random.Random(11)
    changes = made_up_changes(rng, 240)
    rng.shuffle(changes)
    path, root, read = str(tmp_path / "log"), str(tmp_path / "totals"), []
    for at in range(0, 240, 60):
        batch = changes[at : at + 60] + rng.sample(read, min(len(read), 15))  # and some delivered again
        read += batch
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(path)
        query = maintain_totals(
            spark.readStream.schema(SCHEMA).parquet(path), root, str(tmp_path / "ck"), MEMBERS,
            by={"domain": F.substring_index("email", "@", -1)}, sums={"credit": F.col("credit")}, available_now=True, compact_every=3,
        )
        query.awaitTermination()
        found = {r["domain"]: (r["rows"], r["credit"]) for r in read_totals(spark, root).collect()}
        assert found == recount(read)
