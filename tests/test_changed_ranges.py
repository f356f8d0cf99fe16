"""Capture by digests of key ranges, on extracts made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.jobs import changes
from tidemark.sources import snapshots as SN
from tidemark.spec import CHANGE_LOG_SCHEMA, CONTACT_ROW

OLD = {i: (f"n{i}", None, ["a", None], None) for i in range(40)}


def extracts(spark, *versions):
    rows = []
    for snap, version in enumerate(versions, 1):
        taken = dt.datetime(2026, 3, snap)
        rows += [(i, 1, *values, dt.datetime(2026, 1, 1), snap, taken) for i, values in version.items()]
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTACT_ROW.fields)
    return spark.createDataFrame(rows, f"{kind}, snap_id int, taken_at timestamp").repartition(3)


def test_only_differing_ranges_are_joined(spark):
    second = OLD | {3: (None, "n3", ["a", None], None), 12: ("n12", None, [None, "a"], None), 13: ("n13", None, [], None), 77: ("n77", None, None, None)}
    del second[25]
    third = second | {25: OLD[25], 3: OLD[3]}
    both = extracts(spark, OLD, second, third)
    in_range = F.floor(F.col("account_id") / 10)
    pairs = SN.extract_pairs(both).where("_next_snap is not null")
    assert {tuple(r) for r in SN.changed_ranges(both, pairs, in_range).collect()} == {(1, 0), (1, 1), (1, 2), (1, 7), (2, 0), (2, 2)}
    found = SN.snapshot_diff(both, key_range=in_range)
    assert spark_rows(found) == spark_rows(SN.snapshot_diff(both))
    ops = sorted((r["from_snap"], r["account_id"], r["op"]) for r in found.collect())
    assert ops == [(1, 3, "u"), (1, 12, "u"), (1, 13, "u"), (1, 25, "d"), (1, 77, "c"), (2, 3, "u"), (2, 25, "c")]
    assert SN.snapshot_diff(extracts(spark, OLD, OLD), key_range=in_range).collect() == []


def test_next_mark_takes_the_key_from_either_image(spark, tmp_path):
    """A change whose after image lacks the key still counts by its before image."""
    noon = dt.datetime(2026, 3, 1, 12)
    rows = [(1, None, (5, "a", None), "c", 10, noon, 2026, 3, 1, 12), (2, (5, "a", None), (None, "a", None), "u", 20, noon, 2026, 3, 1, 12), (3, None, (None, "b", None), "c", 30, noon, 2026, 3, 1, 12)]
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).write.parquet(str(tmp_path / "change_events.parquet"))
    spark.createDataFrame([("accounts", 10, noon)], "table_name string, last_ts bigint, updated_at timestamp").write.parquet(str(tmp_path / "load_progress.parquet"))
    assert [r["last_ts"] for r in changes.next_watermark(spark, str(tmp_path)).collect()] == [20]
