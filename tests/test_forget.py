"""Forgetting deleted accounts over three runs of the stream, on changes made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.spec import CHANGE_LOG_SCHEMA
from tidemark.streaming.forget import read_remembered, replicate_and_forget

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def change(seq, account, op, made, landed=None):
    """A change made and landed some milliseconds after the start."""
    at = START + dt.timedelta(milliseconds=made if landed is None else landed)
    image = (account, f"n{seq}", None)
    return seq, image if op == "d" else None, None if op == "d" else image, op, START_MS + made, at, at.year, at.month, at.day, at.hour


RUNS = [
    [change(1, 1, "c", 0), change(2, 1, "d", 100), change(3, 2, "d", 150), change(4, 3, "d", 110), change(5, 3, "c", 120), change(6, 4, "c", 130), change(7, 4, "d", 160)],
    # the clock is exactly the time to keep after account 1's delete; accounts 1 and 4 get changes older than their deletes
    [change(8, 1, "u", 99, 190), change(9, 4, "u", 140, 200), change(10, 9, None, 200, 1100)],
    # the clock moves on by a row without an operation; a change too old when it lands does not revive account 1
    [change(11, 1, "u", 98, 1101), change(12, 9, "x", 200, 1151), change(13, 2, "c", 1151)],
    [change(14, 9, "x", 200, 1161)],
]


@pytest.fixture
def few_tasks(spark):
    """Every task of a micro-batch starts its own Python worker, so few of them do here."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_deleted_accounts_are_forgotten_on_time(spark, tmp_path, few_tasks):
    path, seen = str(tmp_path / "log"), []
    for rows in RUNS:
        spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        stream = spark.readStream.schema(CHANGE_LOG_SCHEMA).parquet(path)
        query = replicate_and_forget(stream, str(tmp_path / "replica"), str(tmp_path / "ck"), keep_ms=1000, available_now=True, compact_every=3)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]  # the replica is all that is remembered
        seen.append(sorted((r["id"], r["name"], r["deleted"]) for r in read_remembered(spark, str(tmp_path / "replica")).collect()))
    one, two, three, four = (1, "n2", True), (2, "n3", True), (3, "n5", False), (4, "n7", True)
    assert seen == [[one, two, three, four], [one, two, three, four], [(2, "n13", False), three, four], [(2, "n13", False), three]]
