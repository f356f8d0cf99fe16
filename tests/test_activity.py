"""Hourly activity over two runs of the stream, on changes made up for the test."""

from __future__ import annotations

import datetime as dt

from tidemark.spec import CHANGE_LOG_SCHEMA
from tidemark.streaming.activity import publish_activity

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def change(seq, account, op, made, landed):
    """A change made and landed some minutes after midnight."""
    at = START + dt.timedelta(minutes=landed)
    ts = int((START + dt.timedelta(minutes=made)).timestamp() * 1000)
    return seq, None, (account, "n", None), op, ts, at, at.year, at.month, at.day, at.hour


FIRST = [
    change(1, 1, "c", 0, 1), change(2, 1, "u", 59, 60), change(2, 1, "u", 59, 60), change(3, 2, "c", 61, 119), change(4, None, "u", 62, 63),
    change(5, 3, "u", 3, 63), change(5, 3, "u", 3, 63), change(6, 2, None, 119, 119),
]
SECOND = [change(7, 4, "d", 119, 178.99), change(2, 1, "u", 59, 60), change(5, 3, "u", 3, 63), change(8, 4, "d", 130, 181), change(9, 5, "c", 100, 182), change(10, 5, "c", 239, 240)]


def test_hours_appear_once_when_complete(spark, tmp_path):
    path, root = str(tmp_path / "log"), str(tmp_path / "out")
    seen = []
    for rows in (FIRST, SECOND):
        spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        for query in publish_activity(spark.readStream.schema(CHANGE_LOG_SCHEMA).parquet(path), root, str(tmp_path / "ck"), available_now=True):
            query.awaitTermination()
        hours = spark.read.parquet(f"{root}/hours").selectExpr("hour(hour_start)", "changes", "creates", "updates", "deletes", "accounts")
        seen.append((sorted(map(tuple, hours.collect())), sorted(r["seq"] for r in spark.read.parquet(f"{root}/late").collect())))
    assert seen[0] == ([], [5])  # the newest record is a minute short of closing the first hour
    assert seen[1] == ([(0, 2, 1, 1, 0, 1), (1, 4, 1, 1, 1, 2), (2, 1, 0, 0, 1, 1)], [5, 9])
