"""Continuous topic jobs: restarts, odd values and counts, on records made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.sinks.commits import CommitStore, read_versioned
from tidemark.spec import ACCOUNT_IMAGE, ACCOUNTS
from tidemark.streaming import topics as S

TOPIC = "t.ACCOUNTS"
NOON = dt.datetime(2026, 3, 1, 12)


def change(op, ts, before=None, after=None):
    def image(row):
        return row and dict(zip(("ID", "NAME", "EMAIL"), row, strict=True))

    return json.dumps({"before": image(before), "after": image(after), "op": op, "ts_ms": ts})


FIRST = [change("c", 1, after=(1, "Ada", None)), change("c", 2, after=(2, "Bo", "bo@x")), None, '{"before": nul', "[1]"]
SECOND = [change("u", 4, (1, "Ada", None), (1, None, "a@x")), change("d", 5, (2, "Bo", "bo@x")), change("u", 3, after=(2, "late", None))]


def land(spark, path, values, offset):
    rows = [(None, v and v.encode(), TOPIC, 0, offset + i, NOON, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, S.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def in_two_runs(spark, tmp_path, job):
    path = str(tmp_path / "records")
    for values, offset in ((FIRST, 0), (SECOND, 10)):
        land(spark, path, values, offset)
        queries = job(S.stream_records(spark, path), str(tmp_path / "out"), str(tmp_path / "ck"))
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return str(tmp_path / "out")


def offsets(df):
    return sorted(r["offset"] for r in df.select("offset").collect())


def test_changes_land_once_across_a_restart(spark, tmp_path):
    out = in_two_runs(spark, tmp_path, lambda r, o, c: S.land_changes(r, o, c, TOPIC, available_now=True, max_records=2))
    assert offsets(spark.read.parquet(f"{out}/{TOPIC}")) == [0, 1, 10, 11, 12]
    assert offsets(spark.read.parquet(f"{out}/quarantine")) == [3, 4]
    assert (tmp_path / "out" / TOPIC / "year=2026" / "month=03" / "day=01" / "hour=12").is_dir()


def test_account_tables_follow_the_log_order(spark, tmp_path):
    out = in_two_runs(spark, tmp_path, lambda r, o, c: S.maintain_account_tables(r, o, c, TOPIC, available_now=True, compact_every=2))
    rows = {name: sorted(tuple(r) for r in S.read_account_table(spark, out, name).select("id", "name", "email", "last_op", "last_ts").collect()) for name in S.ACCOUNT_TABLES}
    ada, bo = (1, "Ada", "a@x", "u", 4), (2, "late", "bo@x", "u", 3)
    assert rows == {"accounts_current": [ada, bo], "accounts_live": [ada, bo], "accounts_deleted": []}


def test_replicas_follow_the_change_time(spark, tmp_path):
    out = in_two_runs(spark, tmp_path, lambda r, o, c: S.replicate_topics(r, o, c, {TOPIC: (ACCOUNTS, ACCOUNT_IMAGE)}, available_now=True))
    rows = read_versioned(CommitStore(spark, f"{out}/{TOPIC}")).select("id", "name", "email", "last_ts").collect()
    assert [tuple(r) for r in rows] == [(1, None, "a@x", 4)]
    counts = spark.read.parquet(f"{out}/lineage").select("run", "role", "rows").collect()
    assert sorted(map(tuple, counts)) == [(1, "input", 5), (1, "output", 2), (3, "input", 3), (3, "output", 2)]
