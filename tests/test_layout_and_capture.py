"""File layouts round-trip, rolled files match a sequential cut, extract diffs rebuild the extract."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import norm
from tidemark.jobs import capture, topic
from tidemark.sources import snapshots as SN
from tidemark.spec import CONTACTS


def _ms(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def test_rolled_files_match_sequential_cut(spark, small):
    recs = [r for r in pq.read_table(f"{small}/topic_records.parquet").to_pylist() if r["value"] is not None]
    by = defaultdict(list)
    for r in recs:
        by[(r["topic"], r["partition"])].append(r)
    want = []
    for (tp, p), rs in by.items():
        cur = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            ms, hd = _ms(r["timestamp"]), r["timestamp"].astimezone(dt.timezone.utc).strftime("year=%Y/month=%m/day=%d/hour=%H")
            if cur is None or cur[2] != hd or cur[5] >= 500 or ms - cur[6] >= 30_000:
                cur = [tp, p, hd, r["offset"], r["offset"], 0, ms]
                want.append(cur)
            cur[4], cur[5] = r["offset"], cur[5] + 1
    got = sorted(tuple(r) for r in topic.land_rolled_files(spark, small).collect())
    assert got == sorted(tuple(w[:6]) for w in want)


def _rows(df, cols):
    return {tuple(r[c] for c in CONTACTS.key): norm(tuple(r[c] for c in cols)) for r in df.collect()}


def test_diff_events_rebuild_newer_extract(spark, medium):
    ex = spark.read.parquet(f"{medium}/contact_snapshots.parquet")
    events = SN.snapshot_diff(ex, CONTACTS).collect()
    cols = list(CONTACTS.columns)
    for a, b in [(1, 2), (2, 3)]:
        state = _rows(ex.where(F.col("snap_id") == a), cols)
        for e in events:
            if e["from_snap"] != a:
                continue
            k = (e["account_id"], e["contact_no"])
            if e["op"] == "d":
                del state[k]
            else:
                state[k] = norm(tuple(e["after"][c] for c in cols))
        assert state == _rows(ex.where(F.col("snap_id") == b), cols)


def test_capture_and_land_keeps_every_event(spark, small):
    back = capture.capture_and_land(spark, small)
    ex = spark.read.parquet(f"{small}/contact_snapshots.parquet")
    n_events = ex.where("snap_id = 1").count() + SN.snapshot_diff(ex, CONTACTS).count()
    assert back.count() == n_events
    assert back.where("year = '2026' and length(month) = 2 and length(hour) = 2").count() == n_events
    first_change = back.where("op <> 'r'").agg(F.min("ts_ms")).first()[0]
    assert back.where("op = 'r'").agg(F.max("ts_ms")).first()[0] < first_change
