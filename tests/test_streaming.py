"""Streaming jobs on the golden log landed as one file per batch."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from golden import EXPECTED_BY_OFFSET, EXPECTED_STRICT, EXPECTED_UPSERT, golden_log
from tidemark.sinks.commits import CommitStore, as_keyed_rows, read_keyed, read_versioned
from tidemark.sources.change_log import stream_log
from tidemark.spec import STREAM_LOG_SCHEMA
from tidemark.streaming import current_state as CS
from tidemark.streaming import replicate as R

STREAM_COLUMNS = [f.name for f in STREAM_LOG_SCHEMA.fields]


def _files(root):
    return {os.path.join(d, n) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def land(spark, root, batches):
    """Write the chosen golden batches as files with increasing modification times."""
    log = golden_log(spark).select(*STREAM_COLUMNS)
    for b in batches:
        before = _files(root)
        log.where(F.col("hour") == b).coalesce(1).write.mode("append").partitionBy("year", "month", "day").parquet(str(root))
        for f in _files(root) - before:
            os.utime(f, (1_700_000_000 + b, 1_700_000_000 + b))


def run(spark, src, target, ck, policy):
    q = R.replicate_stream(stream_log(spark, str(src), STREAM_LOG_SCHEMA, max_files=1), str(target), str(ck), policy, available_now=True)
    q.awaitTermination()


def test_upsert_stream_with_restart(spark, tmp_path):
    src, target, ck = tmp_path / "log", tmp_path / "replica", tmp_path / "ck"
    land(spark, src, [0, 1])
    run(spark, src, target, ck, "upsert")
    land(spark, src, [2, 3])
    run(spark, src, target, ck, "upsert")
    state = read_versioned(CommitStore(spark, str(target)), include_deleted=True)
    assert {r["id"]: r["name"] for r in state.where("not deleted").collect()} == EXPECTED_UPSERT
    assert {r["id"] for r in state.where("deleted").collect()} == {412}


def test_strict_merge_stream(spark, tmp_path):
    src, target, ck = tmp_path / "log", tmp_path / "replica", tmp_path / "ck"
    store = CommitStore(spark, str(target))
    store.write(as_keyed_rows(spark.createDataFrame([], "id bigint, name string, email string, last_updated timestamp")), 0, snapshot=True)
    land(spark, src, [0, 1, 2, 3])
    run(spark, src, target, ck, "strict_merge")
    got = defaultdict(list)
    for r in read_keyed(store).collect():
        got[r["id"]].append(r["name"])
    assert dict(got) == EXPECTED_STRICT
    assert len(store.commits()) == 5


def test_current_state_stream(spark, tmp_path):
    src, target, ck = tmp_path / "log", tmp_path / "current", tmp_path / "ck"
    land(spark, src, [0, 1, 2, 3])
    q = CS.current_state_stream(stream_log(spark, str(src), STREAM_LOG_SCHEMA, max_files=1), str(target), str(ck), available_now=True)
    q.awaitTermination()
    current = CS.read_current(CommitStore(spark, str(target)))
    assert {r["id"]: (r["name"], r["last_op"], r["last_ts"]) for r in current.collect()} == EXPECTED_BY_OFFSET
    assert {r["id"] for r in CS.deleted_rows(current).collect()} == {412}


def test_strict_merge_replayed_batch_rewrites_same_commit(spark, tmp_path):
    src, target, ck = tmp_path / "log", tmp_path / "replica", tmp_path / "ck"
    store = CommitStore(spark, str(target))
    store.write(as_keyed_rows(spark.createDataFrame([], "id bigint, name string, email string, last_updated timestamp")), 0, snapshot=True)
    land(spark, src, [0, 1, 2, 3])
    run(spark, src, target, ck, "strict_merge")
    # the last micro-batch wrote its commit, then the run stopped before the checkpoint commit
    commits = ck / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    crc = commits / f".{last}.crc"
    if crc.exists():
        crc.unlink()
    run(spark, src, target, ck, "strict_merge")
    got = defaultdict(list)
    for r in read_keyed(store).collect():
        got[r["id"]].append(r["name"])
    assert dict(got) == EXPECTED_STRICT
    assert len(store.commits()) == 5


def test_stream_cli_applies_and_resumes(spark, tmp_path):
    from tidemark import cli

    src, store, ck = tmp_path / "log", tmp_path / "store", tmp_path / "ck"
    land(spark, src, [0, 1])
    args = ["stream", "--log", str(src), "--store", str(store), "--checkpoint", str(ck), "--policy", "upsert", "--max-files", "1", "--available-now"]
    cli.main(args)
    land(spark, src, [2, 3])
    cli.main(args)
    state = read_versioned(CommitStore(spark, str(store / "replica")), include_deleted=True)
    assert {r["id"]: r["name"] for r in state.where("not deleted").collect()} == EXPECTED_UPSERT
