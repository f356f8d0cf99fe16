"""Batch runs: reruns, crash between the two writes, readable old commits, lineage, catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.jobs import catalog, reports
from tidemark.operators.sizing import keep_sized
from tidemark.plans import batch as B
from tidemark.session import new_work_dir
from tidemark.sinks.commits import compact
from tidemark.spec import CHANGE_LOG_SCHEMA
from tidemark.tables import load


def _store(spark, folder, policy):
    store = B.ReplicaStore(spark, new_work_dir(spark, "t-" + policy))
    stored = load(spark, folder, "replica_rows")
    seed = stored.select("id", "name", "email") if policy == "delete_insert" else B.collapse_stored(stored)
    store.seed(seed, load(spark, folder, "load_progress"), keyed=policy == "delete_insert")
    return store


def test_rerun_changes_nothing(spark, small):
    log = load(spark, small, "change_events")
    for policy in ("delete_insert", "upsert"):
        store = _store(spark, small, policy)
        first = B.replicate_batch(spark, log, store, policy=policy)
        assert first.applied and first.commit == 1
        before = spark_rows(B.read_replica(store, policy, include_deleted=True))
        again = B.replicate_batch(spark, log, store, policy=policy)
        assert not again.applied and again.mark == first.mark
        assert spark_rows(B.read_replica(store, policy, include_deleted=True)) == before


def test_crash_between_data_and_mark_loses_nothing(spark, small):
    log = load(spark, small, "change_events")
    clean = _store(spark, small, "delete_insert")
    B.replicate_batch(spark, log, clean)
    crashed = _store(spark, small, "delete_insert")
    # the data commit was written but the run died before storing its mark
    prev = crashed.replica.read_commit(0)
    crashed.replica.write(prev.limit(3), 1, snapshot=True)
    retry = B.replicate_batch(spark, log, crashed)
    assert retry.commit == 1
    assert spark_rows(B.read_replica(crashed, "delete_insert")) == spark_rows(B.read_replica(clean, "delete_insert"))


def test_stored_mark_is_per_table_and_real(spark, small):
    store = _store(spark, small, "delete_insert")
    res = B.replicate_batch(spark, load(spark, small, "change_events"), store)
    prog = {(r["table_name"], r["last_ts"]) for r in store.progress_at().collect()}
    assert ("accounts", res.mark) in prog and res.mark > 0
    assert any(t == "ACCOUNTS " for t, _ in prog)
    assert sum(1 for t, _ in prog if t == "accounts") == 1


def test_batch_runs_record_lineage_once(spark, small):
    store = B.ReplicaStore(spark, new_work_dir(spark, "lineage-runs"))
    store.seed(B.collapse_stored(load(spark, small, "replica_rows")), load(spark, small, "load_progress"))
    log = load(spark, small, "change_events")
    run = B.replicate_batch(spark, log, store, policy="upsert", lookback_ms=None)
    assert not B.replicate_batch(spark, log, store, policy="upsert", lookback_ms=None).applied
    assert store.lineage.commits() == [run.commit]
    rows = {(r["role"], r["dataset"]): r["rows"] for r in store.lineage.read_commit().collect()}
    assert rows[("input", "log")] == log.count()
    assert rows[("output", "replica")] == store.replica.read_commit(run.commit).count()


def test_rebuild_derived_is_repeatable(spark, small):
    a = {r["table_name"]: r["rows"] for r in catalog.rebuild_derived_tables(spark, small).collect()}
    b = {r["table_name"]: r["rows"] for r in catalog.rebuild_derived_tables(spark, small).collect()}
    assert a == b
    cur = spark.table(catalog.CURRENT_TABLE)
    assert a["accounts_live"] + a["accounts_deleted"] == cur.where("last_op in ('c', 'u', 'd')").count()


def test_describe_lists_the_replica(spark, small):
    rows = catalog.describe_table(spark, small).collect()
    rep = [r for r in rows if r["table_name"] == "accounts_replica"]
    assert rep and rep[0]["location"]


def test_approximate_reports_within_bounds(spark, medium):
    import duckdb

    con = duckdb.connect()
    ce = f"read_parquet('{medium}/change_events.parquet')"
    exact = dict(con.execute(f"""SELECT strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d'), COUNT(DISTINCT COALESCE(CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END, NULL))
        FROM {ce} WHERE (CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END) IS NOT NULL GROUP BY 1""").fetchall())
    for r in reports.distinct_changed_keys_daily_approx(spark, medium).collect():
        e = exact[r["day"]]
        assert abs(r["keys_approx"] - e) <= (2 if e < 40 else 0.05 * e)
    lat = con.execute(f"""SELECT year, month, day, list(lat ORDER BY lat) FROM (SELECT DISTINCT ON (seq) year, month, day,
        epoch_us(record_ts) // 1000 - ts_ms AS lat FROM {ce}) GROUP BY ALL""").fetchall()
    by_day = {(y, m, d): v for y, m, d, v in lat}
    import math

    for r in reports.capture_latency_quantiles_approx(spark, medium).collect():
        v = by_day[(r["year"], r["month"], r["day"])]
        n = len(v)
        assert r["changes"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_batch_cli_reruns_cleanly(spark, small, tmp_path, capsys):
    from tidemark import cli

    args = ["batch", "--log", f"{small}/change_events.parquet", "--store", str(tmp_path / "s"), "--policy", "upsert"]
    cli.main(args)
    cli.main(args)
    out = capsys.readouterr().out.strip().splitlines()
    assert out[0].startswith("commit=1 ") and out[1].startswith("commit=None ")


def test_compaction_keeps_results_and_later_runs(spark, small):
    log = load(spark, small, "change_events")
    for policy in ("delete_insert", "upsert"):
        early = log.where(F.col("day") <= 20)
        plain, compacted = _store(spark, small, policy), _store(spark, small, policy)
        for store in (plain, compacted):
            B.replicate_batch(spark, early, store, policy=policy)
        n = compacted.compact(policy)
        assert n == 2 and compacted.replica.is_snapshot(n) and compacted.deltas_since_snapshot() == 0
        assert spark_rows(B.read_replica(compacted, policy, include_deleted=True)) == spark_rows(B.read_replica(plain, policy, include_deleted=True))
        for store in (plain, compacted):
            B.replicate_batch(spark, log, store, policy=policy)
        assert spark_rows(B.read_replica(compacted, policy, include_deleted=True)) == spark_rows(B.read_replica(plain, policy, include_deleted=True))


def _changes(spark, rows):
    """Account changes made up for the test, as (seq, account, op, change time, landing day)."""
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(seq, None, (account, "n", None), op, ts, at, 2026, 3, day, 0) for seq, account, op, ts, day in rows], CHANGE_LOG_SCHEMA)


def test_late_changes_meet_their_stored_versions(spark):
    store = B.ReplicaStore(spark, new_work_dir(spark, "late"))
    store.seed(spark.createDataFrame([(1, "n", None, 10, 1, False), (2, "n", None, 5, 2, False), (3, "n", None, None, None, False)], "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean"),
               spark.createDataFrame([], "table_name string, last_ts bigint, updated_at timestamp"))
    B.replicate_batch(spark, _changes(spark, [(3, 1, "d", 9, 1), (4, 2, "u", 7, 1), (5, 3, "u", 1, 1), (6, 4, "c", 11, 1), (0, 1, "u", 10, 1)]), store, policy="upsert", lookback_ms=None)
    assert sorted(r["id"] for r in store.replica.read_commit(1).collect()) == [2, 3, 4]
    assert {r["id"]: r["last_ts"] for r in B.read_replica(store, "upsert").collect()} == {1: 10, 2: 7, 3: 1, 4: 11}


def test_kept_results_have_partitions_for_their_size(spark):
    few = keep_sized(spark.range(100).groupBy(F.col("id") % 50).count())
    try:
        assert few.count() == 50 and few.rdd.getNumPartitions() == 1
    finally:
        few.unpersist()
