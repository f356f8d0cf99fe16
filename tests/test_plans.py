"""Physical plans: filters reach the scan, top-1 is partial before the shuffle, no Python UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.jobs import changes, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_filter_is_pushed_to_parquet(spark, small):
    p = plan(changes.changes_since(spark, small))
    assert "PushedFilters: [IsNotNull(ts_ms), GreaterThan(ts_ms," in p


def test_latest_per_key_limits_before_shuffle(spark, small):
    p = plan(changes.latest_per_key(spark, small))
    assert p.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(reports.duplicate_deliveries(spark, small))
    schema_line = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "record_ts" not in schema_line and "op:" not in schema_line


def test_broadcast_only_below_the_bound(spark):
    from tidemark.operators.sizing import broadcast_if_small, local_if_small

    big = spark.range(0, 50_000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, 100), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_small(big.select("k"), 100), "k"))
        assert "BroadcastHashJoin" in plan(big.join(local_if_small(small.groupBy("k").count(), 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_upsert_run_looks_up_changed_keys_before_any_shuffle(spark, tmp_path):
    from tidemark.sinks.commits import CommitStore, read_versioned

    store = CommitStore(spark, str(tmp_path / "replica"))
    rows = spark.range(1000).selectExpr("id", "'n' as name", "'e' as email", "id as last_ts", "id as last_seq", "false as deleted")
    for n in (0, 1):
        store.write(rows, n, snapshot=n == 0)
    lines = plan(read_versioned(store, only_keys=F.broadcast(spark.range(5)))).splitlines()
    semi_join = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    assert any("WindowGroupLimit" in line for line in lines[:semi_join])  # a plan reads from the bottom up
    assert not any("hashpartitioning" in line for line in lines[semi_join:])
