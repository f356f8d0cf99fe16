"""The apply policies, as-of state and current-state table on the golden log."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from golden import (
    EXPECTED_AS_OF_2500,
    EXPECTED_BY_OFFSET,
    EXPECTED_DELETE_INSERT,
    EXPECTED_STRICT,
    EXPECTED_UPSERT,
    golden_log,
)
from tidemark.operators import apply as A
from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.plans import batch as B
from tidemark.spec import ACCOUNTS
from tidemark.streaming import current_state as CS
from tidemark.streaming.replicate import merge_batch

EMPTY_TARGET = "id bigint, name string, email string, last_updated timestamp"


def names(df, multi=False):
    out = defaultdict(list)
    for r in df.collect():
        out[r["id"]].append(r["name"])
    return {k: sorted(v, key=str) for k, v in out.items()} if multi else {k: v[0] for k, v in out.items()}


def test_upsert_policy(spark):
    log = golden_log(spark)
    changes = E.drop_invalid(E.flatten(log, ACCOUNTS, "row"), ACCOUNTS, require_op=True)
    stored = spark.createDataFrame([], "id bigint, name string, email string, last_ts bigint, last_seq bigint")
    state = A.upsert(stored, changes, ACCOUNTS)
    assert names(A.visible(state)) == EXPECTED_UPSERT
    deleted = {r["id"] for r in state.where("deleted").collect()}
    assert deleted == {412}


def test_strict_merge_by_landing_hour(spark):
    target = spark.createDataFrame([], EMPTY_TARGET)
    assert names(merge_batch(golden_log(spark), target), multi=True) == EXPECTED_STRICT


def test_delete_insert_hourly_runs(spark):
    target = spark.createDataFrame([], "id bigint, name string, email string")
    final, marks = B.hourly_runs(target, golden_log(spark), 0, ACCOUNTS)
    assert names(final, multi=True) == EXPECTED_DELETE_INSERT
    after = [r["_mark_after"] for r in marks.orderBy("_hour").collect()]
    assert after == [1000, 2500, 3500, 3500]


def test_state_as_of(spark):
    changes = E.flatten(E.before(golden_log(spark), 2500), ACCOUNTS)
    latest = L.latest_per_key(changes.where(F.col("id").isNotNull()), ACCOUNTS)
    assert names(latest.where(F.col("op").isin("r", "c", "u"))) == EXPECTED_AS_OF_2500


def test_latest_by_offset_and_views(spark):
    current = CS.current_state(golden_log(spark))
    got = {r["id"]: (r["name"], r["last_op"], r["last_ts"]) for r in current.collect()}
    assert got == EXPECTED_BY_OFFSET
    assert {r["id"] for r in CS.live_rows(current).collect()} == {411, 413, 415, 416, 417}
    assert {r["id"] for r in CS.deleted_rows(current).collect()} == {412}


def test_upsert_ignores_batching_and_redelivery(spark):
    log = golden_log(spark)
    changes = E.drop_invalid(E.flatten(log, ACCOUNTS, "row"), ACCOUNTS, require_op=True)
    stored = spark.createDataFrame([], "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean")
    once = sorted(A.upsert(stored, changes).collect())
    state = stored
    for seqs in ([18, 3, 12], [1, 2, 4, 5, 6], [7, 8, 9, 10, 11, 13, 14, 15, 17], [12, 6]):
        part = changes.where(F.col("seq").isin(seqs))
        state = spark.createDataFrame(A.upsert(state, part).collect(), state.schema)
    assert sorted(state.collect()) == once


def test_batch_run_equals_as_of_state_without_cutoff(spark):
    from tidemark.session import new_work_dir

    log = golden_log(spark)
    store = B.ReplicaStore(spark, new_work_dir(spark, "golden-batch"))
    store.seed(
        spark.createDataFrame([], "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean"),
        spark.createDataFrame([], "table_name string, last_ts bigint, updated_at timestamp"),
    )
    result = B.replicate_batch(spark, log, store, policy="upsert")
    assert result.mark == 3300  # greatest change time among keyed changes with an operation
    batch = names(B.read_replica(store, "upsert"))
    changes = E.flatten(E.before(log, 10**15), ACCOUNTS)
    latest = L.latest_per_key(changes.where(F.col("id").isNotNull() & F.col("op").isNotNull()), ACCOUNTS)
    as_of = names(latest.where(F.col("op").isin("r", "c", "u")))
    assert batch == as_of == EXPECTED_UPSERT
