"""Property tests: upsert ignores batching, order and redelivery; extract diffs rebuild extracts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import apply as A
from tidemark.sources import snapshots as SN
from tidemark.spec import TableSpec

CHANGE_SCHEMA = "id bigint, name string, email string, op string, ts_ms bigint, seq bigint"
STATE_SCHEMA = "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean"

changes_st = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["c", "u", "d", "r"]), st.integers(0, 20), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=25,
)


def _rows(raw):
    # seq is the position in the log, so every change is distinct
    return [(k, name, None, op, ts, i) for i, (k, op, ts, name) in enumerate(raw)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=changes_st, cuts=st.lists(st.integers(0, 25), max_size=4), rev=st.booleans())
def test_upsert_is_batching_and_order_free(spark, raw, cuts, rev):
    rows = _rows(raw)
    empty = spark.createDataFrame([], STATE_SCHEMA)
    once = sorted(A.upsert(empty, spark.createDataFrame(rows, CHANGE_SCHEMA)).collect())
    order = list(reversed(rows)) if rev else rows
    bounds = sorted({0, len(order), *[c % (len(order) + 1) for c in cuts]})
    state = empty
    for a, b in zip(bounds, bounds[1:]):
        part = order[a:b] + order[a:b][:1]  # the first change of each batch is delivered twice
        state = spark.createDataFrame(A.upsert(state, spark.createDataFrame(part, CHANGE_SCHEMA)).collect(), STATE_SCHEMA)
    assert sorted(state.collect()) == once


ROW_SPEC = TableSpec(key=("k",), payload=("v", "tags"))
# an extract is known only through its rows, so each one holds at least one
rows_st = st.dictionaries(
    st.integers(1, 8),
    st.tuples(st.sampled_from(["x", "X", " x", None]), st.sampled_from([None, [], ["a"], ["a", "b"], ["b", "a"]])),
    min_size=1,
    max_size=8,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=rows_st, new=rows_st)
def test_diff_applied_to_older_gives_newer(spark, old, new):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(1, k, v, tg, t1) for k, (v, tg) in old.items()] + [(2, k, v, tg, t2) for k, (v, tg) in new.items()]
    ex = spark.createDataFrame(data, "snap_id int, k bigint, v string, tags array<string>, taken_at timestamp")
    state = {k: (v, tuple(tg) if tg is not None else None) for k, (v, tg) in old.items()}
    for e in SN.snapshot_diff(ex, ROW_SPEC).collect():
        if e["op"] == "d":
            del state[e["k"]]
        else:
            tg = e["after"]["tags"]
            state[e["k"]] = (e["after"]["v"], tuple(tg) if tg is not None else None)
    assert state == {k: (v, tuple(tg) if tg is not None else None) for k, (v, tg) in new.items()}
    unchanged = {k for k in old if k in new and old[k] == new[k]}
    assert not unchanged & {e["k"] for e in SN.snapshot_diff(ex, ROW_SPEC).where(F.col("op").isNotNull()).collect()}
