"""What readers of a commit store see while runs write, fail, repeat and compact."""

from __future__ import annotations

from tidemark.sinks.commits import CommitStore, compact, first_stream_commit, read_versioned, stream_commit

ROW = "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean"


def rows(spark, *versions):
    return spark.createDataFrame([(k, name, None, ts, 1, False) for k, name, ts in versions], ROW).coalesce(1)


def names(store):
    return sorted((r["id"], r["name"]) for r in read_versioned(store).collect())


def test_an_unfinished_commit_is_not_read(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path))
    store.write(rows(spark, (1, "a", 1)), 0)
    rows(spark, (1, "b", 2)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(store.path(1))
    assert names(store) == [(1, "a")]


def test_an_equal_version_keeps_the_stored_row(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path))
    store.write(rows(spark, (1, "a", 1), (2, "a", 1)), 0)
    store.write(rows(spark, (1, "b", 1), (2, "b", 2)), 1)
    assert names(store) == [(1, "a"), (2, "b")]


def test_streams_write_above_compactions(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path / "t"))
    store.write(rows(spark, (1, "a", 1)), 4)
    assert compact(store) == 5
    first = first_stream_commit(spark, str(tmp_path / "ck"), store.root)
    store.write(rows(spark, (1, "b", 2)), stream_commit(first, 0))
    snapshot = compact(store)
    assert first_stream_commit(spark, str(tmp_path / "ck"), store.root) == first
    store.write(rows(spark, (2, "c", 3)), stream_commit(first, 1))
    # the first micro-batch is delivered again, after the compaction that holds it
    store.write(rows(spark, (1, "b", 2)), stream_commit(first, 0))
    assert store.is_snapshot(snapshot)
    assert names(store) == [(1, "b"), (2, "c")]
