"""Incremental batch replication, rerunnable and crash-safe.

One run: read the stored high-water mark, take the log's changes after it
(minus an optional lookback), reduce them to one winner per key, apply them
to the replica's previous commit, write the new replica commit, and only
then store the new mark.  A crash between the two writes makes the retry
recompute the same commit from the same predecessor, so no change is lost
and none is applied twice.  A rerun after success sees an empty increment
and writes nothing.

Policies (see ``tidemark.operators.apply``):

* ``delete_insert`` keeps the classic delete-then-insert result, including
  its duplicates; each commit holds the complete rows of the keys it changed.
* ``upsert`` writes only the winners that beat the stored version of their key; the replica at
  a commit is the newest version per key over the commits up to it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import apply as A
from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.operators import watermark as WM
from tidemark.operators.sizing import broadcast_if_small, keep_sized, local_if_small
from tidemark.plans.catalog import table_location
from tidemark.sinks.commits import CommitStore, as_keyed_rows, keyed_delta, read_keyed, read_versioned, same_path
from tidemark.sources.change_log import read_log_after
from tidemark.spec import ACCOUNTS, TableSpec

PROGRESS_COLUMNS = ("table_name", "last_ts", "updated_at")


@dataclass
class RunResult:
    commit: int | None
    mark: int
    applied: bool


class ReplicaStore:
    """A replica, its progress table and the lineage of its runs, each a :class:`CommitStore`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.replica = CommitStore(spark, f"{self.root}/replica")
        self.progress = CommitStore(spark, f"{self.root}/progress")
        self.lineage = CommitStore(spark, f"{self.root}/lineage")
        self.tables: dict[str, tuple[CommitStore, set[int]]] = {}

    def seed(self, replica: DataFrame, progress: DataFrame, keyed: bool = False) -> None:
        """Commit 0 of both tables, if the store is new."""
        if self.progress.latest() is None:
            self.replica.write(as_keyed_rows(replica) if keyed else replica, 0, snapshot=True)
            self.progress.write(progress.select(*PROGRESS_COLUMNS), 0, snapshot=True)

    def progress_at(self, n: int | None = None) -> DataFrame:
        return self.progress.read_commit(n)

    def deltas_since_snapshot(self) -> int:
        """Commits written after the newest snapshot commit."""
        done = self.replica.commits()
        snaps = [c for c in done if self.replica.is_snapshot(c)]
        return len([c for c in done if not snaps or c > snaps[-1]])

    def compact(self, policy: str) -> int:
        """Fold the replica's deltas into a snapshot commit, keeping both tables in step.

        Writes replica commit ``n + 1`` as the table at ``n`` and progress
        commit ``n + 1`` equal to progress ``n``; readers then skip older
        deltas.  A crash between the two writes is repaired by the next run,
        which rewrites replica ``n + 1`` from progress ``n``.
        """
        n = self.progress.latest()
        kind = "keyed" if policy == "delete_insert" else "versioned"
        if kind == "keyed":
            state = as_keyed_rows(read_keyed(self.replica, n))
        else:
            state = read_versioned(self.replica, n, include_deleted=True)
        self.replica.write(state, n + 1, snapshot=True)
        self.progress.write(self.progress_at(n), n + 1, snapshot=True)
        self.sync_catalog()
        return n + 1

    def register(self, database: str, table: str) -> None:
        """Create the database and the replica and progress tables in the catalog if absent.

        The tables are external Parquet tables over the commit folders; the
        ``commit`` column tells commits apart.  Readers wanting the current
        replica use the serving view or :func:`read_replica`.  Names that
        belong to another store move to this one; its files stay.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, st in ((f"{table}_replica_commits", self.replica), (f"{table}_progress_commits", self.progress)):
            known = f"`{database}`.`{name}`"
            if self.spark.catalog.tableExists(known) and not same_path(self.spark, table_location(self.spark, known), st.root):
                self.spark.sql(f"DROP TABLE {known}")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {known} USING parquet LOCATION '{st.root}'")
            self.tables[known] = st, set()
        self.sync_catalog()

    def sync_catalog(self) -> None:
        """Let the registered tables see every finished commit, and no unfinished one."""
        for name, (store, seen) in self.tables.items():
            new = [n for n in store.commits() if n not in seen]
            if new:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION (commit={n})" for n in new))
                seen.update(new)

    def record_lineage(self, n: int, taken: int, written: int, progress: int) -> None:
        """Rows that the run of commit ``n`` read and wrote, by dataset; a repeated run rewrites its own."""
        counts = [("input", "log", taken), ("output", "replica", written), ("output", "progress", progress)]
        rows = F.array(*[F.struct(F.lit(role).alias("role"), F.lit(name).alias("dataset"), F.lit(n).cast("bigint").alias("rows")) for role, name, n in counts])
        self.lineage.write(self.spark.range(1).coalesce(1).select(F.inline(rows)), n)


def collapse_stored(stored: DataFrame, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """Stored replica rows as upsert state: one row per key, ``deleted`` false.

    Duplicate keys keep the row with the greatest (last_ts, last_seq,
    last_updated), nulls lowest.
    """
    return A.upsert(stored, None, spec)


def _progress_update(progress: DataFrame, table: str, mark: int) -> DataFrame:
    """Progress rows with ``table``'s rows replaced by one row holding ``mark``, stamped now."""
    new = progress.sparkSession.range(1).select(F.lit(mark).cast("bigint").alias("last_ts"))
    return WM.upsert_watermark(progress, table, new, stamp="updated_at")


def replicate_batch(
    spark: SparkSession,
    log: DataFrame,
    store: ReplicaStore,
    table: str = "accounts",
    policy: str = "delete_insert",
    lookback_ms: int | None = 0,
    spec: TableSpec = ACCOUNTS,
    observations: dict | None = None,
    ops: tuple[str, ...] | None = None,
) -> RunResult:
    """One incremental run; returns the commit written (None if nothing to do).

    A ``lookback_ms`` of None takes the whole log given, as when it holds just
    the rows that landed since the last run.  ``ops`` limits an upsert run to
    changes with these operations.  The run's row counts go to
    ``store.lineage`` before its mark is stored, so every run that counts has them.
    """
    n = store.progress.latest()
    progress = store.progress_at(n)
    mark = WM.stored_watermark(progress, table)
    read, written = Observation(), Observation()
    if policy == "delete_insert":
        taken = E.since(log, mark).observe(read, F.count(F.lit(1)).alias("rows"))
        inc = E.drop_invalid(E.flatten(taken, spec, "coalesce"), spec, require_op=False)
    elif policy == "upsert":
        taken = (log if lookback_ms is None else E.since(log, mark - lookback_ms)).observe(read, F.count(F.lit(1)).alias("rows"))
        inc = E.drop_invalid(E.flatten(E.only_ops(taken, ops) if ops else taken, spec, "row"), spec, require_op=True)
    else:
        raise ValueError(f"unknown policy {policy!r}")
    # the run's winners feed the mark, the key check and the write: compute them once
    # (the rows read and written are counted on the way, by the jobs that run anyway)
    winners = keep_sized(L.latest_per_key(inc, spec))
    try:
        got = winners.agg(F.max("ts_ms").alias("max_ts"), F.count(F.lit(1)).alias("keys")).first()
        if got["keys"] == 0:
            return RunResult(None, mark, False)
        if policy == "delete_insert":
            touched = winners.where(F.col("op").isin("c", "u", "d")).select(*spec.key)
            current = read_keyed(store.replica, n, spec, only_keys=broadcast_if_small(touched))
            emptied = winners.where(F.col("op") == "d").select(*spec.key)
            after = A.delete_insert(current, winners, spec)
            delta = keyed_delta(after, touched, spec, emptied=emptied)
        else:
            # changes made after all that is stored are newer without a look at it
            newest = store.replica.read_upto(n).agg(F.max("last_ts")).first()[0]
            late = winners.where(F.col("ts_ms").isNull() | (F.col("ts_ms") <= F.lit(newest).cast("bigint")))
            stored = read_versioned(store.replica, n, spec, include_deleted=True, only_keys=broadcast_if_small(late.select(*spec.key)))
            stored = stored.select(*spec.key, F.struct("last_ts", "last_seq").alias("_stored"))
            newer = F.coalesce(F.struct("ts_ms", "seq") > F.col("_stored"), F.lit(True))
            delta = winners.join(stored, list(spec.key), "left").where(newer).select(
                *spec.columns, F.col("ts_ms").alias("last_ts"), F.col("seq").alias("last_seq"), (F.col("op") == "d").alias("deleted")
            )
            if (got["max_ts"] is None or got["max_ts"] <= mark) and delta.isEmpty():
                return RunResult(None, mark, False)
        store.replica.write(delta.observe(written, F.count(F.lit(1)).alias("rows")), n + 1)
    finally:
        winners.unpersist()
    new_mark = max(mark, int(got["max_ts"])) if got["max_ts"] is not None else mark
    new_progress = _progress_update(progress, table, new_mark)
    store.record_lineage(n + 1, read.get["rows"], written.get["rows"], new_progress.count())
    store.progress.write(new_progress, n + 1, snapshot=True)
    store.sync_catalog()
    if observations is not None:
        observations["winners"] = got.asDict()
    return RunResult(n + 1, new_mark, True)


def replicate_landed(spark: SparkSession, path: str, store: ReplicaStore, table: str = "accounts", policy: str = "upsert", lookback_ms: int = 0, **options) -> RunResult:
    """One incremental run over a landed log that opens only files with changes after the stored mark, less the lookback.

    What the files hold is noted under the store's root, so every file is
    looked into once, whichever run comes first.
    """
    mark = WM.stored_watermark(store.progress_at(), table)
    log = read_log_after(spark, path, mark - lookback_ms, CommitStore(spark, f"{store.root}/log-files"))
    return replicate_batch(spark, log, store, table, policy, lookback_ms, **options)


def read_replica(store: ReplicaStore, policy: str, commit: int | None = None, include_deleted: bool = False) -> DataFrame:
    """The replica at a commit (default: newest committed)."""
    if policy == "delete_insert":
        return read_keyed(store.replica, commit)
    return read_versioned(store.replica, commit, include_deleted=include_deleted)


def hourly_runs(
    target: DataFrame, log: DataFrame, mark: int, spec: TableSpec = ACCOUNTS
) -> tuple[DataFrame, DataFrame]:
    """Delete-then-insert runs, one per landing hour in order, computed as one plan.

    A run at hour ``h`` takes the keyed rows landed up to ``h`` with
    ``ts_ms`` above the mark left by the previous run, and moves the mark to
    the greatest ``ts_ms`` it took.  Because a mark only grows, that mark is
    the greater of the starting mark and the greatest ``ts_ms`` landed before
    ``h``; rows at or below it are never applied.  Returns the final replica
    and the per-hour marks.
    """
    hour_key = (F.col("year") * 1_000_000 + F.col("month") * 10_000 + F.col("day") * 100 + F.col("hour")).cast("bigint")
    rows = E.flatten(log, spec, "coalesce", keep=("year", "month", "day", "hour"))
    rows = E.drop_invalid(rows, spec, require_op=False).withColumn("_hour", hour_key)
    per_hour = rows.groupBy("_hour").agg(F.max("ts_ms").alias("_hour_max"))
    # one row per landing hour: an unpartitioned running maximum over it is small
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_hour.select(
        "_hour",
        F.greatest(F.lit(int(mark)).cast("bigint"), F.coalesce(F.max("_hour_max").over(before), F.lit(int(mark)).cast("bigint"))).alias("_mark_before"),
        F.greatest(F.lit(int(mark)).cast("bigint"), F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, 0))).alias("_mark_after"),
    )
    marks = local_if_small(marks)
    taken = rows.join(marks.select("_hour", "_mark_before"), "_hour").where(F.col("ts_ms") > F.col("_mark_before"))
    winners = L.latest_per_key(taken, spec, partition_extra=("_hour",))
    return A.delete_insert(target, winners, spec, batch_col="_hour"), marks


def daily_commit_numbers(log: DataFrame) -> DataFrame:
    """Landing date and its commit number (days since the first landing day, plus one)."""
    day = F.make_date("year", "month", "day")
    first = log.agg(F.min(day).alias("d")).first()["d"]
    return F.datediff(day, F.lit(first)) + 1 if first is not None else F.lit(1)


def backfill_daily_upsert(
    store: CommitStore, stored: DataFrame | None, log: DataFrame, spec: TableSpec = ACCOUNTS
) -> list[int]:
    """Commit 0 = stored replica, commit n = upsert run over the rows landed on day n.

    All daily runs are computed in one job: per (day, key) the winning
    change, written as one delta folder per day.  Reading commit ``n`` then
    gives the replica after the first ``n`` daily runs.  Without ``stored``
    the replica starts empty and there is no commit 0.
    """
    if stored is not None:
        store.write(collapse_stored(stored, spec), 0, snapshot=True)
    commit_of = daily_commit_numbers(log)
    flat = log.select(
        *[E.image_value(spec, c, "row").alias(c) for c in spec.columns], "seq", "op", "ts_ms", commit_of.alias("_commit")
    )
    flat = E.drop_invalid(flat, spec, require_op=True)
    winners = L.latest_per_key(flat, spec, partition_extra=("_commit",))
    delta = winners.select(
        *spec.columns,
        F.col("ts_ms").alias("last_ts"),
        F.col("seq").alias("last_seq"),
        (F.col("op") == "d").alias("deleted"),
        "_commit",
    )
    return store.write_many(delta, "_commit")


def run_id(prefix: str = "run") -> str:
    return f"{prefix}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"
