"""Numbered commits of a table on plain Parquet.

Each run writes its output to ``<root>/commit=<n>/`` with an ordinary Spark
write.  A commit counts once its ``_SUCCESS`` marker exists.  A run always
derives commit ``n`` from commit ``n - 1`` and overwrites ``commit=<n>`` as a
whole, so a retry rewrites the same output instead of applying twice.

Snapshot commits hold the whole table; readers start from the newest
snapshot at or below the commit they read (directory pruning on ``commit``)
and every later commit is a delta.  Two kinds of delta:

* versioned deltas (the upsert policy) hold a run's per-key winners with
  their version; the table is the newest version per key;
* keyed deltas (the delete-then-insert and strict-merge policies, whose
  results depend on row multiplicity) hold, for every key a run touched, the
  key's complete set of rows, or one marker row when none is left; the table
  is, per key, the rows of the newest commit holding that key.

Either way a run writes in proportion to what it changed, not to the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key
from tidemark.spec import ACCOUNTS, TableSpec

COMMIT = "commit"
SNAPSHOT_MARKER = "_SNAPSHOT"
PRESENT = "_present"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def same_path(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two spellings name one folder (``/x`` and ``file:/x``)."""
    (fs, p, _), (_, q, _) = _fs(spark, a), _fs(spark, b)
    return bool(fs.makeQualified(p).equals(fs.makeQualified(q)))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    fs, p, _ = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def list_commits(spark: SparkSession, root: str) -> list[int]:
    """Committed commit numbers under ``root`` (those with ``_SUCCESS``), ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{COMMIT}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def first_stream_commit(spark: SparkSession, checkpoint: str, *roots: str) -> int:
    """Number from which a stream's commits count: above all commits of its tables when its checkpoint was new.

    The number is written into the checkpoint folder once, so a redelivered
    micro-batch always rewrites its own commit.
    """
    fs, p, jvm = _fs(spark, f"{checkpoint.rstrip('/')}/first_commit")
    if not fs.exists(p):
        done = [n for root in roots for n in list_commits(spark, root)]
        out = fs.create(p, True)
        out.writeLong(max(done, default=0) + 1)
        out.close()
    stored = fs.open(p)
    try:
        return int(stored.readLong())
    finally:
        stored.close()


def stream_commit(first: int, batch_id: int) -> int:
    """Commit number of a micro-batch; the number after it is left free for a compaction."""
    return first + 2 * int(batch_id)


class CommitStore:
    """A table stored as numbered commit folders under one root.

    With ``buckets``, a number and key columns, every commit is that many
    files, each with the rows of one hash bucket of the key.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: tuple[int, Sequence[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, n: int) -> str:
        return f"{self.root}/{COMMIT}={int(n)}"

    def commits(self) -> list[int]:
        return list_commits(self.spark, self.root)

    def latest(self) -> int | None:
        c = self.commits()
        return c[-1] if c else None

    def write(self, df: DataFrame, n: int, snapshot: bool = False, by: Sequence[str] = ()) -> int:
        """Write commit ``n`` as a whole (a retry overwrites the same folder), in folders of the columns ``by``."""
        if self.buckets:
            count, keys = self.buckets
            df = df.repartition(count, *keys).sortWithinPartitions(*keys)
        df.write.mode("overwrite").partitionBy(*by).parquet(self.path(n))
        if snapshot:
            self.mark(n, SNAPSHOT_MARKER)
        return n

    def write_many(self, df: DataFrame, commit_col: str = COMMIT) -> list[int]:
        """Write several commits in one job, one folder per value of ``commit_col``.

        Used to backfill a run of commits at once; each folder is marked
        committed after the job succeeds.
        """
        written = Observation()
        df = df.withColumnRenamed(commit_col, COMMIT).observe(written, F.collect_set(COMMIT).alias("commits"))
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(COMMIT).parquet(self.root)
        commits = sorted(map(int, written.get["commits"]))
        for n in commits:
            self.mark(n, "_SUCCESS")
        return commits

    def mark(self, n: int, marker: str) -> None:
        fs, p, jvm = _fs(self.spark, f"{self.path(n)}/{marker}")
        if not fs.exists(p):
            fs.create(p, True).close()

    def is_snapshot(self, n: int) -> bool:
        return exists(self.spark, f"{self.path(n)}/{SNAPSHOT_MARKER}")

    def read_commit(self, n: int | None = None) -> DataFrame:
        """One commit's own rows (a snapshot commit is the whole table)."""
        n = self.latest() if n is None else n
        if n is None:
            raise FileNotFoundError(f"no commit under {self.root}")
        return self.spark.read.parquet(self.path(n))

    def only_snapshot(self, n: int | None = None) -> int | None:
        """The commit number when the table at ``n`` is one snapshot commit with no delta after it."""
        done = [c for c in self.commits() if n is None or c <= n]
        if done and self.is_snapshot(done[-1]):
            return done[-1]
        return None

    def read_upto(self, n: int | None = None) -> DataFrame:
        """Rows of commits ``<= n`` from the newest snapshot commit on, with their ``commit``.

        Only the folders of finished commits are read, so reads stay
        proportional to the table plus the deltas since the last compaction,
        and a commit that is still being written is never seen.
        """
        done = [c for c in self.commits() if n is None or c <= n]
        if not done:
            raise FileNotFoundError(f"no commit under {self.root}")
        start = next((c for c in reversed(done) if self.is_snapshot(c)), done[0])
        return self.spark.read.option("basePath", self.root).parquet(*[self.path(c) for c in done if c >= start])


def _of_keys(rows: DataFrame, only_keys: DataFrame | None, spec: TableSpec) -> DataFrame:
    """Rows of some keys alone, found where the rows are read; all rows without ``only_keys``."""
    keys = list(spec.key)
    return rows if only_keys is None else rows.join(only_keys.select(*keys), keys, "left_semi")


def read_versioned(
    store: CommitStore, n: int | None = None, spec: TableSpec = ACCOUNTS, include_deleted: bool = False, only_keys: DataFrame | None = None
) -> DataFrame:
    """The upsert-maintained table at commit ``n``: latest version per key over commits ``<= n``.

    Of equal versions the one stored first stays.  ``only_keys`` restricts the
    read to some keys before any shuffle, which is how a run looks up just
    the rows it is about to change.
    """
    single = store.only_snapshot(n)
    if single is not None:
        # a snapshot holds one row per key already
        best = _of_keys(store.read_commit(single), only_keys, spec)
        return best if include_deleted else best.where(~F.col("deleted"))
    rows = _of_keys(store.read_upto(n), only_keys, spec).withColumn(COMMIT, -F.col(COMMIT))
    best = latest_per_key(rows, spec, order=("last_ts", "last_seq", COMMIT)).drop(COMMIT)
    return best if include_deleted else best.where(~F.col("deleted"))


def as_keyed_rows(rows: DataFrame) -> DataFrame:
    """Rows of a snapshot commit of a keyed table (all present)."""
    return rows.withColumn(PRESENT, F.lit(True))


def keyed_delta(
    after: DataFrame, touched: DataFrame, spec: TableSpec = ACCOUNTS, emptied: DataFrame | None = None
) -> DataFrame:
    """A keyed delta: the touched keys' rows after a change, and a marker for each key left empty.

    ``emptied`` lists the keys left without rows when the caller knows them
    (for example keys whose last change is a delete); otherwise they are
    found as touched keys missing from ``after``.
    """
    from tidemark.session import plain_unions

    plain_unions(after.sparkSession)
    keys = list(spec.key)
    if emptied is not None:
        gone = emptied.select(*keys)
    else:
        gone = touched.select(*keys).join(after.select(*keys), keys, "left_anti").distinct()
    markers = gone.withColumn(PRESENT, F.lit(False))
    return as_keyed_rows(after).unionByName(markers, allowMissingColumns=True)


def read_keyed(
    store: CommitStore, n: int | None = None, spec: TableSpec = ACCOUNTS, only_keys: DataFrame | None = None
) -> DataFrame:
    """A keyed table at commit ``n``: per key, the rows of the newest commit holding the key.

    ``only_keys`` restricts the read to some keys before any shuffle (a
    semi-join that Spark broadcasts when the key set is small), which is how
    a run reads just the rows it is about to change.
    """
    keys = list(spec.key)
    single = store.only_snapshot(n)
    if single is not None:
        return _of_keys(store.read_commit(single), only_keys, spec).where(F.col(PRESENT)).drop(PRESENT)
    rows = _of_keys(store.read_upto(n), only_keys, spec)
    newest = rows.withColumn("_newest", F.max(COMMIT).over(Window.partitionBy(*keys)))
    return newest.where((F.col(COMMIT) == F.col("_newest")) & F.col(PRESENT)).drop("_newest", COMMIT, PRESENT)


def read_newest_rows(store: CommitStore, n: int | None = None, spec: TableSpec = ACCOUNTS) -> DataFrame:
    """A table kept as per-key updates: the row from the newest commit per key."""
    return latest_per_key(store.read_upto(n), spec, order=(COMMIT,)).drop(COMMIT)


def compact_after(store: CommitStore, every: int | None, spec: TableSpec, kind: str) -> None:
    """Compact once ``every`` commits have followed the newest snapshot; never with ``every`` unset."""
    if not every:
        return
    done = store.commits()
    newest = next((c for c in reversed(done) if store.is_snapshot(c)), -1)
    if sum(c > newest for c in done) >= every:
        compact(store, spec, kind)


def compact(store: CommitStore, spec: TableSpec = ACCOUNTS, kind: str = "versioned") -> int:
    """Write the table as of the newest commit as a new snapshot commit.

    Readers then start from this commit and skip every older delta.
    ``kind`` is how the store is read: ``versioned`` (upsert),
    ``keyed`` (delete-then-insert, strict merge) or ``newest_row``
    (per-key update streams).
    """
    n = store.latest()
    if kind == "versioned":
        state = read_versioned(store, n, spec, include_deleted=True)
    elif kind == "keyed":
        state = as_keyed_rows(read_keyed(store, n, spec))
    else:
        state = read_newest_rows(store, n, spec)
    return store.write(state, (n or 0) + 1, snapshot=True)
