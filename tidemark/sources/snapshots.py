"""Capture from full extracts of a source table.

``initial_snapshot`` emits every row of one extract as an ``r`` event, the
way capture starts before it streams changes.  ``snapshot_diff`` derives
``c``/``u``/``d`` events by a full outer join of consecutive extracts on the
key; changes between two extracts collapse into one event per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import epoch_millis
from tidemark.operators.sizing import local_if_small
from tidemark.spec import CONTACTS, TableSpec


def _row(prefix: str, spec: TableSpec) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in spec.columns])


def initial_snapshot(rows: DataFrame, spec: TableSpec = CONTACTS, time_col: str = "taken_at") -> DataFrame:
    """One ``r`` event per source row: before null, after the whole row."""
    after = F.struct(*[F.col(c) for c in spec.columns])
    out = rows.select(
        *[F.col(k) for k in spec.key],
        F.lit("r").alias("op"),
        epoch_millis(time_col).alias("ts_ms"),
        after.alias("after"),
    )
    # a null image of the same struct type as ``after``
    return out.withColumn("before", F.when(F.lit(False), F.col("after"))).select(
        *spec.key, "op", "ts_ms", "before", "after"
    )


def extract_pairs(extracts: DataFrame, snap_col: str = "snap_id", time_col: str = "taken_at") -> DataFrame:
    """Consecutive extracts: ``snap_id, next_snap, next_taken_at`` (one row per extract)."""
    per_snap = extracts.groupBy(snap_col).agg(F.max(time_col).alias("_taken"))
    # one row per extract, so an unpartitioned window over it is small
    w = Window.orderBy(snap_col)
    return per_snap.select(
        F.col(snap_col),
        F.lead(snap_col).over(w).alias("_next_snap"),
        F.lead("_taken").over(w).alias("_next_taken"),
    )


def row_digest(spec: TableSpec, seed: int) -> Column:
    """Hash of a row's columns in which nulls count, also within arrays; rows that differ in any column differ in it."""
    parts = []
    for c in spec.columns:
        whole = F.to_json(F.struct(c), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
        parts += [F.when(F.typeof(c).rlike("[<(]") & ~F.typeof(c).startswith("decimal"), whole), F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts)


def changed_ranges(extracts: DataFrame, pairs: DataFrame, key_range: Column, spec: TableSpec = CONTACTS, snap_col: str = "snap_id") -> DataFrame:
    """Key ranges whose rows differ between an extract and the next: ``from_snap``, ``_range``.

    A range is compared by its number of rows and two combined hashes of
    them, which do not depend on their order and are put together before the
    shuffle; so all that moves is one row for each task, extract and range.
    """
    combined = [F.count(F.lit(1)).alias("rows"), *[F.bit_xor(row_digest(spec, seed)).alias(f"h{seed}") for seed in (1, 2)]]
    digests = extracts.groupBy(snap_col, key_range.alias("_range")).agg(*combined).select(snap_col, "_range", F.struct("rows", "h1", "h2").alias("digest"))
    # every digest stands for the older extract of one pair and for the newer of another
    older = digests.join(pairs, snap_col).select(F.col(snap_col).alias("from_snap"), "_range", F.col("digest").alias("old"), F.lit(None).cast(digests.schema["digest"].dataType).alias("new"))
    newer = digests.join(pairs.select(F.col(snap_col).alias("from_snap"), F.col("_next_snap").alias(snap_col)), snap_col)
    both = older.unionByName(newer.select("from_snap", "_range", F.lit(None).cast(digests.schema["digest"].dataType).alias("old"), F.col("digest").alias("new")))
    return both.groupBy("from_snap", "_range").agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new"))).select("from_snap", "_range")


def snapshot_diff(
    extracts: DataFrame, spec: TableSpec = CONTACTS, snap_col: str = "snap_id", time_col: str = "taken_at", key_range: Column | None = None
) -> DataFrame:
    """Change events between each extract and the next one, on the spec's key.

    Columns: ``from_snap, to_snap, <key>, op, ts_ms, before, after``.  Null
    equals null, arrays compare in order, decimals by value; rows equal in
    every column give no event.

    With ``key_range``, an expression over the key that puts rows into
    ranges, digests of the ranges are compared first and only the rows of
    differing ranges are joined.  That takes a second scan and saves the
    shuffle of all that stayed as it was.
    """
    keys = list(spec.key)
    pairs = local_if_small(extract_pairs(extracts, snap_col, time_col).where(F.col("_next_snap").isNotNull()))
    older = extracts.join(pairs, snap_col).select(
        F.col(snap_col).alias("from_snap"),
        F.col("_next_snap").alias("to_snap"),
        F.col("_next_taken").alias("_to_taken"),
        *[F.col(c).alias(f"o_{c}") for c in spec.columns],
        *[F.col(k) for k in keys],
    )
    newer = extracts.join(pairs.select(F.col(snap_col).alias("from_snap"), F.col("_next_snap").alias(snap_col)), snap_col).select(
        "from_snap",
        F.col(snap_col).alias("_n_snap"),
        F.col(time_col).alias("_n_taken"),
        *[F.col(c).alias(f"n_{c}") for c in spec.columns],
        *[F.col(k) for k in keys],
    )
    if key_range is not None:
        changed = local_if_small(changed_ranges(extracts, pairs, key_range, spec, snap_col))
        older, newer = (side.withColumn("_range", key_range).join(changed, ["from_snap", "_range"], "left_semi").drop("_range") for side in (older, newer))
    j = older.join(newer, ["from_snap", *keys], "full_outer")
    has_old = F.col(f"o_{keys[0]}").isNotNull()
    has_new = F.col(f"n_{keys[0]}").isNotNull()
    differs = None
    for c in spec.columns:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else differs | d
    op = (
        F.when(has_old & has_new & differs, F.lit("u"))
        .when(has_new & ~has_old, F.lit("c"))
        .when(has_old & ~has_new, F.lit("d"))
    )
    old_row, new_row = _row("o_", spec), _row("n_", spec)
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(
        "from_snap",
        F.coalesce(F.col("to_snap"), F.col("_n_snap")).alias("to_snap"),
        *keys,
        "op",
        epoch_millis(F.coalesce(F.col("_to_taken"), F.col("_n_taken"))).alias("ts_ms"),
        F.when(has_old, old_row).alias("before"),
        F.when(has_new, new_row).alias("after"),
    )


def capture_events(
    extracts: DataFrame, spec: TableSpec = CONTACTS, snap_col: str = "snap_id", time_col: str = "taken_at"
) -> DataFrame:
    """The full capture: ``r`` events of the first extract, then the diffs of every later one.

    Snapshot events carry the first extract's time, diff events the newer
    extract's time, so ordering by ``ts_ms`` puts the snapshot first.
    """
    first_snap = extracts.agg(F.min(snap_col).alias("s")).first()["s"]
    snap = initial_snapshot(extracts.where(F.col(snap_col) == F.lit(first_snap)), spec, time_col)
    diff = snapshot_diff(extracts, spec, snap_col, time_col).drop("from_snap", "to_snap")
    return snap.unionByName(diff)


def read_source_table(
    spark,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    fetch_size: int = 100_000,
    properties: dict | None = None,
) -> DataFrame:
    """Read a source table over JDBC in ``partitions`` parallel key ranges.

    Each task reads one range of ``partition_column`` with ``fetch_size``
    rows per round trip, so a large table is extracted in parallel rather
    than by one connection.  Feed the result to :func:`initial_snapshot` or,
    for a later extract, to :func:`snapshot_diff`.
    """
    props = {"fetchsize": str(int(fetch_size)), **(properties or {})}
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower), upperBound=int(upper), numPartitions=int(partitions), properties=props)
