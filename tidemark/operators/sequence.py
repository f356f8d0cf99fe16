"""Per-key sequence operations that stay parallel on hot keys.

A window partitioned by the key alone sends all of a key's rows to one task;
one account holding a third of the log would then run in a single task.
These helpers split each key's ordered rows into chunks of the leading order
column (``chunk = floor(value / width)``), do the per-row work inside each
(key, chunk) window, and stitch chunk borders together from a small per-chunk
summary whose size is the number of chunks, not the number of rows.
A width of ``None`` means every key is known to fit one task and a plain
per-key window is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _with_chunk(rows: DataFrame, column: str, width: int | None) -> DataFrame:
    if width is None:
        return rows.withColumn(CHUNK, F.lit(0).cast("bigint"))
    return rows.withColumn(CHUNK, F.floor(F.col(column) / F.lit(int(width))).cast("bigint"))


def neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    width: int | None,
    prev: str | None = "_prev",
    next: str | None = "_next",
) -> DataFrame:
    """Add struct columns with the previous / next row of the same key.

    Rows are ordered by ``order`` (the first column also defines the chunks);
    each struct holds the order columns and ``carry``.  Null at the ends.
    """
    order = list(order)
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry if c not in order])
    if width is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
        r = rows.withColumn("_rec", rec)
        if prev:
            r = r.withColumn(prev, F.lag("_rec").over(w))
        if next:
            r = r.withColumn(next, F.lead("_rec").over(w))
        return r.drop("_rec")
    r = _with_chunk(rows, order[0], width).withColumn("_rec", rec)
    pk = [*keys, CHUNK]
    w_in = Window.partitionBy(*pk).orderBy(*[F.col(c) for c in order])
    if prev:
        r = r.withColumn("_p_in", F.lag("_rec").over(w_in))
    if next:
        r = r.withColumn("_n_in", F.lead("_rec").over(w_in))
    summary = r.groupBy(*pk).agg(F.min("_rec").alias("_first"), F.max("_rec").alias("_last"))
    w_k = Window.partitionBy(*keys).orderBy(CHUNK)
    cols = [*pk]
    if prev:
        summary = summary.withColumn("_p_chunk", F.lag("_last").over(w_k))
        cols.append("_p_chunk")
    if next:
        summary = summary.withColumn("_n_chunk", F.lead("_first").over(w_k))
        cols.append("_n_chunk")
    r = r.join(summary.select(*cols), pk)
    if prev:
        r = r.withColumn(prev, F.coalesce(F.col("_p_in"), F.col("_p_chunk")))
    if next:
        r = r.withColumn(next, F.coalesce(F.col("_n_in"), F.col("_n_chunk")))
    return r.drop("_rec", "_p_in", "_n_in", "_p_chunk", "_n_chunk", CHUNK)


def prior_max(
    rows: DataFrame, keys: Sequence[str], order: str, value: str, width: int | None, name: str = "_prior_max"
) -> DataFrame:
    """Add the greatest ``value`` among the key's rows that come before, by ``order``."""
    if width is None:
        w = Window.partitionBy(*keys).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.max(value).over(w))
    r = _with_chunk(rows, order, width)
    pk = [*keys, CHUNK]
    w_in = Window.partitionBy(*pk).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in_max", F.max(value).over(w_in))
    summary = r.groupBy(*pk).agg(F.max(value).alias("_chunk_max"))
    w_k = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before_max", F.max("_chunk_max").over(w_k)).drop("_chunk_max")
    r = r.join(summary, pk)
    return r.withColumn(name, F.greatest(F.col("_in_max"), F.col("_before_max"))).drop(
        "_in_max", "_before_max", CHUNK
    )
