"""Broadcasting only what is proven small, and keeping results in as many partitions as they need.

A join side is broadcast only after its row count has been checked against
a bound; above the bound the join keeps its shuffle.  For small summaries
computed from a large scan (per-hour marks, extract pairs) the checked rows
are brought back as a local table, so the scan is not repeated for the join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 100_000
SIZED_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_if_small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """A small result as a broadcast local table (computed once), else ``df`` unchanged."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def keep_sized(df: DataFrame) -> DataFrame:
    """``df`` persisted in partitions that fit its size.

    Spark by default gives a persisted result all its shuffle partitions,
    however few its rows, and every later job and written commit as many
    tasks and files.
    """
    conf = df.sparkSession.conf
    before = conf.get(SIZED_CACHES)
    conf.set(SIZED_CACHES, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(SIZED_CACHES, before)
