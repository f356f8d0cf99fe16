"""Reducing a key's changes to its latest state.

``latest_per_key`` ranks by the spec's order (change time, then log position)
with ``row_number() == 1``.  Spark plans that as a partial top-1 before the
shuffle and a final one after it, so a hot key contributes one row per input
partition to the exchange, not all of its changes.

``latest_by_offset`` is the streaming-table flavour: per key and per column,
the value of the last row in log order where that column is not null.  It is
a plain grouped aggregate with map-side partial aggregation, so it also runs
unchanged as a stateful streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import ACCOUNTS, TableSpec


def order_desc(order: Iterable[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order]


def latest_per_key(
    changes: DataFrame,
    spec: TableSpec = ACCOUNTS,
    order: Iterable[str] | None = None,
    partition_extra: Iterable[str] = (),
) -> DataFrame:
    """One row per key: the change with the greatest order tuple (nulls lowest)."""
    order = tuple(order or spec.order)
    w = Window.partitionBy(*[F.col(c) for c in (*partition_extra, *spec.key)]).orderBy(*order_desc(order))
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_by_offset(
    changes: DataFrame,
    spec: TableSpec = ACCOUNTS,
    columns: dict[str, str] | None = None,
    position: str = "seq",
) -> DataFrame:
    """Per key, each column's last non-null value in log order.

    ``columns`` maps output name -> input column; by default the payload
    plus ``last_op`` (from op) and ``last_ts`` (from ts_ms).  The values of
    one output row may come from different changes, as in a log-compacted
    table that skips nulls column by column.
    """
    if columns is None:
        columns = {c: c for c in spec.payload}
        columns.update({"last_op": "op", "last_ts": "ts_ms"})
    aggs = [
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col(position))).alias(out)
        for out, src in columns.items()
    ]
    return changes.groupBy(*spec.key).agg(*aggs)
