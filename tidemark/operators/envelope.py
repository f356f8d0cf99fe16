"""Envelope handling: flatten, validate, filter and re-key change rows.

A flat change row has the spec's key and payload columns plus ``seq``,
``op`` and ``ts_ms``.  Two ways of reading an envelope are offered:

* ``image="row"`` takes the ``after`` image whole when it is present, else
  the ``before`` image, so an update that sets a column to null shows null.
* ``image="coalesce"`` takes each field from ``after`` when not null, else
  from ``before``.  That is what the classic jobs do; it hides an update to
  null behind the old value, and is kept for compatibility.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.spec import ACCOUNTS, TableSpec

CHANGE_META = ("seq", "op", "ts_ms")


def image_value(spec: TableSpec, column: str, image: str = "row") -> Column:
    """One flat column read from the envelope's images."""
    fname = spec.image_field(column)
    after, before = F.col("after").getField(fname), F.col("before").getField(fname)
    if image == "row":
        return F.when(F.col("after").isNotNull(), after).otherwise(before)
    if image == "coalesce":
        return F.coalesce(after, before)
    raise ValueError(f"unknown image mode {image!r}")


def envelope_key(spec: TableSpec = ACCOUNTS) -> Column:
    """The (first) key column of an envelope: after's when present, else before's."""
    return image_value(spec, spec.key[0], "row")


def flatten(
    envelopes: DataFrame,
    spec: TableSpec = ACCOUNTS,
    image: str = "row",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Envelopes -> flat changes ``seq, <key>, <payload>, op, ts_ms, *keep``."""
    cols = [F.col("seq")]
    cols += [image_value(spec, c, image).alias(c) for c in spec.columns]
    cols += [F.col("op"), F.col("ts_ms")]
    cols += [F.col(c) for c in keep]
    return envelopes.select(*cols)


def key_present(spec: TableSpec = ACCOUNTS) -> Column:
    cond = None
    for k in spec.key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def drop_invalid(changes: DataFrame, spec: TableSpec = ACCOUNTS, require_op: bool = True) -> DataFrame:
    """Drop changes with no key; also those with no operation unless told not to."""
    cond = key_present(spec)
    if require_op:
        cond = cond & F.col("op").isNotNull()
    return changes.where(cond)


def only_ops(changes: DataFrame, ops: Iterable[str] = ("c", "u", "d")) -> DataFrame:
    """Keep changes whose op is exactly one of ``ops`` (null ops are dropped)."""
    return changes.where(F.col("op").isin(list(ops)))


def since(changes: DataFrame, last_ts: int, column: str = "ts_ms") -> DataFrame:
    """Changes strictly after the high-water mark; the literal reaches the scan."""
    return changes.where(F.col(column) > F.lit(int(last_ts)))


def before(changes: DataFrame, cutoff_ms: int, column: str = "ts_ms") -> DataFrame:
    """Changes strictly before a cutoff time in epoch milliseconds."""
    return changes.where(F.col(column) < F.lit(int(cutoff_ms)))


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop topic records whose value is null; empty or bad values stay."""
    return records.where(F.col("value").isNotNull())


def rekey(changes: DataFrame, spec: TableSpec = ACCOUNTS, partitions: int | None = None) -> DataFrame:
    """Hash-partition changes on the key so one key's changes share a partition.

    Later per-key work (ranking, state) then runs without another shuffle.
    """
    keys = [F.col(k) for k in spec.key]
    return changes.repartition(partitions, *keys) if partitions else changes.repartition(*keys)


def with_event_time(changes: DataFrame, column: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Declare the change time as event time: epoch ms -> UTC timestamp."""
    return changes.withColumn(name, F.timestamp_millis(F.col(column)))
