"""Joining on the state of a key at a moment: one moment for each row, or whole tables at many moments.

Busy keys are divided by time, as in ``tidemark.operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import neighbours, prior_max
from tidemark.operators.sizing import broadcast_if_small
from tidemark.session import plain_unions
from tidemark.spec import ACCOUNTS, TableSpec

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def with_version_at(rows: DataFrame, key: str, changes: DataFrame, spec: TableSpec = ACCOUNTS, chunk_ms: int = DAY_MS, name: str = "version") -> DataFrame:
    """Add the change that was the newest of a row's key at the row's ``ts_ms``, changes at that very time included.

    ``changes`` are flat changes of a table with one key column; of equal
    times the greatest ``seq`` counts.  The new column holds ``ts_ms``,
    ``seq``, ``op`` and the payload; it is null where the key is null or had no
    change yet.  Both sides are lined up by time and scanned once, so nothing
    is multiplied on the way, however many versions a key has.
    """
    plain_unions(rows.sparkSession)
    version = F.struct("ts_ms", "seq", "op", *spec.payload)
    no_row = F.lit(None).cast(rows.schema)
    # at equal times changes come first: they have even places, the rows that ask odd ones
    known = changes.where(F.col(spec.key[0]).isNotNull() & F.col("ts_ms").isNotNull()).select(
        F.col(spec.key[0]).alias("_key"), (F.col("ts_ms") * 2).alias("_place"), version.alias("_version"), no_row.alias("_row")
    )
    row = F.struct(*rows.columns)
    asking = rows.where(F.col(key).isNotNull() & F.col("ts_ms").isNotNull()).select(
        F.col(key).alias("_key"), (F.col("ts_ms") * 2 + 1).alias("_place"), F.lit(None).cast(known.schema["_version"].dataType).alias("_version"), row.alias("_row")
    )
    found = prior_max(known.unionByName(asking), ["_key"], "_place", "_version", 2 * chunk_ms, name=name).where(F.col("_row").isNotNull())
    others = rows.where(F.col(key).isNull() | F.col("ts_ms").isNull()).select(row.alias("_row"), F.lit(None).cast(known.schema["_version"].dataType).alias(name))
    return found.select("_row", name).unionByName(others).select("_row.*", name)


def states_as_of(changes: DataFrame, cutoffs: DataFrame, spec: TableSpec = ACCOUNTS, bucket_ms: int = HOUR_MS, chunk_ms: int = DAY_MS) -> DataFrame:
    """A table as it stood just before each of many moments, in one plan.

    ``cutoffs`` has ``cutoff_ms``; the result has it too, beside the spec's
    columns.  A change holds from its own time to the next of its key.  These
    intervals meet the cutoffs by time bucket, and only in buckets that some
    cutoff can lie in.
    """
    bounds = cutoffs.agg(F.min("cutoff_ms").alias("low"), F.max("cutoff_ms").alias("high")).first()
    low, high = (F.lit(bounds[c] if bounds[c] is not None else 0) for c in ("low", "high"))
    versions = neighbours(changes.select(*spec.columns, "op", "ts_ms", "seq"), spec.key, ["ts_ms", "seq"], [], chunk_ms, prev=None, next="_next")
    until = F.coalesce("_next.ts_ms", high)
    held = versions.where(F.col("op").isin("r", "c", "u") & (F.col("ts_ms") < high) & (until >= low) & (until > F.col("ts_ms")))
    bucket = lambda c: F.floor(c / bucket_ms)
    buckets = F.sequence(bucket(F.greatest("ts_ms", low)), bucket(F.least(until, high)))
    held = held.select(*spec.columns, F.col("ts_ms").alias("_from"), until.alias("_until"), F.explode(buckets).alias("_bucket"))
    asked = broadcast_if_small(cutoffs.select("cutoff_ms", bucket(F.col("cutoff_ms")).alias("_bucket")).distinct())
    return held.join(asked, "_bucket").where("cutoff_ms > _from and cutoff_ms <= _until").select("cutoff_ms", *spec.columns)
