"""Raw topic records: decode, route, compact and quarantine.

Records have the columns of Spark's Kafka source (``key, value, topic,
partition, offset, timestamp, timestampType``); values are UTF-8 JSON change
envelopes and a null value is a tombstone.  Parsing is done with
``from_json`` on the JVM; a value that is not one JSON object is routed to a
quarantine with its coordinates instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalar import is_json, is_json_object
from tidemark.spec import ACCOUNT_IMAGE

SOURCE_INFO = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


def envelope_schema(image: T.StructType = ACCOUNT_IMAGE) -> T.StructType:
    """JSON envelope: both images, the operation and the top-level change time."""
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("source", SOURCE_INFO),
        ]
    )


def value_text(records: DataFrame) -> DataFrame:
    return records.withColumn("_text", F.col("value").cast("string"))


def split_parsable(records: DataFrame, objects: bool = False) -> tuple[DataFrame, DataFrame]:
    """(parsable, quarantine): non-tombstone records whose value is / is not valid JSON (with ``objects``, a JSON object)."""
    check = is_json_object if objects else is_json
    r = value_text(records.where(F.col("value").isNotNull())).withColumn("_ok", check(F.col("value")))
    good = r.where(F.col("_ok")).drop("_ok")
    bad = r.where(~F.col("_ok")).select("topic", "partition", "offset", "timestamp", "value")
    return good, bad


def decode(
    records: DataFrame, image: T.StructType = ACCOUNT_IMAGE, topic: str | None = None, objects: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Topic records -> (envelopes, quarantine).

    Envelopes keep ``partition`` and ``offset`` and carry ``record_ts``;
    missing JSON fields read as null and extra fields are ignored.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    good, bad = split_parsable(records, objects)
    env = good.withColumn("_env", F.from_json(F.col("_text"), envelope_schema(image)))
    out = env.select(
        "topic",
        "partition",
        "offset",
        F.col("_env.before").alias("before"),
        F.col("_env.after").alias("after"),
        F.col("_env.op").alias("op"),
        F.col("_env.ts_ms").alias("ts_ms"),
        F.col("_env.source").alias("source"),
        F.col("timestamp").alias("record_ts"),
    )
    return out, bad


def route(records: DataFrame, include: list[str], prefix: str) -> DataFrame:
    """Keep records of the listed ``schema.table`` sources and name their topic.

    The topic is ``prefix.schema.table`` with every ``#`` in the schema made
    ``_``, which is how the capture side names topics for schemas such as
    ``C##APP``.
    """
    good, _ = split_parsable(records)
    src = F.from_json(F.col("_text"), T.StructType([T.StructField("source", SOURCE_INFO)])).getField("source")
    r = good.withColumn("_src", src)
    qualified = F.concat_ws(".", F.col("_src.schema"), F.col("_src.table"))
    routed = F.concat_ws(".", F.lit(prefix), F.regexp_replace(F.col("_src.schema"), "#", "_"), F.col("_src.table"))
    return r.where(qualified.isin(include)).select("topic", "partition", "offset", routed.alias("routed_topic"))


def compact(records: DataFrame) -> DataFrame:
    """Log compaction: per (topic, partition, key bytes) the newest record; tombstoned keys vanish.

    Grouped aggregate with map-side partial aggregation, so a hot key is
    reduced before the shuffle.
    """
    newest = (
        records.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value"), F.col("offset")).alias("_n"))
    )
    return newest.where(F.col("_n.value").isNotNull()).select(
        "topic", "partition", F.col("key").cast("string").alias("key"), F.col("_n.offset").alias("offset"), F.col("_n.value").alias("value")
    )


def partition_counts(records: DataFrame) -> DataFrame:
    """Per topic partition: records, tombstones, unparsable values, offset and time ranges."""
    invalid = F.col("value").isNotNull() & ~is_json(F.col("value"))
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(invalid, 1)).alias("invalid"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
