"""Hourly activity of a change log: each hour of source time published once, when it is complete.

A change is late when it reached the topic an hour or more after it was
made.  Late changes are stored apart, so an hour can be closed two hours
after its start in topic time: nothing but late changes can follow.

That needs the log in landing order, which is how a running job gets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.envelope import envelope_key
from tidemark.streaming.current_state import keep_state_on_disk

LATE_AFTER_MS = 3_600_000


def is_late() -> Column:
    return F.unix_millis("record_ts") - F.col("ts_ms") >= LATE_AFTER_MS


def hourly_activity(envelopes: DataFrame) -> DataFrame:
    """Counts of each complete hour, as a stream that only appends.

    The watermark has to follow the topic's clock while changes are counted by
    their own time, and Spark keeps both in one column.  So every row is there
    twice for the watermark, once at either time, and only the row at its own
    time is counted.  Repeated deliveries are dropped as long as their hour is
    open; later ones fall behind the watermark.
    """
    rows = envelopes.select("seq", "op", envelope_key().alias("id"), F.timestamp_millis("ts_ms").alias("made"), "record_ts", is_late().alias("late"))
    twice = rows.withColumn("counted", F.explode(F.when(F.col("late"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    timed = twice.withColumn("time", F.when(F.col("counted"), F.col("made")).otherwise(F.col("record_ts"))).withWatermark("time", f"{LATE_AFTER_MS} milliseconds")
    # naming the time keeps Spark from filtering before the watermark has seen the row
    changes = timed.where(F.when(F.col("time").isNotNull(), F.col("counted"))).dropDuplicatesWithinWatermark(["seq"])
    ops = {"creates": "c", "updates": "u", "deletes": "d"}
    by_account = changes.groupBy(F.window("time", "1 hour"), "id").agg(F.count("*").alias("changes"), *[F.count_if(F.col("op") == op).alias(name) for name, op in ops.items()])
    by_hour = by_account.groupBy("window").agg(*[F.sum(c).alias(c) for c in ("changes", *ops)], F.count("id").alias("accounts"))
    return by_hour.select(F.col("window.start").alias("hour_start"), "changes", *ops, "accounts")


def publish_activity(envelopes: DataFrame, root: str, checkpoint: str, trigger: str = "60 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Append complete hours to ``<root>/hours`` and late changes, each once, to ``<root>/late``.

    The file sink's own log keeps a restart from publishing anything twice.
    What is remembered are the changes and accounts of open hours.
    """
    keep_state_on_disk(envelopes.sparkSession)
    # a copy of a late change has its record time, so it comes before the watermark has passed that
    late = envelopes.where(is_late()).withWatermark("record_ts", f"{LATE_AFTER_MS} milliseconds").dropDuplicatesWithinWatermark(["seq"])
    queries = []
    for name, rows in (("hours", hourly_activity(envelopes)), ("late", late)):
        writer = rows.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start())
    return queries
