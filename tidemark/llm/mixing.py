"""Order documents so that every stretch of the stream holds its sources at their target weights."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.tables import load

#: Documents in a block, the unit that the schedule places.
BLOCK_ROWS = 16
#: Blocks of one source whose slots are looked up in one row.
PART_BLOCKS = 1000
#: Rows of one source that a task numbers at a time, about.
BUCKET_ROWS = 100_000


def schedule(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Source (its place in ``blocks``) of every slot of the stream.

    The target is an even flow in which all sources with blocks left advance
    at their exact weights.  Block k of a source may come once the flow has
    begun it and is due when the flow has finished it.  Each slot takes the
    begun block that is due first, which meets all dues, so at any time a
    source is less than one block away from the flow, however long it is.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    later = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)
    filled = np.cumsum(blocks[order]) + ends[order] * later
    # how far the flow is at the end of each slot, in blocks of a source of weight 1
    flow = np.interp(np.arange(1, blocks.sum() + 1), np.append(0.0, filled), np.append(0.0, ends[order]))

    count, weight = blocks.tolist(), weights.tolist()
    done = [0] * len(count)
    begun = [(1 / w, i) for i, w in enumerate(weight)]
    heapq.heapify(begun)
    waiting: list[tuple[float, int]] = []
    out = np.empty(len(flow), np.int64)
    for slot, now in enumerate(flow.tolist()):
        while waiting and (waiting[0][0] < now or not begun):
            i = heapq.heappop(waiting)[1]
            heapq.heappush(begun, ((done[i] + 1) / weight[i], i))
        i = heapq.heappop(begun)[1]
        out[slot] = i
        done[i] += 1
        if done[i] < count[i]:
            heapq.heappush(waiting, (done[i] / weight[i], i))
    return out


def slot_table(sources: pa.Array, blocks: np.ndarray, owners: np.ndarray) -> pa.Table:
    """Slots of each source's blocks in order, as rows ``_source``, ``_part``, ``_slots`` of up to ``PART_BLOCKS`` blocks."""
    parts = -(-blocks // PART_BLOCKS)
    source = np.repeat(np.arange(len(blocks)), parts)
    part = np.arange(len(source)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(np.cumsum(blocks) - blocks, parts) + part * PART_BLOCKS
    slots = pa.LargeListArray.from_arrays(np.append(starts, len(owners)), np.argsort(owners, kind="stable"))
    return pa.table({"_source": sources.take(pa.array(source)), "_part": part, "_slots": slots})


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``mix_slot`` and ``mix_position`` to ``docs``, the place of each row in the mixed stream, in place of columns so named.

    ``docs`` has ``doc_id`` and ``source``.  Every row has one place; nothing
    is repeated or left out.  Weights are by source and need not add up to
    one; without them a source weighs the square root of its rows, which lifts
    small sources.  A source missing from ``weights`` counts as the lightest
    one there, and one of weight zero follows the others.  Within a source,
    rows come in an order shuffled by id.  Null sources are one source named ''.
    """
    spark = docs.sparkSession
    # columns go by their places meanwhile, so that no name of theirs clashes with those here
    places = {c: f"column{i}" for i, c in enumerate(docs.columns)}
    rows = docs.withColumnsRenamed(places).withColumn("_source", F.coalesce(places["source"], F.lit("")))
    totals = rows.groupBy("_source").count().toArrow().sort_by("_source")
    sources, counts = totals["_source"].combine_chunks(), totals["count"].to_numpy()
    if weights:
        least = min((w for w in weights.values() if w > 0), default=1.0)
        target = np.array([weights.get(s, least) or least * 1e-9 for s in sources.to_pylist()], float)
    else:
        target = np.sqrt(counts)
    blocks = -(-counts // block_rows)
    slots = spark.createDataFrame(slot_table(sources, blocks, schedule(blocks, target)), "_source string, _part bigint, _slots array<bigint>")

    buckets = max(1, int(counts.sum()) // bucket_rows)
    rows = rows.withColumn("_order", F.xxhash64(places["doc_id"])).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    sizes = rows.groupBy("_source", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("count")
    rank = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_order", places["doc_id"]))
    rows = rows.withColumn("_rank", rank).join(sizes.select("_source", "_bucket", before.alias("_before")), ["_source", "_bucket"])
    rows = rows.withColumn("_nth", F.col("_before") + F.col("_rank") - 1).withColumn("_block", F.floor(F.col("_nth") / block_rows))

    placed = rows.withColumn("_part", F.floor(F.col("_block") / PART_BLOCKS)).join(F.broadcast(slots), ["_source", "_part"])
    slot = F.get("_slots", F.pmod("_block", F.lit(PART_BLOCKS)).cast("int"))
    columns = [F.col(place).alias(c) for c, place in places.items() if c not in ("mix_slot", "mix_position")]
    return placed.select(*columns, slot.alias("mix_slot"), (slot * block_rows + F.pmod("_nth", F.lit(block_rows))).alias("mix_position"))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the mixed stream."""
    return mix(load(spark, folder, "documents").select("doc_id", "source"))
