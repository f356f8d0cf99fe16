"""Remove passages that stand elsewhere too, found by suffix arrays over sampled positions.

A suffix array of a whole corpus fits no machine, and a repeat of 200 bytes
can be found without all suffixes.  Of every window of that length, the
position with the smallest hash of the next ``SEED`` bytes is its anchor.  It
depends on the window's bytes only, so equal windows have equal anchors at
the same place in them, and some one in 85 positions remain.

Anchors whose whole surroundings stand elsewhere need no comparison.  The
others, at the ends of repeats, go to one enhanced suffix array for each
seed: suffixes sorted from the anchor on, with common prefix lengths, whose
interval tree is scanned with a stack.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, whole_groups
from tidemark.tables import load

LENGTH = 200
SEED = 32
#: Bytes read at a time of a long text.
BLOCK = 1 << 20
#: Different surroundings of one seed up to which they are compared in one suffix array.
ARRAY_ROWS = 20_000


@cache
def hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    power, back = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    power[0] = back[0] = 1
    return np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64), np.cumprod(power), np.cumprod(back)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any parts of a text, each in constant time."""

    def __init__(self, data: np.ndarray):
        values, power, self.back = hash_tables(BLOCK + 4096)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span, low = 1, x
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def anchors(text: bytes, length: int, seed: int) -> np.ndarray:
    """Anchors of a text, a column each: position, first and last start of the windows that share it, hash of the seed and of those windows' bytes."""
    parts = [np.zeros((5, 0), np.int64)]
    for offset in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - offset), offset)
        hashes = Hashes(data)
        starts = np.arange(len(data) - seed + 1)
        order = (hashes.of(starts, starts + seed) & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
        at = (sliding_min(order, length - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        at = at[first]
        around = mixed(hashes.of(first, last + length) + (at - first).astype(np.uint64))
        parts.append(np.stack([at + offset, first + offset, last + offset, hashes.of(at, at + seed).view(np.int64), around.view(np.int64)]))
    return np.concatenate(parts, 1)


def common(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of bytes with the next."""
    differ = rows[1:] != rows[:-1]
    length = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return np.minimum(length, np.minimum(sizes[1:], sizes[:-1]))


def padded(column: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    values = column.tolist()
    return np.array(values, f"S{width}").view(np.uint8).reshape(-1, width), np.fromiter(map(len, values), np.int64, len(values))


def interval_extents(right: np.ndarray, left: np.ndarray, left_sizes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Maximal repeats of at least ``length`` bytes among suffixes of one seed.

    ``right`` has the common prefix lengths of neighbours in suffix order.  A
    stack scan closes each interval of suffixes with a common prefix once a
    shorter one follows.  In an interval, sorting the members by the bytes to
    their left shows how far each can be extended leftwards with another
    member before the left sides diverge.  Yields members, their left
    extents and the common right extent.
    """
    order = np.lexsort(left.T[::-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    beside = np.r_[0, common(left[order], left_sizes[order]), 0]
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*right.tolist(), 0]):
        start = i
        while stack and stack[-1][1] > depth:
            start, prefix = stack.pop()
            members = start + np.argsort(rank[start : i + 1])
            shared = np.minimum.reduceat(beside, rank[members] + 1)[:-1]
            extent = np.maximum(np.r_[0, shared], np.r_[shared, 0])
            long = extent + prefix >= length
            if long.any():
                yield members[long], extent[long], prefix
        if depth and (not stack or stack[-1][1] < depth):
            stack.append((start, depth))


def compare_suffixes(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated spans at the anchors of a frame that is sorted by ``seed`` and ``right`` and holds whole seeds."""
    seeds = frame["seed"].to_numpy()
    right, right_sizes = padded(frame["right"], length)
    left, left_sizes = padded(frame["left"], length)
    prefix = common(right, right_sizes)
    groups = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1], True])
    sizes = np.diff(groups)
    pairs = groups[:-1][sizes == 2]
    extent = np.zeros(len(pairs), np.int64)
    if len(pairs):
        differ = left[pairs] != left[pairs + 1]
        extent = np.minimum(np.where(differ.any(1), differ.argmax(1), length), np.minimum(left_sizes[pairs], left_sizes[pairs + 1]))
    long = extent + prefix[pairs] >= length if len(pairs) else np.zeros(0, bool)
    found = [(pairs[long] + i, extent[long], prefix[pairs[long]]) for i in (0, 1)]
    for at, size in zip(groups[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        stop = at + size
        for members, reach, depth in interval_extents(prefix[at : stop - 1], left[at:stop], left_sizes[at:stop], length):
            found.append((members + at, reach, np.full(len(members), depth)))
    row, reach, depth = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))
    at = frame["at"].to_numpy()[row]
    spans = pd.DataFrame({"doc_id": frame["doc_id"].iloc[row].array, "start": at - reach, "stop": at + depth})
    return spans[~frame["known"].to_numpy()[row]]


def merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return list(zip(starts[new].tolist(), reach[np.r_[new[1:], len(starts)] - 1].tolist(), strict=True))


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed: int = SEED, array_rows: int = ARRAY_ROWS) -> DataFrame:
    """Spans covered by repeated strings of ``length`` bytes: ``doc_id``, ``start``, ``stop`` (bytes), which may overlap.

    ``docs`` has ``doc_id`` and ``text`` (binary).  A string is repeated if it
    starts at two places, in one text or two.  A seed with more than
    ``array_rows`` different surroundings, such as one at the edge of a very
    common passage, is not gathered in a task: its windows are counted by
    hash.
    """
    if not 1 <= seed < length <= 255:
        raise ValueError("length must be at most 255 bytes and seed shorter")
    ids = docs.schema["doc_id"].dataType.simpleString()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks, spans = [], []
            for row, text in enumerate(frame["text"]):
                at, first, last, seeds, around = anchors(text or b"", length, seed)
                _, one, same, copies = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                place = at << 16 | (at - first) << 8 | (at - last)
                marks.append(np.stack([np.full(len(one), row), seeds[one], around[one], place[one], np.minimum(copies, 2)]))
                own = copies[same] > 1
                spans += [(row, *span) for span in merged(first[own], last[own] + length)] if own.any() else []
            row, seeds, around, place, copies = np.concatenate(marks, 1)
            yield pd.DataFrame({"doc_id": frame["doc_id"].array[row], "seed": seeds, "around": around, "place": place, "copies": copies, "stop": None})
            if spans:
                row, start, stop = np.array(spans).T
                yield pd.DataFrame({"doc_id": frame["doc_id"].array[row], "seed": None, "around": None, "place": start, "copies": 0, "stop": stop})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, places in zip(frame["doc_id"], frame["text"], frame["places"], strict=True):
                for x in places if places is not None else ():
                    at = x["place"] >> 16
                    first, last = at - (x["place"] >> 8 & 255), at - (x["place"] & 255)
                    rows.append((x["seed"], doc_id, at, x["known"], x["crowded"], text[first:at][::-1], text[at : last + length]))
            yield pd.DataFrame(rows, columns=["seed", "doc_id", "at", "known", "crowded", "left", "right"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "seed"):
            yield compare_suffixes(frame, length)

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, at, left, right in zip(frame["doc_id"], frame["at"], frame["left"], frame["right"], strict=True):
                data = np.frombuffer(left[::-1] + right, np.uint8)
                starts = np.arange(len(data) - length + 1)
                yield pd.DataFrame({"window": Hashes(data).of(starts, starts + length).view(np.int64), "doc_id": doc_id, "start": at - len(left) + starts})

    marks = stored(docs.mapInPandas(find, f"doc_id {ids}, seed bigint, around bigint, place bigint, copies int, stop bigint"), "anchors")
    own = marks.where("stop is not null").select("doc_id", F.col("place").alias("start"), "stop")

    kinds = marks.where("stop is null").groupBy("around", "seed").agg(F.sum("copies").alias("n"), F.min(F.struct("doc_id", "place")).alias("one"))
    at = F.shiftright("place", 16)
    first, last = at - F.shiftright("place", 8).bitwiseAND(255), at - F.col("place").bitwiseAND(255)
    again = marks.where("stop is null").join(kinds.where("n > 1").select("around"), "around")
    whole = again.select("doc_id", first.alias("start"), (last + length).alias("stop"))

    shared = kinds.groupBy("seed").agg(F.count("*").alias("many")).where("many > 1")
    edges = kinds.join(shared, "seed").select("one.doc_id", F.struct("seed", F.col("one.place").alias("place"), (F.col("n") > 1).alias("known"), (F.col("many") > array_rows).alias("crowded")).alias("x"))
    places = edges.groupBy("doc_id").agg(F.collect_list("x").alias("places"))
    cuts = by_document(docs, places).mapInPandas(cut, f"seed bigint, doc_id {ids}, at bigint, known boolean, crowded boolean, left binary, right binary")
    cuts = stored(cuts, "suffixes")
    ordered = cuts.where("not crowded").repartition("seed").sortWithinPartitions("seed", "right")
    ends = ordered.mapInPandas(compare, f"doc_id {ids}, start bigint, stop bigint")
    crowded = cuts.where("crowded").mapInPandas(windows, f"window bigint, doc_id {ids}, start bigint")
    common_windows = crowded.groupBy("window").count().where("count > 1").select("window")
    counted = crowded.join(common_windows, "window").select("doc_id", "start", (F.col("start") + length).alias("stop"))
    return own.union(whole).union(ends).union(counted)


def by_document(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Each document with the row of ``values`` that has its ``doc_id``, null included, or nulls."""
    values = values.withColumnRenamed("doc_id", "_id")
    return docs.join(values, docs["doc_id"].eqNullSafe(values["_id"]), "left").drop("_id")


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED, array_rows: int = ARRAY_ROWS) -> DataFrame:
    """Take every byte out that a repeated string of ``length`` bytes covers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` and
    ``kept``, the bytes that remain.  Null texts count as empty; repeated
    rows repeat each other's text, which is removed from both.  All places of
    a repeat go, the first included.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    spans = repeated_spans(texts, length, seed, array_rows).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, starts, stops in zip(frame["doc_id"], frame["text"], frame["starts"], frame["stops"], strict=True):
                gone = merged(np.asarray(starts), np.asarray(stops)) if starts is not None else []
                bounds = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
                rows.append((doc_id, len(text), len(text) - len(kept), len(gone), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return by_document(texts, spans).mapInPandas(remove, f"doc_id {ids}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that stand elsewhere too are removed."""
    left = remove_repeats(load(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
