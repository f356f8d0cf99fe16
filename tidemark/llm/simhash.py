"""Near-duplicate documents by 64-bit SimHash, with candidates from the pigeonring principle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.common import connected_components, stored, whole_groups
from tidemark.tables import load

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingles hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16


def simhash(text: bytes | None, k: int) -> int:
    """Fingerprint of one UTF-8 text: bit i is set where over half of its shingle hashes have it."""
    words = (text or b"").lower().split()  # on bytes both treat ASCII only
    if not words:
        return 0
    n = max(1, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(start, stop)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number; 0 for null and for a text without words."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, k) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, LongType())(text.cast("binary"))


class Ring:
    """A fingerprint cut into ``max_bits + 1`` segments that stand in a ring.

    If two fingerprints differ in at most t bits, then from some segment on,
    every chain of l consecutive segments differs in at most
    ``l * t / (t + 1)`` bits: the first segment not at all, the first two in
    at most one bit, and so on.  Candidates therefore share a start's first
    segment and nearly share its second, and lose their place as soon as a
    longer chain from that start exceeds its budget.
    """

    def __init__(self, max_bits: int):
        self.segments = max_bits + 1
        ends = [round(64 * i / self.segments) for i in range(self.segments + 1)]
        self.at = [(a, b - a) for a, b in zip(ends, ends[1:], strict=False)]
        self.budgets = [length * max_bits // self.segments for length in range(1, self.segments + 1)]

    def keys(self, prints: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket keys of one start, and the row each belongs to.

        Of two second segments one bit apart, exactly one has an even number
        of ones.  That side alone also takes the keys one bit away.
        """
        (a, wide), (b, width) = self.at[start], self.at[(start + 1) % self.segments]
        first = (prints >> np.uint64(a)) & np.uint64((1 << wide) - 1)
        second = (prints >> np.uint64(b)) & np.uint64((1 << width) - 1)
        rows = np.arange(len(prints))
        even = rows[np.bitwise_count(second) % 2 == 0] if self.budgets[1] else rows[:0]
        flips = np.uint64(1) << np.arange(width, dtype=np.uint64)
        near = (second[even, None] ^ flips).ravel()
        row = np.concatenate([rows, np.repeat(even, width)])
        second = np.concatenate([second, near])
        return ((np.uint64(start) << np.uint64(wide)) | first[row]) << np.uint64(width) | second, row

    def chains(self, start: int) -> list[tuple[np.uint64, int]]:
        """Bit masks and budgets of the chains from ``start``, by growing length; the last is the whole fingerprint."""
        mask, out = 0, []
        for i, budget in enumerate(self.budgets):
            a, width = self.at[(start + i) % self.segments]
            mask |= ((1 << width) - 1) << a
            out.append((np.uint64(mask), budget))
        return out


def within(x: np.ndarray, y: np.ndarray, chains: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Which pairs keep every chain's budget, the last of which is the full Hamming check."""
    differ = x ^ y
    alive = np.flatnonzero(np.bitwise_count(differ & chains[0][0]) <= chains[0][1])
    for mask, budget in chains[1:]:
        alive = alive[np.bitwise_count(differ[alive] & mask) <= budget]
    out = np.zeros(len(differ), bool)
    out[alive] = True
    return out


def bucket_links(prints: np.ndarray, chains: list[tuple[np.uint64, int]]) -> list[tuple[int, int]]:
    """One link from each member of a bucket to the first of those it is connected with; never all pairs."""
    links, rest = [], prints
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = within(queue.pop(), rest, chains)
            links += [(root, x) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most ``max_bits`` bits apart."""
    ring = Ring(max_bits)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fp = frame["fp"].to_numpy().view(np.uint64)
            for start in range(ring.segments):
                keys, row = ring.keys(fp, start)
                yield pd.DataFrame({"bucket": keys.view(np.int64), "start": np.int32(start), "fp": fp[row].view(np.int64)})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "bucket"):
            bucket, fp, start = frame["bucket"].to_numpy(), frame["fp"].to_numpy().view(np.uint64), frame["start"].to_numpy()
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            size = np.diff(np.r_[first, len(bucket)])
            found = []
            for s in range(ring.segments):
                chains = ring.chains(s)
                pair = first[(size == 2) & (start[first] == s)]
                pair = pair[within(fp[pair], fp[pair + 1], chains)]
                found.append(np.stack([fp[pair], fp[pair + 1]], 1))
                for at, n in zip(first[(size > 2) & (start[first] == s)], size[(size > 2) & (start[first] == s)], strict=True):
                    found.append(np.array(bucket_links(fp[at : at + n], chains), np.uint64).reshape(-1, 2))
            both = np.concatenate(found).view(np.int64)
            yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    dealt = prints.select("fp").mapInPandas(deal, "bucket bigint, start int, fp bigint")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each input row: ``doc_id``, ``fp`` (signed 64-bit) and
    ``component_id``, the smallest ``doc_id`` of its group.  Equal
    fingerprints are joined before any search, so a text copied a million
    times is searched for once.  Null texts and texts without words have
    fingerprint 0 and are linked like any other; a null ``doc_id`` keeps its
    row and never names a group that has another.
    """
    if not 1 <= max_bits <= 12:
        raise ValueError("max_bits must be between 1 and 12")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), k).alias("fp")), "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(classes, max_bits)).withColumnRenamed("node", "fp")
    linked = stored(classes.join(groups, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component")), "classes")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(lowest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
