"""Helpers shared by the corpus operators: stored results, grouped batches, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once a row, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(tokens: Column, k: int) -> Column:
    """64-bit hash of every run of ``k`` tokens in order; of the whole sequence when it is shorter; none without tokens."""
    return let(
        tokens,
        lambda t: F.when(F.size(t) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - (k - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(t, i, k)))
        ),
    )


def whole_groups(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut a key-sorted sequence of frames anew so that no key's rows are divided between two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        if held and keys[0] != held[-1][key].iloc[-1]:
            yield pd.concat(held, ignore_index=True)
            held = []
        start = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if start:
            yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
            held = []
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` holds pairs ``a``, ``b`` of bigint nodes in any order; repeats
    and loops are harmless.  Returns ``node``, ``component`` for every node
    with a link to another.  Alternates the two star steps (larger
    neighbours, then smaller ones, move to the smallest neighbour) until
    nothing changes, which takes a number of passes logarithmic in the size
    of the largest component; each pass is written to the shared work area.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "links")
    seen = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    component = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return component.union(pairs.select("b", "b").distinct())
