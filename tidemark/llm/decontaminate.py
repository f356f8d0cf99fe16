"""Search documents for benchmark items by containment of word shingles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, shingle_hashes, stored
from tidemark.tables import load

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(tokens: Column, k: int) -> Column:
    """Distinct runs of ``k`` words as text; the whole sequence when it is shorter."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - (k - 1), F.lit(1)))
    return F.when(F.size(tokens) == 0, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, k), " ")))
    )


def in_a_row(tokens: str) -> Column:
    """Words as text with a blank around each, in which a run of words is found as text."""
    return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))


def sketch_items(items: DataFrame, k: int, threshold: float) -> DataFrame:
    """MinHash sketches of the items as rows ``item_id``, ``size_class``, ``hash``.

    Items are partitioned by size, each class holding at most twice as many
    shingles as the one before.  A class keeps its items' smallest hashes,
    one more than the largest item of the class may lack at ``threshold``,
    so a document that contains an item holds at least one hash of its sketch.
    """
    sized = items.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(plain_words(F.col("text")), k))).alias("hashes")).where(F.size("hashes") > 0)
    size_class = F.floor(F.log2(F.size("hashes").cast("double"))).cast("int")
    lacking = math.nextafter(1 - threshold, 1)
    keep = F.floor(F.pow(F.lit(2.0), F.col("size_class") + 1) * lacking).cast("int") + 1
    return sized.withColumn("size_class", size_class).select("item_id", "size_class", F.explode(F.slice("hashes", F.lit(1), keep)).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame, k: int = SHINGLE_WORDS, threshold: float = CONTAINMENT) -> DataFrame:
    """Pairs of documents and the items they contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` of the item and ``containment``, the share of them that
    the document holds anywhere, where that is at least ``threshold``.  Null
    texts and texts without words are in no pair.  An item of fewer than
    ``k`` words is one shingle, found wherever these words stand in a row.
    Rows that repeat an id count as one, with their greatest containment.
    """
    sketches = sketch_items(items, k, threshold).groupBy("hash").agg(F.collect_set("item_id").alias("item_ids"))
    size = F.size(plain_words(F.col("text")))
    short = sorted(r["n"] for r in items.select(size.alias("n")).where(f"n between 1 and {k - 1}").distinct().collect())
    runs = let(plain_words(F.col("text")), lambda tokens: F.flatten(F.array(*[shingle_hashes(tokens, n) for n in (k, *short)])))
    probes = docs.select("doc_id", F.explode(runs).alias("hash"))
    found = probes.join(sketches, "hash").select("doc_id", F.explode("item_ids").alias("item_id")).distinct()
    candidates = stored(found, "candidates")

    texts = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = texts.select("doc_id", plain_words(F.col("text")).alias("tokens")).select("doc_id", shingles(F.col("tokens"), k).alias("held"), in_a_row("tokens").alias("whole"))
    wanted = items.select("item_id", plain_words(F.col("text")).alias("tokens"))
    wanted = wanted.select("item_id", shingles(F.col("tokens"), k).alias("sought"), F.when(F.size("tokens") < k, in_a_row("tokens")).alias("short"))
    pairs = texts.join(candidates, "doc_id").join(wanted, "item_id")
    share = F.when(F.col("short").isNull(), F.size(F.array_intersect("sought", "held")) / F.size("sought")).otherwise(F.contains("whole", "short").cast("double"))
    checked = pairs.select("doc_id", "item_id", F.size("sought").alias("n_shingles"), share.alias("containment")).where(F.col("containment") >= threshold)
    return checked.groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return find_items(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
