"""Prepare a corpus for training: from raw documents to a clean, mixed stream.

``run(spark, folder)`` takes the ``documents`` of a folder through ``STAGES``.
Each stage is a function of the session, the documents so far and the folder,
and returns what it keeps; its result is written as Parquet and read again by
the next.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.decontaminate import find_items
from tidemark.llm.line_dedup import remove_spread_lines
from tidemark.llm.mixing import mix
from tidemark.llm.quality_network import THRESHOLD, learn_quality, quality_score
from tidemark.llm.simhash import near_duplicates
from tidemark.tables import load


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with a key unique to each row as ``doc_id``: it sorts by the given one, which is its field ``id``, nulls last."""
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn("doc_id", key), "numbered")


def chosen(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Numbered ``rows`` that are among the row numbers ``keys`` (``left_semi``) or are not (``left_anti``), with their ids as given."""
    held = rows.select(F.struct("*").alias("doc")).join(keys.toDF("row"), F.col("doc.doc_id.row") == F.col("row"), how)
    return held.select("doc.*").withColumn("doc_id", F.col("doc_id.id"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network accepts; null and empty texts go."""
    net = learn_quality(docs, load(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), net) >= THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return remove_spread_lines(numbered(docs), count_as=None).withColumn("doc_id", F.col("doc_id.id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; equal or missing ids alone make no duplicates."""
    rows = numbered(docs)
    first = near_duplicates(rows).where("doc_id.row = component_id.row").select("doc_id.row")
    return chosen(rows, first, "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    leaks = find_items(rows.select(F.col("doc_id.row").alias("doc_id"), "text"), load(spark, folder, "benchmark"))
    return chosen(rows, leaks.select("doc_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in the mixed stream."""
    return mix(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that every stage keeps, with ``mix_slot`` and ``mix_position``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
