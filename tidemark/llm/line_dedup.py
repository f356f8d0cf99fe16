"""Boilerplate lines by the number of distinct sites they stand on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.tables import load

MIN_SITES = 10
#: Registers of a sketch as a power of two; its standard error is about 1.04 / sqrt(registers).
SKETCH_BITS = 10


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites: ``line``, ``first`` (its first place).

    ``lines`` has ``line`` (hash), ``site``, ``doc_id`` and ``at``.  Sketches of
    the sites merge in a partial aggregation, so a line on every page costs a
    sketch a task.  Estimates within four standard errors of the threshold
    are settled by exact counts.
    """
    band = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    seen = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")
    )
    seen = stored(seen.where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - band))), "spread")
    unsure = seen.where(F.col("sites") <= min_sites * (1 + band)).select("line")
    exact = lines.join(unsure, "line").select("line", "site").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    sure = seen.where(F.col("sites") > min_sites * (1 + band)).select("line", "first")
    return sure.union(seen.join(exact.select("line"), "line", "left_semi").select("line", "first"))


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, count_as: str | None = "n_lines_removed") -> DataFrame:
    """Take lines that stand on many sites out of all documents but the first.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site).  Returns its
    columns with the new ``text``, and the number of removed lines as column
    ``count_as`` (none if that is None), which replaces one of that name.  Lines are
    compared without outer ASCII white space; blank lines stay.  The first place by
    ``doc_id`` and line number keeps the line, so a text copied to many sites
    survives once.  A null source is a site of its own, null text stays null,
    and rows that repeat a ``doc_id`` lose the same line numbers.
    """
    body = F.split("text", "\n")
    lines = docs.select("doc_id", F.xxhash64(F.coalesce("source", F.lit(""))).alias("site"), F.posexplode(body).alias("at", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(" \t\n\v\f\r"))).where("line <> ''")
    lines = stored(lines.withColumn("line", F.xxhash64("line")), "lines")
    gone = lines.join(spread_lines(lines, min_sites), "line").where(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    gone = gone.groupBy("doc_id").agg(F.collect_set("at").alias("_gone"))
    # the rows travel as one column, so that theirs cannot clash with those here
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(gone, "doc_id", "left")
    body = F.split("doc.text", "\n")
    places = F.sequence(F.lit(0), F.size(body) - 1)
    kept = F.when(F.col("_gone").isNull(), F.col("doc.text")).otherwise(
        F.transform(F.array(F.struct(body.alias("lines"), F.array_except(places, "_gone").alias("kept"))), lambda x: F.array_join(F.transform(x["kept"], lambda i: F.get(x["lines"], i)), "\n"))[0]
    )
    columns = [(kept if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns if c != count_as]
    return joined.select(*columns, *([F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias(count_as)] if count_as else []))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that many sites share."""
    return remove_spread_lines(load(spark, folder, "documents").select("doc_id", "source", "text"))
