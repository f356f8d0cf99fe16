"""Reading the landed change log in batch or as a stream.

The log is Parquet under ``year=/month=/day=/hour=`` directories (or any
Parquet folder that carries those columns).  Batch reads take the schema the
files carry; streaming reads need a fixed schema, which must list the
directory columns so a stream started on an empty folder keeps working once
hour directories appear.
"""

from __future__ import annotations

from urllib.parse import unquote  # Spark names files as URIs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.commits import CommitStore
from tidemark.spec import CHANGE_LOG_SCHEMA

LANDING_COLUMNS = ("year", "month", "day", "hour")


def read_log(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """The whole landed log, all hour directories, with the files' own schema."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_log_as(spark: SparkSession, path: str, schema: T.StructType = CHANGE_LOG_SCHEMA) -> DataFrame:
    """Read a log whose files differ in schema through one wider schema.

    Fields missing from older files read as null and narrower integer
    columns are widened, so files written before a column was added or a
    type was widened line up with newer ones.
    """
    return spark.read.schema(schema).parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CHANGE_LOG_SCHEMA,
    max_files: int = 10,
) -> DataFrame:
    """The landed log as a stream: a file source taking at most ``max_files`` new files per micro-batch."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files)).parquet(path)


def index_files(log: DataFrame, index: CommitStore) -> None:
    """Note the range of change times of every file of a landed log that ``index`` does not know yet.

    Landed files never change, so each is looked into once.  All that is
    stored of it is its name, ``low`` and ``high``.
    """
    n = index.latest()
    known = set() if n is None else {r["file"] for r in index.read_upto(n).select("file").collect()}
    new = [f for f in log.inputFiles() if f not in known]
    if new:
        rows = log.sparkSession.read.schema("ts_ms bigint").parquet(*map(unquote, new))
        ranges = rows.groupBy(F.input_file_name().alias("file")).agg(F.min("ts_ms").alias("low"), F.max("ts_ms").alias("high"))
        index.write(ranges.coalesce(1), 0 if n is None else n + 1)


def read_log_after(spark: SparkSession, path: str, mark: int, index: CommitStore) -> DataFrame:
    """The landed log's changes after ``mark``, from the files that hold any.

    Folders tell when a change landed, not when it was made; with the index a
    run opens neither hours that are done with nor misses late changes.
    """
    log = read_log(spark, path)
    index_files(log, index)
    files = [r["file"] for r in index.read_upto().where(F.col("high") > mark).select("file").collect()] if index.latest() is not None else []
    if not files:
        log = log.where(F.lit(False))
    elif len(files) < len(log.inputFiles()):
        log = spark.read.schema(log.schema).option("basePath", path).parquet(*map(unquote, files))
    return log.where(F.col("ts_ms") > mark)
