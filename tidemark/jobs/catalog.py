"""Catalog jobs: serving view, bucketed replica, table listing, derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import envelope as E
from tidemark.operators import latest as L
from tidemark.plans import catalog as C
from tidemark.session import new_work_dir
from tidemark.sinks.commits import CommitStore, as_keyed_rows
from tidemark.spec import ACCOUNTS
from tidemark.tables import load

from tidemark.jobs.changes import change_log

DATABASE = "cdc"
STORED_LOCATION = "s3://acct-lake/warehouse/replica"
OBJECT_STORE_PREFIX = "s3://acct-lake/"
HTTP_PREFIX = "http://objstore:9000/acct-lake/"


def publish_serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """A pass-through view over the replica's newest commit, with its location rewritten for HTTP."""
    store = CommitStore(spark, new_work_dir(spark, "serving"))
    store.write(as_keyed_rows(load(spark, folder, "replica_rows").select("id", "name", "email", "last_updated")), 0, snapshot=True)
    C.ensure_database(spark, DATABASE)
    view = f"{DATABASE}.accounts_view"
    C.publish_view(spark, view, store.root, replace=True)
    return C.with_location(spark.table(view), STORED_LOCATION, OBJECT_STORE_PREFIX, HTTP_PREFIX)


PUBLISH_SERVING_VIEW_SQL = """
SELECT id, name, email, last_updated, 'http://objstore:9000/acct-lake/warehouse/replica' AS location FROM replica_rows
"""


def bucketed_replica(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """The replica stored as a table in ``buckets`` hash buckets of the account key, read back."""
    C.ensure_database(spark, DATABASE)
    name = f"{DATABASE}.accounts_bucketed"
    C.save_table(load(spark, folder, "replica_rows"), name, new_work_dir(spark, "bucketed"), buckets, ("id",))
    return spark.table(name).select("id", "name", "email", "last_updated", "last_ts", "last_seq")


BUCKETED_REPLICA_SQL = "SELECT id, name, email, last_updated, last_ts, last_seq FROM replica_rows"


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogs, databases and tables with their storage locations (the replica is registered first)."""
    C.ensure_database(spark, DATABASE)
    path = new_work_dir(spark, "replica-table")
    C.save_table(load(spark, folder, "replica_rows"), f"{DATABASE}.accounts_replica", path)
    return C.describe(spark, DATABASE)


CURRENT_TABLE = f"{DATABASE}.accounts_current"
LIVE_TABLE = f"{DATABASE}.accounts_live"
DELETED_TABLE = f"{DATABASE}.accounts_deleted"


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, each column's last non-null value in log order (deleted accounts included)."""
    changes = E.flatten(change_log(spark, folder), ACCOUNTS, "coalesce").where(F.col("id").isNotNull())
    return L.latest_by_offset(changes, ACCOUNTS)


def rebuild_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the current, live and deleted tables (dependants first) and recreate them from the log."""
    C.ensure_database(spark, DATABASE)
    current_state(spark, folder).createOrReplaceTempView("accounts_current_source")
    definitions = [
        (CURRENT_TABLE, "SELECT * FROM accounts_current_source", []),
        (LIVE_TABLE, f"SELECT * FROM {CURRENT_TABLE} WHERE last_op IN ('c', 'u')", [CURRENT_TABLE]),
        (DELETED_TABLE, f"SELECT * FROM {CURRENT_TABLE} WHERE last_op = 'd'", [CURRENT_TABLE]),
    ]
    return C.rebuild(spark, definitions, new_work_dir(spark, "derived"))
