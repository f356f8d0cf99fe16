"""tidemark: change data capture on Spark.

Turns a log of row-level inserts, updates and deletes into queryable tables:
flatten change envelopes, keep the latest change per key, apply changes to a
replica in batches or continuously, keep live and deleted views, rebuild a
table as of an earlier time or commit, and land, decode and audit the raw
change topic.  Everything is expressed with DataFrames so Catalyst plans it.
"""

from tidemark.spec import ACCOUNTS, CONTACTS, TableSpec

__all__ = ["ACCOUNTS", "CONTACTS", "TableSpec"]
