"""Jobs over the change log of ORDERS: a wide table with many keys and few changes each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import envelope as E
from tidemark.operators.as_of import with_version_at
from tidemark.operators.sequence import neighbours
from tidemark.plans.batch import backfill_daily_upsert
from tidemark.session import new_work_dir
from tidemark.sinks.commits import CommitStore, read_versioned
from tidemark.spec import ACCOUNTS, TableSpec
from tidemark.streaming.together import read_together, replicate_together
from tidemark.streaming.totals import maintain_totals
from tidemark.tables import load

ORDER_COLUMNS = (
    "account_id", "status", "priority", "amount", "currency", "items", "gift", "ordered_on",
    "ship_by", "carrier", "recipient", "city", "tags", "note", "modified_at",
)
ORDERS = TableSpec(key=("order_id",), payload=ORDER_COLUMNS, image_fields={c: c.upper() for c in ("order_id", *ORDER_COLUMNS)})
#: What totals by account and currency need of an order.
ORDER_AMOUNTS = TableSpec(key=("order_id",), payload=("account_id", "currency", "amount"), image_fields=ORDERS.image_fields)
DAY_MS = 86_400_000


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return E.only_ops(load(spark, folder, "orders_change_log"), ("r", "c", "u", "d"))


def orders_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The orders replica after one upsert run per landing day from an empty start, a commit for each."""
    store = CommitStore(spark, new_work_dir(spark, "orders"))
    if not backfill_daily_upsert(store, None, order_changes(spark, folder), ORDERS):
        empty = E.flatten(order_changes(spark, folder), ORDERS).withColumnsRenamed({"ts_ms": "last_ts", "seq": "last_seq"})
        return empty.select(*ORDERS.columns, "last_ts", "last_seq").limit(0)
    return read_versioned(store, spec=ORDERS).select(*ORDERS.columns, "last_ts", "last_seq")


ORDERS_CHANGE_LOG_SQL = f"""
WITH o AS (SELECT CASE WHEN after IS NOT NULL THEN after ELSE before END AS o, op, ts_ms, seq
           FROM orders_change_log WHERE op IN ('r', 'c', 'u', 'd')),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY o.ORDER_ID ORDER BY ts_ms DESC, seq DESC) AS rn FROM o WHERE o.ORDER_ID IS NOT NULL)
SELECT {", ".join(f"o.{c.upper()} AS {c}" for c in ORDERS.columns)}, ts_ms AS last_ts, seq AS last_seq FROM w WHERE rn = 1 AND op <> 'd'
"""


def orders_with_account_at_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every order change with the name and e-mail that its account had at that moment; null where it did not exist."""
    log = load(spark, folder, "orders_change_log").dropDuplicates(["seq"])
    asked = log.select("seq", E.image_value(ORDERS, "order_id").alias("order_id"), E.image_value(ORDERS, "account_id").alias("account_id"), "ts_ms")
    accounts = E.flatten(E.only_ops(load(spark, folder, "change_events"), ("r", "c", "u", "d")))
    there = F.col("version.op") != "d"
    values = {"account_name": "version.name", "account_email": "version.email", "account_since": "version.ts_ms"}
    return with_version_at(asked, "account_id", accounts).select(*asked.columns, *[F.when(there, F.col(c)).alias(name) for name, c in values.items()])


ORDERS_WITH_ACCOUNT_AT_CHANGE_SQL = """
WITH o AS (SELECT DISTINCT ON (seq) seq, CASE WHEN after IS NOT NULL THEN after ELSE before END AS o, ts_ms FROM orders_change_log),
a AS (SELECT CASE WHEN after IS NOT NULL THEN after ELSE before END AS a, op, ts_ms, seq FROM change_events WHERE op IN ('r', 'c', 'u', 'd')),
v AS (SELECT a.ID AS id, ts_ms, arg_max((a, op), seq) AS v FROM a WHERE a.ID IS NOT NULL GROUP BY ALL),
j AS (SELECT o.*, v.v[1] AS a, v.ts_ms AS since, v.v[2] <> 'd' AS there FROM o ASOF LEFT JOIN v ON o.o.ACCOUNT_ID = v.id AND o.ts_ms >= v.ts_ms)
SELECT seq, o.ORDER_ID AS order_id, o.ACCOUNT_ID AS account_id, ts_ms, CASE WHEN there THEN a.NAME END AS account_name,
       CASE WHEN there THEN a.EMAIL END AS account_email, CASE WHEN there THEN since END AS account_since FROM j
"""


def keep_order_totals(envelopes: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep each account's number of orders and their total amount by currency, from a stream of order changes."""
    by = {c: F.col(c) for c in ("account_id", "currency")}
    return maintain_totals(envelopes, root, checkpoint, ORDER_AMOUNTS, by, {"amount": F.col("amount")}, **options)


#: What the serving table of orders shows of an order, and the accounts it takes names from.
SERVED = {
    "orders": TableSpec(key=("order_id",), payload=("account_id", "status", "amount"), image_fields=ORDERS.image_fields),
    "accounts": ACCOUNTS,
}


def keep_orders_and_accounts(orders: DataFrame, accounts: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep replicas of orders and accounts at one source time, from streams of their changes."""
    return replicate_together({"orders": (orders, SERVED["orders"]), "accounts": (accounts, SERVED["accounts"])}, root, checkpoint, **options)


def read_orders_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Present orders with the present name and e-mail of their account, both at the common source time ``as_of``."""
    as_of, tables = read_together(spark, root, SERVED)
    accounts = tables["accounts"].select(F.col("id").alias("account_id"), F.col("name").alias("account_name"), F.col("email").alias("account_email"), F.lit(True).alias("found"))
    joined = tables["orders"].join(accounts, "account_id", "left").withColumn("account_found", F.coalesce("found", F.lit(False)))
    return joined.select("order_id", "account_id", "status", "amount", "account_name", "account_email", "account_found", F.lit(as_of).cast("bigint").alias("as_of"))


def lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes whose ``before`` image no other change of the order had produced by then.

    An image is looked up by order and all its fields.  Of the changes that
    produced it, the two earliest are enough to know whether one other than
    the change itself came in time.
    """
    changes = order_changes(spark, folder).select("seq", E.envelope_key(ORDERS).alias("order_id"), "op", "ts_ms", "before", "after")
    changes = changes.where(F.col("order_id").isNotNull()).distinct()
    earliest = F.row_number().over(Window.partitionBy("order_id", "after").orderBy("ts_ms", "seq"))
    made = changes.where(F.col("after").isNotNull()).select("order_id", "after", "ts_ms", "seq").withColumn("_nth", earliest).where("_nth <= 2")
    made = made.groupBy("order_id", F.col("after").alias("before")).agg(F.collect_list(F.struct("ts_ms", "seq")).alias("_made"))

    times = changes.select("seq", "order_id", "op", "ts_ms", F.when(F.col("op").isin("u", "d"), F.col("before")).alias("before"))
    times = neighbours(times, ["order_id"], ["ts_ms", "seq"], [], DAY_MS)
    gap = F.when(F.col("_next.ts_ms") == F.col("ts_ms"), F.col("ts_ms")).otherwise(F.col("_prev.ts_ms"))
    known = F.exists("_made", lambda m: (m["seq"] != F.col("seq")) & (m["ts_ms"] <= F.col("ts_ms")))
    asked = times.where(F.col("before").isNotNull()).withColumn("gap_from", gap).join(made, ["order_id", "before"], "left")
    return asked.where(~F.coalesce(known, F.lit(False))).select("seq", "order_id", "op", "ts_ms", "gap_from")


LOST_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, CASE WHEN after IS NOT NULL THEN after.ORDER_ID ELSE before.ORDER_ID END AS order_id,
                  op, ts_ms, before, after FROM orders_change_log WHERE op IN ('r', 'c', 'u', 'd')),
p AS (SELECT a.seq, a.order_id, a.op, a.ts_ms, MAX(b.ts_ms) AS gap_from,
             COUNT(*) FILTER (WHERE b.after IS NOT NULL AND b.after IS NOT DISTINCT FROM a.before) AS n
      FROM c a LEFT JOIN c b ON a.order_id = b.order_id AND a.seq <> b.seq AND b.ts_ms <= a.ts_ms
      WHERE a.order_id IS NOT NULL AND a.op IN ('u', 'd') AND a.before IS NOT NULL GROUP BY ALL)
SELECT seq, order_id, op, ts_ms, gap_from FROM p WHERE n = 0
"""
