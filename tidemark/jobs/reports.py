"""Audit and monitoring reports over the ACCOUNTS change log.

Redelivered copies share ``seq`` and are equal in every column; reports that
count changes keep the columns they need and then remove repeats, so names
and e-mails that a report does not show are never shuffled.
Per-account sequences (version history, lifecycle, late arrivals) use the
chunked scans of ``tidemark.operators.sequence`` so the busiest account is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import epoch_millis
from tidemark.operators import envelope as E
from tidemark.operators import sequence as S
from tidemark.operators import watermark as WM
from tidemark.spec import ACCOUNTS
from tidemark.tables import load

from tidemark.jobs.changes import FLAT_ROW_SQL, change_log

HOUR = ("year", "month", "day", "hour")
LATE_MS = 3_600_000
#: Stretches into which an account's changes are cut: one day of change time, or so many log positions.
DAY_MS = 86_400_000
CHUNK_SEQS = 1_000_000


def _distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    return change_log(spark, folder).dropDuplicates(["seq"])


def _keyed(spark: SparkSession, folder: str, *columns: str, require_op: bool = False) -> DataFrame:
    """Distinct changes that have an account id, with ``columns`` (``seq`` among them) only."""
    flat = E.flatten(change_log(spark, folder), ACCOUNTS, "row")
    return E.drop_invalid(flat, ACCOUNTS, require_op=require_op).select(*columns).distinct()


def change_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct changes per landing hour and operation."""
    per_seq = change_log(spark, folder).groupBy(*HOUR, "op", "seq").agg(F.count(F.lit(1)).alias("_copies"))
    return per_seq.groupBy(*HOUR, "op").agg(
        F.sum("_copies").cast("bigint").alias("records"), F.count(F.lit(1)).alias("changes")
    )


CHANGE_COUNTS_BY_HOUR_SQL = """
SELECT year, month, day, hour, op, COUNT(*) AS records, COUNT(DISTINCT seq) AS changes
FROM change_events GROUP BY ALL
"""


def _latency(df: DataFrame) -> DataFrame:
    return df.withColumn("_lat", epoch_millis("record_ts") - F.col("ts_ms"))


def capture_latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Commit-to-topic latency per landing hour: count, min, max, mean and late count."""
    lat = _latency(_distinct_changes(spark, folder))
    return lat.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("_lat").alias("min_latency_ms"),
        F.max("_lat").alias("max_latency_ms"),
        F.avg("_lat").alias("avg_latency_ms"),
        F.count(F.when(F.col("_lat") >= LATE_MS, 1)).alias("late_changes"),
    )


CAPTURE_LATENCY_BY_HOUR_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, year, month, day, hour, epoch_us(record_ts) // 1000 - ts_ms AS lat
           FROM change_events)
SELECT year, month, day, hour, COUNT(*) AS changes, MIN(lat) AS min_latency_ms, MAX(lat) AS max_latency_ms,
       AVG(lat) AS avg_latency_ms, COUNT(*) FILTER (WHERE lat >= {LATE_MS}) AS late_changes
FROM d GROUP BY ALL
"""


def capture_latency_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 capture latency per landing day (rank error about n / accuracy)."""
    lat = _latency(_distinct_changes(spark, folder))
    q = F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("changes"), q.alias("_q")).select(
        "year", "month", "day", "changes",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
    )


def distinct_changed_keys_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct accounts changed per UTC day of change time (HyperLogLog++)."""
    log = change_log(spark, folder)
    keyed = log.select(E.envelope_key(ACCOUNTS).alias("id"), F.date_format(F.timestamp_millis("ts_ms"), "yyyy-MM-dd").alias("day"))
    return keyed.where(F.col("id").isNotNull()).groupBy("day").agg(F.approx_count_distinct("id", rsd).alias("keys_approx"))


def most_changed_keys(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most distinct changes; ties go to the smaller id."""
    counts = _keyed(spark, folder, "seq", "id").groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col("id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "changes")


MOST_CHANGED_KEYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes FROM (
  SELECT id, COUNT(DISTINCT seq) AS changes FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL GROUP BY id)
ORDER BY changes DESC, id LIMIT 10
"""


def late_events_report(spark: SparkSession, folder: str, chunk: int = CHUNK_SEQS) -> DataFrame:
    """Changes that arrived after a newer change of the same account had arrived."""
    keyed = _keyed(spark, folder, "seq", "id", "op", "ts_ms")
    r = S.prior_max(keyed, ["id"], "seq", "ts_ms", chunk, name="prior_max_ts")
    late = r.where(F.col("prior_max_ts") > F.col("ts_ms"))
    return late.select("seq", "id", "op", "ts_ms", "prior_max_ts", (F.col("prior_max_ts") - F.col("ts_ms")).alias("delay_ms"))


LATE_EVENTS_REPORT_SQL = f"""
WITH k AS (SELECT DISTINCT seq, id, op, ts_ms FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL),
p AS (SELECT *, MAX(ts_ms) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM k)
SELECT seq, id, op, ts_ms, prior_max_ts, prior_max_ts - ts_ms AS delay_ms FROM p WHERE prior_max_ts > ts_ms
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Log positions landed more than once, with their key and copy count."""
    log = change_log(spark, folder).select("seq", E.envelope_key(ACCOUNTS).alias("id"))
    return log.groupBy("seq").agg(F.first("id").alias("id"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


DUPLICATE_DELIVERIES_SQL = """
SELECT seq, ANY_VALUE(CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END) AS id, COUNT(*) AS copies
FROM change_events GROUP BY seq HAVING COUNT(*) >= 2
"""


def key_version_history(spark: SparkSession, folder: str, chunk: int = DAY_MS) -> DataFrame:
    """Each account's versions with the interval during which each was current."""
    keyed = _keyed(spark, folder, "id", "seq", "name", "email", "op", "ts_ms", require_op=True)
    r = S.neighbours(keyed, ["id"], ["ts_ms", "seq"], [], chunk, prev=None, next="_next")
    return r.where(F.col("op").isin("r", "c", "u")).select(
        "id", "seq", "name", "email", "op", F.col("ts_ms").alias("valid_from"), F.col("_next.ts_ms").alias("valid_to")
    )


KEY_VERSION_HISTORY_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL AND op IS NOT NULL),
n AS (SELECT *, LEAD(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS valid_to FROM k)
SELECT id, seq, name, email, op, ts_ms AS valid_from, valid_to FROM n WHERE op IN ('r', 'c', 'u')
"""


def key_lifecycle_summary(spark: SparkSession, folder: str, chunk: int = DAY_MS) -> DataFrame:
    """Per account: first and last change, counts of changes, updates, deletes, re-creations, and liveness."""
    keyed = _keyed(spark, folder, "seq", "id", "op", "ts_ms")
    r = S.neighbours(keyed, ["id"], ["ts_ms", "seq"], ["op"], chunk, prev="_prev", next=None)
    last_op = F.max_by(F.col("op"), F.struct("ts_ms", "seq"))
    return r.groupBy("id").agg(
        F.min("ts_ms").alias("first_ts"),
        F.max("ts_ms").alias("last_ts"),
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "d", 1)).alias("deletes"),
        F.count(F.when((F.col("op") == "c") & (F.col("_prev.op") == "d"), 1)).alias("recreations"),
        F.coalesce(last_op.isin("r", "c", "u"), F.lit(False)).alias("live"),
    )


KEY_LIFECYCLE_SUMMARY_SQL = f"""
WITH k AS (SELECT DISTINCT seq, id, op, ts_ms FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL),
p AS (SELECT *, LAG(op) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS prev_op,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) AS rn FROM k)
SELECT id, MIN(ts_ms) AS first_ts, MAX(ts_ms) AS last_ts, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE op = 'u') AS updates, COUNT(*) FILTER (WHERE op = 'd') AS deletes,
       COUNT(*) FILTER (WHERE op = 'c' AND prev_op = 'd') AS recreations,
       COALESCE(BOOL_OR(rn = 1 AND op IN ('r', 'c', 'u')), false) AS live
FROM p GROUP BY id
"""


def watermark_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes at or below the stored mark that landed after the mark was stored."""
    row = WM.stored_watermark_row(load(spark, folder, "load_progress"), "accounts")
    log = change_log(spark, folder)
    if row is None:
        return log.limit(0).select("seq", E.envelope_key(ACCOUNTS).alias("id"), "op", "ts_ms", "record_ts")
    lost = log.where((F.col("ts_ms") <= F.lit(int(row["last_ts"]))) & (F.col("record_ts") > F.lit(row["updated_at"])))
    lost = lost.select("seq", E.envelope_key(ACCOUNTS).alias("id"), "op", "ts_ms", "record_ts")
    return lost.where(F.col("id").isNotNull()).dropDuplicates(["seq"])


WATERMARK_LOSS_REPORT_SQL = """
WITH w AS (SELECT last_ts, updated_at FROM load_progress WHERE table_name = 'accounts' AND last_ts IS NOT NULL
           ORDER BY last_ts DESC, updated_at DESC LIMIT 1)
SELECT DISTINCT seq, CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END AS id, op, ts_ms, record_ts
FROM change_events, w
WHERE ts_ms <= w.last_ts AND record_ts > w.updated_at
  AND CASE WHEN after IS NOT NULL THEN after.ID ELSE before.ID END IS NOT NULL
"""


def replica_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the replica's write stamp: rows, versioned rows and apply delay.

    The apply delay of a row is its write time minus the change time of the
    change that wrote it; legacy rows without a version only count in
    ``rows``.  A growing delay means the apply jobs fall behind capture.
    """
    rep = load(spark, folder, "replica_rows")
    delay = epoch_millis("last_updated") - F.col("last_ts")
    return rep.groupBy(F.date_format("last_updated", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("last_ts").alias("versioned_rows"),
        F.max(delay).alias("max_delay_ms"),
        F.avg(delay).alias("avg_delay_ms"),
    )


REPLICA_FRESHNESS_SQL = """
SELECT strftime(last_updated, '%Y-%m-%d') AS day, COUNT(*) AS rows, COUNT(last_ts) AS versioned_rows,
       MAX(epoch_us(last_updated) // 1000 - last_ts) AS max_delay_ms, AVG(epoch_us(last_updated) // 1000 - last_ts) AS avg_delay_ms
FROM replica_rows GROUP BY 1
"""


def column_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per column that an update changed, with its old and new value; null equals null."""
    updates = change_log(spark, folder).where("op = 'u' AND before IS NOT NULL AND after IS NOT NULL")
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(f"after.{c}").alias("new_value")) for c in ("NAME", "EMAIL")]
    )
    changed = F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return updates.select("seq", F.col("after.ID").alias("id"), "ts_ms", F.inline(changed)).distinct()


COLUMN_CHANGE_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT seq, before, after, ts_ms FROM change_events WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL)
SELECT seq, after.ID AS id, ts_ms, 'NAME' AS column_name, before.NAME AS old_value, after.NAME AS new_value
FROM u WHERE before.NAME IS DISTINCT FROM after.NAME
UNION ALL
SELECT seq, after.ID, ts_ms, 'EMAIL', before.EMAIL, after.EMAIL FROM u WHERE before.EMAIL IS DISTINCT FROM after.EMAIL
"""


def live_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of change time: accounts live at its end, and how many came and went since the day before.

    An account counts by its last change of each day, so a busy account is
    one row a day before anything is ordered.
    """
    flat = E.drop_invalid(E.flatten(change_log(spark, folder), ACCOUNTS, "row"), ACCOUNTS, require_op=False)
    day = F.date_format(F.timestamp_millis("ts_ms"), "yyyy-MM-dd")
    last_op = F.max_by("op", F.struct("ts_ms", "seq"))
    ends = flat.groupBy("id", day.alias("day")).agg(F.coalesce(last_op.isin("r", "c", "u"), F.lit(False)).cast("int").alias("_live"))
    step = F.col("_live") - F.lag("_live", 1, 0).over(Window.partitionBy("id").orderBy("day"))
    days = ends.withColumn("_step", step).groupBy("day").agg(F.count_if(F.col("_step") > 0).alias("added"), F.count_if(F.col("_step") < 0).alias("removed"))
    # one row per day: an unpartitioned running sum over them is small
    return days.select("day", F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("day")).alias("live"), "added", "removed")


LIVE_ACCOUNTS_DAILY_SQL = f"""
WITH f AS (SELECT *, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d') AS day FROM ({FLAT_ROW_SQL}) WHERE id IS NOT NULL),
d AS (SELECT day, LAG(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM f)),
l AS (SELECT d.day, f.id FROM d JOIN f ON f.day <= d.day GROUP BY ALL HAVING arg_max(COALESCE(f.op, ''), (f.ts_ms, f.seq)) IN ('r', 'c', 'u')),
w AS (SELECT d.day, l.id FROM d JOIN l ON l.day = d.prev),
c AS (SELECT COALESCE(l.day, w.day) AS day, l.id AS now_id, w.id AS was_id FROM l FULL JOIN w ON l.day = w.day AND l.id = w.id)
SELECT d.day, COUNT(now_id) AS live, COUNT(*) FILTER (WHERE now_id IS NOT NULL AND was_id IS NULL) AS added,
       COUNT(*) FILTER (WHERE now_id IS NULL AND was_id IS NOT NULL) AS removed
FROM d LEFT JOIN c ON c.day = d.day GROUP BY d.day
"""
