"""Stand-alone entry points a scheduler or a service manager starts.

``batch``   one incremental run: read the stored mark, apply the changes after
            it, write the replica commit, then the mark.  Safe to start every
            minute; overlapping runs must be prevented by the scheduler (one
            active run at a time).  A rerun after success changes nothing.
``stream``  continuous apply until stopped; resumes from its checkpoint.
``land``    land a topic's changes as the hourly log that the other jobs read.
``tables``  keep the current, live and deleted account tables from the topic.

These two read a Kafka cluster (``--servers``) or Parquet files of topic
records (``--records``), also until stopped.

``activity``, ``forget``, ``order-totals`` and ``orders-with-accounts`` follow a
landed log until stopped: they publish hourly activity, keep a replica that
forgets deleted accounts, keep order totals by account and currency, and keep
orders and accounts at one source time.
"""

from __future__ import annotations

import argparse

from tidemark.jobs import orders as O
from tidemark.plans import batch as B
from tidemark.plans import catalog as C
from tidemark.session import build_session
from tidemark.sources.change_log import stream_log
from tidemark.spec import STREAM_LOG_SCHEMA
from tidemark.sources.registry import read_schemas
from tidemark.streaming import replicate as R
from tidemark.streaming import topics as S
from tidemark.streaming.activity import publish_activity
from tidemark.streaming.forget import replicate_and_forget

#: Jobs over streams of landed changes: what they do and the function that starts them.
LOG_JOBS = {
    "activity": ("publish hourly activity of the accounts log", publish_activity),
    "forget": ("keep a replica of accounts that forgets deleted ones", replicate_and_forget),
    "order-totals": ("keep order totals by account and currency", O.keep_order_totals),
    "orders-with-accounts": ("keep orders and accounts at one source time", O.keep_orders_and_accounts),
}
REPLICA_SCHEMAS = {
    "delete_insert": "id bigint, name string, email string",
    "strict_merge": "id bigint, name string, email string, last_updated timestamp",
    "upsert": "id bigint, name string, email string, last_ts bigint, last_seq bigint, deleted boolean",
}
PROGRESS_SCHEMA = "table_name string, last_ts bigint, updated_at timestamp"


def ensure_store(spark, root: str, policy: str, database: str | None) -> B.ReplicaStore:
    """Create the replica and progress tables (commit 0, empty) and the database if absent."""
    store = B.ReplicaStore(spark, root)
    if store.progress.latest() is None:
        replica = spark.createDataFrame([], REPLICA_SCHEMAS[policy])
        store.seed(replica, spark.createDataFrame([], PROGRESS_SCHEMA), keyed=policy != "upsert")
    if database:
        store.register(database, "replica")
    return store


def run_batch(args) -> None:
    spark = build_session(app="tidemark-batch")
    store = ensure_store(spark, args.store, args.policy, args.database)
    result = B.replicate_landed(spark, args.log, store, args.table, args.policy, lookback_ms=int(args.lookback_hours * 3_600_000))
    if args.database and args.policy == "delete_insert" and result.commit is not None:
        C.publish_view(spark, f"{args.database}.{args.table}_view", store.replica.root, replace=False)
    if args.compact_every and result.applied and store.deltas_since_snapshot() >= args.compact_every:
        store.compact(args.policy)
    print(f"commit={result.commit} mark={result.mark} applied={result.applied}")


def run_stream(args) -> None:
    spark = build_session(app="tidemark-stream")
    if args.policy == "strict_merge":
        store = ensure_store(spark, args.store, "strict_merge", args.database)
        target = store.replica.root
        if args.database:
            R.publish_stream_view(spark, f"{args.database}.{args.table}_view", target)
    else:
        target = f"{args.store.rstrip('/')}/replica"
    query = R.replicate_stream(
        stream_log(spark, args.log, STREAM_LOG_SCHEMA, args.max_files),
        target,
        args.checkpoint,
        args.policy,
        trigger=args.trigger,
        available_now=args.available_now,
    )
    R.run_until_stopped(query)


def run_topic_job(args) -> None:
    spark = build_session(app=f"tidemark-{args.cmd}")
    records = S.stream_records(spark, args.records, args.servers, [args.topic])
    job = S.land_changes if args.cmd == "land" else S.maintain_account_tables
    more = {"schemas": read_schemas(spark, args.schemas)} if args.cmd == "land" and args.schemas else {}
    R.run_until_stopped(*job(records, args.out.rstrip("/"), args.checkpoint.rstrip("/"), args.topic, trigger=args.trigger, **more))


def run_log_job(args) -> None:
    spark = build_session(app=f"tidemark-{args.cmd}")
    logs = [args.log] + ([args.accounts_log] if args.cmd == "orders-with-accounts" else [])
    streams = [stream_log(spark, log, spark.read.parquet(log).schema, args.max_files) for log in logs]
    queries = LOG_JOBS[args.cmd][1](*streams, args.out.rstrip("/"), args.checkpoint.rstrip("/"), trigger=args.trigger, available_now=args.available_now)
    R.run_until_stopped(*(queries if isinstance(queries, list) else [queries]))


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tidemark")
    sub = p.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("batch", help="one incremental batch run")
    b.add_argument("--log", required=True)
    b.add_argument("--store", required=True)
    b.add_argument("--table", default="accounts")
    b.add_argument("--policy", choices=["delete_insert", "upsert"], default="upsert")
    b.add_argument("--lookback-hours", type=float, default=0.0)
    b.add_argument("--database", default=None)
    b.add_argument("--compact-every", type=int, default=0, help="fold deltas into a snapshot after this many runs")
    b.set_defaults(func=run_batch)
    s = sub.add_parser("stream", help="continuous apply until stopped")
    s.add_argument("--log", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--table", default="accounts")
    s.add_argument("--policy", choices=["strict_merge", "upsert"], default="upsert")
    s.add_argument("--trigger", default="10 seconds")
    s.add_argument("--max-files", type=int, default=10)
    s.add_argument("--available-now", action="store_true")
    s.add_argument("--database", default=None)
    s.set_defaults(func=run_stream)
    for name, trigger, says in (("land", "60 seconds", "land a topic's changes hourly"), ("tables", "10 seconds", "keep the account tables of a topic")):
        t = sub.add_parser(name, help=f"{says} until stopped")
        source = t.add_mutually_exclusive_group(required=True)
        source.add_argument("--servers", help="Kafka bootstrap servers")
        source.add_argument("--records", help="folder of topic records as Parquet")
        t.add_argument("--topic", required=True)
        t.add_argument("--out", required=True)
        t.add_argument("--checkpoint", required=True)
        t.add_argument("--trigger", default=trigger)
        if name == "land":
            t.add_argument("--schemas", help="table of registered schemas (schema_id, schema); values are then Avro with a schema-registry header")
        t.set_defaults(func=run_topic_job)
    for name, (says, _) in LOG_JOBS.items():
        j = sub.add_parser(name, help=f"{says} until stopped")
        j.add_argument("--log", required=True)
        if name == "orders-with-accounts":
            j.add_argument("--accounts-log", required=True)
        j.add_argument("--out", required=True)
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--trigger", default="10 seconds")
        j.add_argument("--max-files", type=int, default=10)
        j.add_argument("--available-now", action="store_true", help="stop at the end of the log")
        j.set_defaults(func=run_log_job)
    args = p.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main()
