"""Run lineage: which datasets a run read and wrote, and how many rows.

Counts are taken with ``DataFrame.observe`` while the run's own plans
execute, so recording lineage adds no extra pass over the data.  Each run
appends its rows to a lineage table (Parquet) under the run's root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import apply as A
from tidemark.operators import envelope as E
from tidemark.operators import watermark as WM
from tidemark.plans.batch import PROGRESS_COLUMNS, _progress_update, run_id
from tidemark.spec import ACCOUNTS, TableSpec

LINEAGE_SCHEMA = "run_id string, role string, dataset string, rows bigint"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_upsert_run(
    spark: SparkSession,
    log: DataFrame,
    stored: DataFrame,
    progress: DataFrame,
    root: str,
    table: str = "accounts",
    lookback_ms: int = 0,
    spec: TableSpec = ACCOUNTS,
) -> DataFrame:
    """Run one upsert increment and record its lineage; returns the lineage rows of this run."""
    rid = run_id("upsert")
    mark = WM.stored_watermark(progress, table)
    inc, o_log = _counted(E.since(log, mark - lookback_ms), "change_events")
    st, o_rep = _counted(stored, "replica_rows")
    pr, o_prog = _counted(progress, "load_progress")
    changes = E.drop_invalid(E.flatten(inc, spec, "row"), spec, require_op=True)
    mark_obs = Observation(f"mark-{uuid.uuid4().hex[:8]}")
    inc_changes = changes.observe(mark_obs, F.max("ts_ms").alias("m"))
    # the replica write drives the log, replica and mark observations
    result_with_mark = A.upsert(st, inc_changes, spec)
    result_with_mark, o_out = _counted(result_with_mark, "replica")
    result_with_mark.write.mode("overwrite").parquet(f"{root}/replica")
    m = mark_obs.get.get("m")
    new_mark = max(mark, int(m)) if m is not None else mark
    new_progress, o_pout = _counted(_progress_update(pr.select(*PROGRESS_COLUMNS), table, new_mark), "progress_out")
    new_progress.write.mode("overwrite").parquet(f"{root}/progress")
    rows = [
        (rid, "input", "change_events", o_log.get["rows"]),
        (rid, "input", "replica_rows", o_rep.get["rows"]),
        (rid, "input", "load_progress", o_prog.get["rows"]),
        (rid, "output", "replica", o_out.get["rows"]),
        (rid, "output", "load_progress", o_pout.get["rows"]),
    ]
    lineage = spark.createDataFrame(rows, LINEAGE_SCHEMA)
    lineage.write.mode("append").parquet(f"{root}/lineage")
    return spark.read.parquet(f"{root}/lineage").where(F.col("run_id") == rid)
