"""Session defaults and the shared work folder.

Jobs that write (landing, commits, checkpoints) put their output under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent on a local master does the library pick a fresh temporary folder,
which is what tests and laptop runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def plain_unions(spark: SparkSession) -> None:
    """Keep unions from reporting their children's hash partitioning.

    With that optimisation on, a union of two inputs both hash-partitioned
    on the key can fail at run time ("Can't zip RDDs with unequal numbers of
    partitions") when adaptive execution coalesces the two inputs to
    different partition counts.  The apply operators union such inputs
    (kept rows and inserted rows), so they switch it off for their session.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``.

    When unset on a local master, a fresh temporary folder is created and
    registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
