"""Session construction and the shared work folder.

Jobs that write (changes, ingests, compaction, streaming) need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; the library reads it from the
session and never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: exact decimal and integer arithmetic (ANSI), UTC for any zoned value,
# adaptive execution for coalescing, skew splitting and join re-planning at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "marquee",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's default settings (caller's ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, read from the session.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir`` or one set on the
    context). A local session that names none uses ``_marquee_checkpoints`` under its warehouse folder;
    on a cluster that is an error, as executors could not read each other's files.
    """
    found = None
    context = None
    try:
        context = spark.sparkContext
        found = context.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        context = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found and context is not None:
            context.setCheckpointDir(found)
    if not found:
        if context is None or not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        found = warehouse.rstrip("/") + "/_marquee_checkpoints"
        context.setCheckpointDir(found)
    return str(found).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Every run writes into its own folder, so a rerun or a restart never mixes with, and never has
    to delete, what an earlier run wrote.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/marquee/{label}/{stamp}-{uuid.uuid4().hex[:10]}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return the reloaded plan.

    Used where a later step must see exactly the same rows (generated ids) or where an iterative
    plan would otherwise grow without bound. Reliable checkpoints survive executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
