"""Session helpers: building a session for command-line use and locating the shared work folder.

Jobs that write tables, save models or cut lineage need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the session and never
overridden. Only when it is unset (a laptop or a test run) does the library create a local folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import logging
import re
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.churnscope.output.dir"


def build_session(master: str = "local[*]", app_name: str = "churnscope", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no web UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one is registered only when none is set."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (single machine only)", local)
    sc.setCheckpointDir(local)
    return local


def output_dir(spark: SparkSession) -> str:
    """Root folder for written tables and models: ``spark.churnscope.output.dir`` or a child of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/churnscope"


def source_label(data_dir: str) -> str:
    """A short, stable folder name for an input location, so tables built from different inputs never mix."""
    base = re.sub(r"[^A-Za-z0-9._-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    return f"{base}-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:8]}"


def table_path(spark: SparkSession, name: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Location of written table ``name``: under ``out_dir`` when given, else under the output root per input."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    root = output_dir(spark)
    if data_dir:
        root = f"{root}/{source_label(data_dir)}"
    return f"{root}/{name}"
