"""Spark session settings and shared folders.

Scratch state (checkpoints, streaming progress, published outputs) goes under
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time; streaming state (line
# deduplication, running totals) lives in RocksDB off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints of finished iterations are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_CONF = "spark.seatwise.output.dir"


def build_session(master: str | None = None, app_name: str = "seatwise", **conf: str) -> SparkSession:
    """Creates or returns a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since executors share no local disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if value:
        return value
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="seatwise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", value)
    try:
        spark.sparkContext.setCheckpointDir(value)
    except Exception:
        pass  # sessions without a local SparkContext read the setting instead
    return value


def output_root(spark: SparkSession) -> str:
    """Folder for written results: ``spark.seatwise.output.dir`` or a child of the checkpoint folder."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value
    return _join(checkpoint_dir(spark), "seatwise-output")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the output root."""
    return _join(output_root(spark), name, uuid.uuid4().hex[:12])


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
