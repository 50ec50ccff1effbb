"""Where jobs keep their files, and session-level defaults.

Jobs that write (gold tables, exports, upserts, streams) need a folder that
every executor can see. On a cluster that folder is the one the session names
in ``spark.checkpoint.dir``; the library reads it from the session and never
falls back to a machine-local temporary folder while it is set. Only when the
session names no folder at all (a bare local session) does the library pick
one under the catalog's warehouse folder and register it as the checkpoint
folder, so that ``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job files: ``spark.checkpoint.dir`` of the session."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_boxoffice_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _slug(name: str) -> str:
    return re.sub(r"[^a-z0-9_]+", "_", name.lower()).strip("_")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/boxoffice/{_slug(name)}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new catalog database name for one run of a job (not yet created)."""
    return f"bx_{_slug(name)}_{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder; returns it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024**2) -> dict[str, str]:
    """Session settings for jobs reading about ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at one per ``partition_bytes`` of input (at
    least three per core) and adaptive execution coalesces the small ones and
    splits skewed ones; scans read up to twice that per task. Large streaming
    state is kept in RocksDB. Apply them when building the session; apart from
    naming a checkpoint folder when none is set, the library changes no
    session setting.
    """
    partitions = max(cores * 3, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(2 * partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
