"""Session defaults and the shared working folder.

Jobs that store tables, stream checkpoints or quarantine rows need a folder that every
executor can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library only invents one for a local session that has none configured.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "rentscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, merges small shuffle
    partitions and splits skewed ones (one listing can hold a tenth of all reviews).
    Streaming state lives in RocksDB: the review streams keep every distinct review id
    (copies may arrive arbitrarily late, so no watermark may expire them), and RocksDB
    holds such state on local disk per state partition rather than in executor heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job output, from ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh private folder, registered as the
    session's checkpoint folder so that later calls agree. A cluster session without it
    is refused: a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentscope-"))
    return sc.getCheckpointDir().rstrip("/")


def _location(source: str) -> str:
    """A name for ``source`` that doesn't depend on the current folder; URIs are one already."""
    return source.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", source) else os.path.abspath(source)


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder under the shared root reserved for jobs over the tables in ``source``.

    Keeping one folder per input location stops runs over different inputs from
    overwriting each other's stored tables and stream progress.
    """
    digest = hashlib.sha1(_location(source).encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), "rentscope", digest, *parts])


def schema_name(source: str, prefix: str = "rental_ops") -> str:
    """A catalog schema name that is unique to the tables in ``source``."""
    digest = hashlib.sha1(_location(source).encode("utf-8")).hexdigest()[:8]
    return f"{prefix}_{digest}"
