"""Session settings the library relies on, and the shared work folder.

``spark.sql.variant.allowDuplicateKeys`` makes a repeated JSON key keep its last value,
the behaviour of Python's ``json`` module that produced the source files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "burrow", master: str | None = None) -> SparkSession.Builder:
    """A session builder carrying the library's settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        b = b.config(k, v)
    return b


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings the JSON reader needs on an existing session."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let the jobs run inside hand Python workers some 4 MB of rows at a time.

    A worker holds a batch of texts several times over, and its memory never shrinks again.
    """
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a local-mode
    session without one gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()  # with the scheme of the file system it lies in
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="burrow-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    # checkpoint dirs are reported as URIs; strip the local scheme for path joins
    base = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(base, "burrow-work", f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
