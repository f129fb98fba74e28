"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; day and hour boundaries follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    when the session names none, as in a local test session, is a fresh
    temporary folder created and registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Multi-pass scans use it between passes: each pass reads its input in two
    branches, so without a cut every earlier pass would be evaluated again
    for every branch of every later one. The copy is reliable (it survives
    the loss of executors), unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> str:
    """Zip this package and add it to the context's Python files, so
    executors that do not have it installed can run the pandas functions.
    Returns the archive path; the archive is written once per call into a
    new temporary folder of the driver."""
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(pkg), base_dir=os.path.basename(pkg))
    spark.sparkContext.addPyFile(archive)
    return archive


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> str | None:
    """Keep the state of streaming queries started from now on in RocksDB
    (off-heap, spills to local disk, checkpointed incrementally), for state
    larger than executor memory. The provider is recorded in each query's
    checkpoint, so a restarted query keeps it. Returns the previous setting."""
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    return previous
