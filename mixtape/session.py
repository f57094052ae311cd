"""Session-level helpers: the shared checkpoint folder and scratch locations."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system, because
    checkpoints and intermediate tables must survive the loss of an executor.
    Only a local session with the setting unset gets a private temporary
    folder, which is what tests and laptops need.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="mixtape-")
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable ``DataFrame.checkpoint()`` has somewhere to write."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root + "/checkpoints")
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Serialise the functions of a module by value when Spark sends them to Python workers.

    Functions used in pandas UDFs are otherwise pickled by reference, which
    requires the package to be installed on every executor.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
