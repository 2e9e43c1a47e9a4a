"""Where jobs keep their durable intermediate data.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and write their tables
under the shared folder the cluster names in ``spark.checkpoint.dir``.  That
setting is read from the session; only a local-mode session without one gets a
fresh scratch folder, so a cluster job never writes to one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder on shared storage "
        "so checkpoints and job tables survive the loss of an executor"
    )


def dataset_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep its tables apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]


def scratch_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for job-owned files."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])
