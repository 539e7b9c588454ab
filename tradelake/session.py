"""Where jobs keep intermediate and published files when the caller names none.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs that must write (lake sinks, stream checkpoints, lineage cuts) create a fresh
sub-folder there.  A local session without that setting gets one under the
system's temporary folder, which is only suitable for single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _local_context(spark: SparkSession):
    """The session's SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a folder under the system's
    temporary folder; any other session must name a shared folder.
    """
    context = _local_context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and context is not None:
        root = context.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="tradelake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared work folder."""
    root = shared_dir(spark).rstrip("/")
    path = f"{root}/tradelake/{purpose}-{uuid.uuid4().hex}"
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        os.makedirs(parsed.path, exist_ok=True)
    return path
