"""Where jobs keep the files they write.

Jobs that must materialise data (zones, snapshots, stream checkpoints, cut lineage) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so a job never overwrites what another run, or a concurrent reader, is using.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master with no folder configured, a private temporary folder is created and
    registered, which is what tests and single-machine runs need. On a cluster the setting must
    be present, because a machine-local folder is not visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # a remote (Spark Connect) session has no local context; the setting is all there is
        if conf_dir:
            return conf_dir.rstrip("/")
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors") from None
    ctx_dir = context.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if conf_dir:
        context.setCheckpointDir(conf_dir)
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="kestrel-ckpt-")
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/kestrel/{job}-{uuid.uuid4().hex[:12]}"


#: Shuffle files go as soon as the job that wrote them ends, not when Python and the JVM forget its DataFrame.
#: For steps that store each result before they go on; a DataFrame made meanwhile shuffles again if it is run twice.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the length of a ``with`` block; the former ones return afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
