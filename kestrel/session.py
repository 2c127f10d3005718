"""Session helpers: building a session for command-line runs and locating shared storage.

Jobs that cut lineage or write outputs need a folder every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; kestrel invents a machine-local folder
only for a local-mode session that names none, where every task runs on this machine.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every kestrel session wants: adaptive execution re-plans joins and coalesces
# partitions at run time, skew-join splitting handles hot keys, timestamps are UTC, and
# checkpoints go once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kestrel", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with kestrel's defaults; ``master`` is only set when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or already set as the context's
    checkpoint folder).

    Raises when the session has none on a cluster: writing scratch data to a local folder
    would break as soon as a task runs on another machine.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if context.master.startswith("local"):
        # In local mode every task runs in this process, so local disk is shared storage.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoint-"))
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh run folder for ``job``'s outputs: ``<base>/run-<UTC time>-<id>``, where
    ``<base>`` is ``out_dir`` or a folder per job under the shared folder.

    Every run publishes a new version and nothing is deleted or overwritten; a rerun
    supersedes the previous run instead of appending to it.  Readers that want the current
    output take :func:`kestrel.sources.sinks.latest_output` of the base folder.
    """
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/kestrel-output/{job}"
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/run-{stamp}-{uuid.uuid4().hex[:8]}"
