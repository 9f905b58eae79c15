"""Session settings the library relies on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: all calendar arithmetic (hour of day, UTC day,
# truncation) is done in UTC, a JSON object that repeats a key keeps its last
# value, as a JSON reader applying the keys in order would, and written
# timestamps keep Parquet statistics.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # INT96 timestamps carry no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in REQUIRED_CONF to `spark` and return it.

    A single-machine session (master `local[...]`) without a checkpoint folder
    gets a fresh temporary one, since there every folder is local anyway. A
    cluster session must name a shared folder itself (see `checkpoint_root`).
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    context = spark.sparkContext
    if (context.master.startswith("local") and not context.getCheckpointDir()
            and not spark.conf.get("spark.checkpoint.dir", None)):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-checkpoints-"))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (`SparkContext.setCheckpointDir` or
    `spark.checkpoint.dir`). Jobs that must cut lineage or stage a table write
    below it, so executors on any host can reach the files.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder is set: call spark.sparkContext.setCheckpointDir(<shared path>) "
            "or start the session with spark.checkpoint.dir"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/marketlake-{purpose}-{uuid.uuid4().hex[:12]}"
