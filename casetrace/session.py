"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. A local session without that setting gets a
fresh temporary folder, since there the local disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every casetrace job expects. Adaptive execution re-plans joins at
# runtime (broadcast only when the measured side is small, split skewed
# partitions) and coalesces small shuffle partitions.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}

# Settings that only take effect when the session is built.
BUILD_DEFAULTS: dict[str, str] = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(
    app_name: str = "casetrace",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the casetrace defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (SESSION_DEFAULTS | BUILD_DEFAULTS).items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (UTC dates, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session. Only a local session without the setting gets a
    private temporary folder; a cluster session without it is an error, since a
    machine-local folder would not be seen by the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="casetrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{checkpoint_root(spark)}/casetrace-{label}-{uuid.uuid4().hex[:12]}"
