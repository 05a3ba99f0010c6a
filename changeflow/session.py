"""Session helpers: settings the operators rely on and where jobs keep their tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that make the operators exact: JSON objects with repeated names are valid
# JSON (RFC 8259 only asks for unique names), and every clock is read in UTC.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}

def storage_settings(endpoint: str | None = None, path_style: bool = False) -> dict[str, str]:
    """Settings for S3-compatible storage at ``endpoint``.  Credentials come from the cluster's
    own providers and are never set here."""
    if not endpoint:
        return {}
    return {"spark.hadoop.fs.s3a.endpoint": endpoint, "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
            "spark.hadoop.fs.s3a.connection.ssl.enabled": str(not endpoint.startswith("http://")).lower()}


TASK_INPUT_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
LAKE_ROOT_CONF = "spark.changeflow.lake.root"
#: Number of tasks that parse a topic, for inputs with few large row groups; unset: one per split.
PARSE_TASKS_CONF = "spark.changeflow.parse.tasks"


def build_session(app_name: str = "changeflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the parsers need on a session built elsewhere, and
    make sure checkpoints have a folder."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark joins small shuffle partitions up to this size as compressed.  Host names and
    # offsets take up to a hundred times that in the memory of the task that groups them.
    if spark.conf.get(TASK_INPUT_CONF, None) is None:
        spark.conf.set(TASK_INPUT_CONF, SESSION_DEFAULTS[TASK_INPUT_CONF])
    checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session running in local mode without one gets a fresh folder of its own (the
    only machine is the driver); on a cluster the setting is required."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and spark.sparkContext.master.startswith("local"):
            directory = tempfile.mkdtemp(prefix="changeflow-checkpoints-")
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return directory


def lake_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: ``spark.changeflow.lake.root``, else beside the
    checkpoints.  Spark keeps those in a new subfolder for each application; tables stay."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0] + "/changeflow-lake"


def dataset_root(spark: SparkSession, source_dir: str) -> str:
    """A folder of tables derived from one input folder, stable across reruns."""
    source = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{tag}"
