"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock for timestamp_ntz arithmetic,
# adaptive execution for runtime join choice, skew splitting and partition
# coalescing, and Arrow for the few grouped pandas steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "dispensary",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings above applied.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` so one partition of the largest shuffle fits an
    executor core's memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs that cut lineage or keep streaming progress write below it. Whoever
    starts a session on a cluster sets it (``spark.checkpoint.dir``), since a
    folder on one machine would be lost with that machine. A local session
    without one gets a fresh folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not context.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder before running this job")
            path = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(path)
    return context.getCheckpointDir()
