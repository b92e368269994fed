"""Spark session settings for the ELT jobs.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join once a side has
been measured small at run time, and splits skewed join partitions (one
seller id holds about a tenth of all items).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects; a cluster's own configuration may override them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "starmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def limit_batch_bytes(spark: SparkSession) -> None:
    """Let rows go to Python in batches of a few MB, however long their texts are.

    Spark counts rows, so by default a batch of long texts or arrays takes tens
    of MB, several times over in each task. A session's own setting is kept.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set beneath the SQL warehouse folder if unset.

    The warehouse folder (``spark.sql.warehouse.dir``) is where the session
    keeps managed tables, so on a cluster it is shared storage; a checkpoint
    folder is only set there when the session names none of its own.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_starmart_checkpoints")
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the outputs of one self-contained run of ``job``."""
    import uuid
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}"


def require_checkpoint_root(spark: SparkSession) -> str:
    """Like :func:`checkpoint_root`, but fail when nothing is configured."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that pin intermediate "
            "results need a shared checkpoint folder")
    return root
