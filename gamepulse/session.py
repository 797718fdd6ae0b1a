"""Spark session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are computed with UTC arithmetic in the
# code itself, so a session in another zone still gets the same results; UTC
# here only makes printed timestamps match.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "gamepulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle per partition); AQE coalesces from there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


CHUNK_SECONDS_CONF = "gamepulse.orderedScan.chunkSeconds"
DEFAULT_CHUNK_SECONDS = 3600


def scan_chunk_us(spark: SparkSession) -> int | None:
    """Length of the time chunks that split ordered per-key scans, from the session setting
    ``gamepulse.orderedScan.chunkSeconds`` (default one hour; 0 scans each key whole).

    Pick it so one chunk of the busiest key fits a task: a key with a third of
    100 TB over four weeks needs about a minute.
    """
    seconds = int(spark.conf.get(CHUNK_SECONDS_CONF, str(DEFAULT_CHUNK_SECONDS)))
    return seconds * 1_000_000 if seconds > 0 else None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when none is configured: a machine-local temporary folder would not
    survive the loss of an executor, so the jobs never invent one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/gamepulse/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df, purpose: str):
    """Writes ``df`` as a Parquet table in a fresh shared folder and returns it read back.

    Used where one ordered scan feeds another: each scan reads its input twice
    (rows and per-chunk summaries), so an unstaged chain would recompute every
    earlier stage once per later read.  The written table also cuts the lineage,
    so a lost executor never re-runs the stages before it.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
