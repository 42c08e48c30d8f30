"""Session settings and the shared work folder.

Jobs that write (stores, views, archives, quarantine folders) write under the
folder the cluster names in ``spark.checkpoint.dir``; it must be a shared file
system so a lost executor's work can be redone on another machine.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC days, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def sized_conf(input_bytes: int, partition_bytes: int = 128 * 1024 * 1024, most_partitions: int = 1_000_000) -> dict[str, str]:
    """Partition settings for a cluster run over ``input_bytes`` of input.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (100 TB gives some 800k), and ``most_partitions`` at most, which bounds what the
    driver keeps of each shuffle. Adaptive execution then merges
    them to the advisory size and splits skewed ones. Scan splits are twice
    that size, so each scan task reads a few row groups.
    """
    partitions = min(most_partitions, max(200, input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tickerlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A single-machine session (``local`` master) without one gets a fresh
    temporary folder. On a cluster a machine-local folder would lose work
    with its executor, so an unset ``spark.checkpoint.dir`` is an error there.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running tickerlake jobs")
        path = tempfile.mkdtemp(prefix="tickerlake-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir is unset; using %s for this session", path)
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return str(path).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tickerlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, name: str = "lineage", **options: str):
    """Write ``df`` as Parquet, with the writer's ``options``, into a fresh folder under the shared folder and read it back.

    One job computes each partition once (a reliable checkpoint of an
    uncached plan computes it twice), and the copy survives the loss of any
    executor: later stages never recompute the plan behind it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
