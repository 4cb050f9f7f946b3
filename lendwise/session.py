"""Spark session settings the jobs rely on, and the shared folder for lineage cuts and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC dates, ANSI arithmetic, adaptive execution with skew handling.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def sizing(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a run over ``input_bytes`` of extracts on ``cores`` cores.

    The initial shuffle partition count is the larger of ``input bytes / target`` (so a full
    shuffle of the loan table lands near the target per partition) and three tasks per core;
    adaptive execution then coalesces small partitions and splits skewed ones toward the same
    target. Scans split files at the target size as well. For 100 TB on 8,000 cores this gives
    about 400,000 shuffle partitions of about 256 MB.
    """
    by_size = -(-int(input_bytes) // int(target_partition_bytes))
    partitions = max(by_size, 3 * int(cores), 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(min(target_partition_bytes, 64 << 20)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def input_size(spark: SparkSession, root: str) -> int:
    """Bytes under ``root`` (the extract folder), from the file system's summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def configure(builder: SparkSession.Builder, extra: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` (and ``extra``) to a session builder."""
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and intermediate tables go there so that they survive
    the loss of an executor. The setting is read from the session; a job never invents a local one.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, NFS)")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared directory for one run's intermediate table."""
    return f"{shared_dir(spark)}/lendwise-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``: the plan restarts from stored data."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
