"""Where jobs keep the tables they write and the checkpoints they cut lineage with."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write result tables and checkpoints below it so that work survives the
    loss of an executor. When the setting is missing, the session's warehouse
    location (where Spark keeps managed tables) is used instead. Its default is a
    local folder: on a cluster, set one of the two to storage that all executors share.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir") + "/txnrisk-work"
    return d.rstrip("/")


def table_dir(spark: SparkSession, name: str, output_dir: str | None = None,
              source_dir: str | None = None) -> str:
    """The folder of a named result table.

    Below ``output_dir`` if given; otherwise below the shared folder, in a
    sub-folder keyed by the input folder so that jobs over different inputs
    never share tables or stream checkpoints.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    key = hashlib.sha1((source_dir or "").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/txnrisk-tables/{key}/{name}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/txnrisk-scratch/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its running tasks and not the steps before them.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def recommended_settings(input_bytes: int, total_cores: int,
                         partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions are chosen so that each holds about ``partition_bytes``
    of input (at least two per core); adaptive execution then merges small
    partitions and splits skewed ones at run time. Review queues of up to a
    million payments a month are trimmed before the shuffle (Spark's own limit is
    1000), and checkpoints go once nothing refers to them.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
