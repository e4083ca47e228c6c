"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnrisk.session import table_dir


def file_stream(spark: SparkSession, pattern: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A parquet file stream with a fixed schema; ``pattern`` is a folder or a glob.

    A micro-batch takes every new file, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(pattern)


def export_glob(source_dir: str, name: str) -> str:
    """The glob matching a table's export file(s) in a folder."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def with_batch_schema(schema: StructType, *partitions: str) -> StructType:
    """The schema of a table written below ``batch=<id>/<partition>=...`` folders."""
    fields = list(schema.fields) + [StructField(p, StringType()) for p in partitions]
    return StructType(fields + [StructField("batch", StringType())])


def read_batches(spark: SparkSession, path: str, schema: StructType, exclude_batch: int | None = None) -> DataFrame:
    """Read all batch folders of a sink table (empty when nothing was written yet)."""
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(str(exclude_batch)))
    return df


def has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def stream_dirs(spark: SparkSession, name: str, output_dir: str | None, source_dir: str) -> tuple[str, str]:
    base = table_dir(spark, name, output_dir, source_dir)
    return base, f"{base}/_checkpoint"


def null_safe_join_cond(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
