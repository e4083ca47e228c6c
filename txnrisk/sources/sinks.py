"""Result writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None, dynamic_partitions: bool = False) -> str:
    """Write a result table and return its path.

    With ``dynamic_partitions`` an overwrite replaces only the partitions the
    result holds, so a rerun over some periods leaves the others in place.
    """
    w = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table``."""
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("inferSchema", True)
    return r.load(path)
