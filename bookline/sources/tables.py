"""Read the named parquet tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Column pruning and filters reach the parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
