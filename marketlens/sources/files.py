"""What lies where in the file systems that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def fs_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None if there is none."""
    system, place = _file_system(spark, path)
    return system.getFileStatus(place) if system.exists(place) else None


def fs_exists(spark: SparkSession, path: str) -> bool:
    return fs_status(spark, path) is not None


def fs_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it does not exist."""
    system, place = _file_system(spark, path)
    return sorted(entry.getPath().getName() for entry in system.listStatus(place)) if system.exists(place) else []
