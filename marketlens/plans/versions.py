"""Saved tables in versions: a write never touches what readers may be using.

The tables of one layer are written together, each time to a new folder::

    <layer>/version-00000007-<id>/<table>/       Parquet
    <layer>/version-00000007-<id>/row_counts/    written last

The row counts mark a version as complete, and the last complete version is the
current one. A run that stops halfway leaves the earlier version current, and a
DataFrame over an older version stays readable after later runs. Nothing is
deleted here: ``superseded_versions`` names the folders that a clean-up job can
remove once no reader is older than it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import LAYER_NAMES
from marketlens.sources.files import fs_exists, fs_names

ROW_COUNTS = "row_counts"
_PREFIX = "version-"


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, as one lazy union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def versions(spark: SparkSession, layer_path: str) -> list[str]:
    """All versions in the folder of a layer, complete or not, oldest first."""
    return [f"{layer_path}/{name}" for name in fs_names(spark, layer_path) if name.startswith(_PREFIX)]


def current_version(spark: SparkSession, layer_path: str) -> str | None:
    """The folder of the last complete version, or None."""
    complete = (v for v in reversed(versions(spark, layer_path)) if fs_exists(spark, f"{v}/{ROW_COUNTS}/_SUCCESS"))
    return next(complete, None)


def superseded_versions(spark: SparkSession, layer_path: str) -> list[str]:
    """Versions before the current one, complete or not, that only readers from before the last run still need."""
    current = current_version(spark, layer_path)
    return [v for v in versions(spark, layer_path) if current is not None and v < current]


def write_version(spark: SparkSession, layer_path: str, tables: Mapping[str, DataFrame]) -> str:
    """Write the tables as a new version, which then is the current one; return its folder."""
    last = versions(spark, layer_path)
    number = int(last[-1].rsplit("/", 1)[1].split("-")[1]) + 1 if last else 1
    version = f"{layer_path}/{_PREFIX}{number:08d}-{uuid4().hex[:12]}"
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}", compression="zstd")  # ids hardly shrink with the default
    row_counts(read_version(spark, version, tuple(tables))).coalesce(1).write.parquet(f"{version}/{ROW_COUNTS}")
    return version


def read_version(spark: SparkSession, version: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The tables of one version by name."""
    return {n: spark.read.parquet(f"{version}/{n}") for n in names}


def version_counts(spark: SparkSession, version: str) -> DataFrame:
    """The row counts that were saved with a version: ``table_name`` and ``row_count``."""
    return spark.read.parquet(f"{version}/{ROW_COUNTS}")


def read_layer(spark: SparkSession, layer_path: str, names: Sequence[str] = tuple(LAYER_NAMES.values())) -> dict[str, DataFrame]:
    """The current tables of one layer folder, by table name.

    They stay what they are now when a later run writes a new version.
    """
    return read_version(spark, current_version(spark, layer_path) or layer_path, names)
