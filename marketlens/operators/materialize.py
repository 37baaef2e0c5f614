"""Compute a frame once when a plan reads it several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate results: ``spark.checkpoint.dir``.

    A session without that setting, such as a local one, uses ``_checkpoints``
    inside its warehouse folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and return a frame reading it back.

    Operators that read their input more than once (cut points, then ranks;
    a total, then each row's share) would otherwise re-run the joins and
    aggregations behind it for every read. The written copy lives in the
    shared folder, so it survives lost executors, and its lineage starts there.
    Set ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark
    remove copies that no frame refers to any more.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
