"""Incremental upsert of keyed silver tables from a stream of raw rows.

A keyed silver table (orders, reviews) keeps, per key, the raw row that comes
first under a total order. Instead of re-cleaning the whole raw table, newly
arrived raw files are read with Structured Streaming and each micro-batch is
merged into the table by key:

* a new key is inserted;
* for a known key, the arriving row replaces the stored one only when it comes
  first under the order; a re-sent row equal to the stored one changes nothing.

Storage is merge-on-read. A table lives under one root folder::

    <root>/log/batch_id=<n>/   Parquet: the rows of micro-batch n that won
    <root>/_checkpoint/        the stream's offsets and commits

Each micro-batch appends only the rows that beat the winner stored by earlier
batches, so the log holds, per key, a short chain of improving rows. Reading
the table keeps the first row per key over the log and cleans it, which is the
same keep-first the full refresh runs, so the result equals the full refresh
whatever the batch boundaries or arrival order.

Restarts: the stream's checkpoint records which source files each batch read.
Spark re-runs an uncommitted batch under the same batch id after a stop. A
batch whose folder is marked complete (``_SUCCESS``) is skipped, and a batch
compares only with batches before it, so a replay writes the same rows again
and never changes the table. A replay that lands on a half-written batch folder
only appends copies of rows already there, which keep-first ignores. Nothing is
ever deleted.

At scale the lookup of stored winners is a semi-join of the log with the
batch's keys: Spark broadcasts the keys when a batch is small (AQE measures it
at run time) and shuffles both sides by key otherwise. Dedup of the batch and
of the log use ``row_number() = 1``, which Spark limits per key on the map side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlens.operators import keep_first
from marketlens.sources.files import fs_exists, fs_status

BATCH_COL = "batch_id"
_NEW = "_arrived"


def file_version(spark: SparkSession, path: str) -> str:
    """A suffix that changes with the content of a single file: its time and length. Empty for a folder."""
    status = fs_status(spark, path)
    return "" if status is None or status.isDirectory() else f"-{status.getModificationTime()}-{status.getLen()}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table stored as a folder or as one file.

    The stream source lists a folder; a single file is given as a glob that
    matches exactly that file's name.
    """
    status = fs_status(spark, path)
    if status is None or status.isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


class KeyedUpsert:
    """One keyed table kept current from a stream of raw rows.

    ``schema`` is the raw schema, ``key`` the key column, ``order`` the other
    raw columns in the order that decides which row wins (ascending, NULLs
    last), and ``clean`` maps the winning raw rows to the published table.
    """

    def __init__(
        self,
        root: str,
        schema: StructType,
        key: str,
        order: Sequence[str],
        clean: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = list(order)
        self.clean = clean

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_checkpoint"

    def _log_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(BATCH_COL, IntegerType())])

    def log(self, spark: SparkSession) -> DataFrame | None:
        """Every logged winning row with its batch id, or None before the first write."""
        if not fs_exists(spark, self.log_path):
            return None
        return spark.read.schema(self._log_schema()).parquet(self.log_path)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the table by key."""
        spark = batch.sparkSession
        out = f"{self.log_path}/{BATCH_COL}={batch_id}"
        if fs_exists(spark, f"{out}/_SUCCESS"):
            return
        arrived = keep_first(batch.select(*self.schema.names), self.key, self.order).withColumn(_NEW, F.lit(1))
        logged = self.log(spark)
        candidates = arrived
        if logged is not None:
            stored = (
                logged.where(F.col(BATCH_COL) < batch_id)
                .drop(BATCH_COL)
                .join(arrived.select(self.key), self.key, "left_semi")
                .withColumn(_NEW, F.lit(0))
            )
            candidates = arrived.unionByName(stored)
        # On a tie with a stored row (a re-sent copy) the stored row wins.
        winners = keep_first(candidates, self.key, [*self.order, _NEW]).where(F.col(_NEW) == 1).drop(_NEW)
        winners.write.mode("append").parquet(out)

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Read raw Parquet files at ``source_path`` as a stream and merge every batch.

        The query processes what is available now, then stops; run it again
        when new files arrive and it resumes from its checkpoint.
        """
        reader = spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return (
            reader.parquet(stream_source_path(spark, source_path))
            .writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    def run(self, spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> None:
        """Merge everything now available at ``source_path`` and wait until done."""
        query = self.start(spark, source_path, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def table(self, spark: SparkSession) -> DataFrame:
        """The current table: the first logged row per key, cleaned."""
        logged = self.log(spark)
        if logged is None:
            logged = spark.createDataFrame([], self._log_schema())
        return self.clean(logged.drop(BATCH_COL))

    def compact(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the current table as plain Parquet at ``path`` and return a read of it."""
        self.table(spark).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


class RetractableUpsert(KeyedUpsert):
    """A keyed table fed by numbered rows, some of which take earlier rows back.

    A row with a NULL ``retracts_row_id`` is an ordinary one. Any other row
    cancels the rows of the same key that have the ``row_id`` it names, whether
    they arrived before it or come later. The log therefore keeps every row: the
    next one of a key must be able to take the place of a cancelled one.
    """

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the rows of one micro-batch that have a key to the log, each once."""
        out = f"{self.log_path}/{BATCH_COL}={batch_id}"
        if not fs_exists(batch.sparkSession, f"{out}/_SUCCESS"):
            batch.select(*self.schema.names).where(F.col(self.key).isNotNull()).distinct().write.mode("append").parquet(out)

    def table(self, spark: SparkSession) -> DataFrame:
        """The current table: the first row per key among those not cancelled, cleaned."""
        logged = self.log(spark)
        if logged is None:
            logged = spark.createDataFrame([], self._log_schema())
        gone = logged.where("retracts_row_id is not null").select(self.key, F.col("retracts_row_id").alias("row_id"))
        rows = logged.where("retracts_row_id is null").join(gone, [self.key, "row_id"], "left_anti")
        return self.clean(rows.drop(BATCH_COL, "row_id", "retracts_row_id"))
