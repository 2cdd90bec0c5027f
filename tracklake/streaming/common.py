"""Building blocks shared by the streaming jobs.

Sources are Parquet folders read as file streams: every new file is
picked up once, and the source's progress lives in the query's
checkpoint folder.

Sinks use ``foreachBatch`` with a batch log: each micro-batch is written
to the log under its own ``batch`` partition (and its run dates), with
dynamic partition overwrite.  A batch replayed after a restart rewrites
exactly its own partitions, so nothing is lost or doubled.  Derived
tables are then rebuilt for the dates the batch touched, from the log,
with the same operators the batch jobs use; rebuilding replaces a date
whole, which is how a newer capture retracts what an older one produced.
Logs are only ever added to, so a stop at any point loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.sources import lake


# Files of one micro-batch, at most.
MAX_FILES = 1000


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Parquet files of *folder* matching *file_glob*, as a stream.

    A backlog is worked off in batches of *max_files_per_trigger* files.
    """
    return (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder))


class BatchLog:
    """Micro-batch rows stored by run date and batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Store one micro-batch; returns the run dates it holds.

        The dates are read from the folders the write created, so the
        batch is computed only once.
        """
        rows = batch.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", "dt")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "batch").parquet(self.path))
        return self.dates_of_batch(batch_id)

    def dates_of_batch(self, batch_id: int) -> list[str]:
        """Dates holding a folder for *batch_id* (one glob call, no data read)."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/dt=*/batch={batch_id}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.globStatus(pattern) or []
        return sorted(s.getPath().getParent().getName()[3:] for s in found)

    def read(self, dates: list[str] | None = None) -> DataFrame | None:
        """The logged rows of *dates* (all when None); None before the first batch."""
        present = lake.written_dates(self.spark, self.path)
        if dates is not None:
            present = [d for d in present if d in set(dates)]
        if not present:
            return None
        df = (self.spark.read.option("basePath", self.path)
              .parquet(*[lake.date_dir(self.path, d) for d in present]))
        return df.withColumn("dt", F.col("dt").cast("string"))


def rebuild_dates(spark: SparkSession, log: BatchLog, dates: list[str], view: Callable[[DataFrame], DataFrame],
                  target: str) -> None:
    """Recompute *view* over the log for *dates* and replace those dates in *target*.

    The view is checkpointed once (to the shared checkpoint folder) so it
    is computed a single time; a date whose view is now empty is
    rewritten with zero rows, so results of a superseded capture vanish.
    """
    if not dates:
        return
    logged = log.read(dates)
    if logged is None:
        return
    lake.shared_dir(spark)
    out = view(logged).checkpoint()
    with_rows = {r["dt"] for r in out.select("dt").distinct().collect()}
    lake.write_dated(out, target)
    for dt in sorted(set(dates) - with_rows):
        lake.write_empty_date(spark, out.schema, target, dt)


def once_per_batch(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the micro-batch is computed once.

    The function runs several actions on the batch (its dates, the log
    write); persisting it keeps a stateful plan from running again for
    each of them.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", stateful: bool = False) -> None:
    """Run a foreachBatch stream over everything available now, then stop.

    A *stateful* stream's batches are persisted for the duration of the
    batch function, so the stateful operator runs once per batch.
    """
    handler = once_per_batch(process) if stateful else process
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
