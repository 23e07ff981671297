"""A keyed table maintained by a streaming query through an append-only change log.

Each micro-batch writes its rows into its own ``batch_id`` partition, with
dynamic partition overwrite, so a batch that is replayed after a failure
replaces its own earlier attempt instead of adding to it. Together with the
query's checkpoint (source offsets and aggregation state) every input row is
counted once across stops and restarts. Readers resolve the current value of
each key from the log; compaction is a plain rewrite of that result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def writer(self):
        """foreachBatch function appending a batch under its batch id."""
        path = self.path

        def write(batch: DataFrame, batch_id: int) -> None:
            (batch.withColumn("batch_id", F.lit(int(batch_id)))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))

        return write

    def exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def latest(self, spark: SparkSession, values: list[str]) -> DataFrame:
        """Current row per key: the values written by the newest batch."""
        log = self.read(spark)
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        return newest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything currently available, then stop (resumable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, schema, source: str, max_files: int | None = None) -> DataFrame:
    """Stream the parquet files of ``source`` (a folder, or one file read through its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)


def paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
