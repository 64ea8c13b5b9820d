"""Sources, sinks and run control shared by the streaming jobs.

Exactly-once output comes from two patterns:

* row outputs use the file sink, whose commit log lists only files of
  committed micro-batches;
* aggregates run in update mode and each micro-batch writes its changed
  groups into its own ``epoch=<id>`` partition of a changelog with dynamic
  partition overwrite, so a micro-batch replayed after a failure rewrites
  its own partition instead of adding to it.  Reading takes the newest
  version of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def table_pattern(root: str, name: str) -> str:
    """A path pattern matching table ``name`` below ``root``, whether it is one Parquet file
    or a folder of them (the file stream source only lists folders and patterns)."""
    return f"{root.rstrip('/')}/{name}.parq[u]et"


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` (a folder or a path pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Run a streaming query over everything available now, then stop.

    The checkpoint keeps the offsets (and any state), so running it again
    later picks up only what arrived since.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_files(stream: DataFrame, path: str, checkpoint: str,
                 partition_by: Sequence[str] = ()) -> None:
    """Append a stream's rows to a Parquet folder through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def epoch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/epoch=<id>``, replacing
    that partition if the micro-batch runs again."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    return write


def upsert_changelog(aggregated: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode into an epoch-partitioned changelog."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(epoch_writer(path))
    run_available(writer, checkpoint)


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """The newest version of every group in a changelog written by :func:`upsert_changelog`."""
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), F.col("epoch"))
    return log.groupBy(*keys).agg(newest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c)
                                                                     for c in values])
