"""Continuous ingestion of landing lines, with lines held until their header is known.

A line delivered again is dropped by the stream's state, which is keyed by batch
and line and so spreads a large batch over all tasks.  Lines of a delimited batch
may arrive before its header.  Every micro-batch types

* its own data lines whose batch header is known by now, and
* waiting lines of earlier micro-batches whose header arrived in this one,

with exactly the rules of the batch ingestion, and records its headers and the
lines that still wait.  Typed lines are never read again.  Outputs go to the
micro-batch's own ``epoch=<id>`` partitions, so a replay after a failure
rewrites them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabgrade.functions.columns import is_blank
from tabgrade.functions.joins import join_dimension
from tabgrade.sources import headers as H
from tabgrade.sources import ingest as IG
from tabgrade.streaming.sinks import read_stream, run_available

LINE_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("line_no", LongType()),
    StructField("line", StringType()), StructField("sep", StringType()),
    StructField("epoch", LongType())])


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def ingest_lines_stream(spark: SparkSession, source: str, schema: StructType,
                        batches: DataFrame, out: str,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest landing lines as they arrive; returns the typed and quarantine tables."""
    seps = batches.where(F.col("arrives_as") == "delimited").select("batch_id", "sep")
    headers_path, waiting_path = f"{out}/headers", f"{out}/waiting"
    typed_path, quarantine_path = f"{out}/typed", f"{out}/quarantine"

    def process(batch: DataFrame, epoch_id: int) -> None:
        lines = join_dimension(batch, seps, "batch_id").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_epoch(lines.where(F.col("line_no") == 1), headers_path, epoch_id)
            headers = _read(spark, headers_path, LINE_SCHEMA).where(F.col("epoch") <= epoch_id)
            known = headers.select("batch_id").distinct()
            own = lines.where((F.col("line_no") > 1) & ~is_blank("line"))
            _write_epoch(own.join(known, "batch_id", "left_anti"), waiting_path, epoch_id)

            data = own.join(known, "batch_id", "left_semi")
            fresh = headers.where(F.col("epoch") == epoch_id).select("batch_id").distinct()
            if not fresh.isEmpty():
                waiting = _read(spark, waiting_path, LINE_SCHEMA).where(F.col("epoch") < epoch_id)
                data = data.unionByName(waiting.join(fresh, "batch_id", "left_semi").drop("epoch"))
            header_lines = headers.drop("epoch").join(data.select("batch_id").distinct(),
                                                      "batch_id", "left_semi")
            parsed = IG.parse_lines(data, H.header_fields(header_lines))
            _write_epoch(IG.accepted(parsed), typed_path, epoch_id)
            _write_epoch(IG.rejected(parsed), quarantine_path, epoch_id)
        finally:
            lines.unpersist()

    stream = (read_stream(spark, source, schema, max_files_per_trigger)
              .select("batch_id", "line_no", "line").dropDuplicates(["batch_id", "line_no"]))
    run_available(stream.writeStream.foreachBatch(process), f"{out}/_checkpoint")

    epoch = [StructField("epoch", LongType())]
    typed_cols = StructType(IG.TYPED_SCHEMA.fields + epoch)
    quarantine_cols = StructType(IG.QUARANTINE_SCHEMA.fields + epoch)
    typed = _read(spark, typed_path, typed_cols).select(*IG.TYPED_COLUMNS)
    quarantine = _read(spark, quarantine_path, quarantine_cols).select(*IG.QUARANTINE_COLUMNS)
    return typed, quarantine
