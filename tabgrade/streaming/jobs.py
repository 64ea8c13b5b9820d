"""Streaming jobs: arrivals per hour, late rows, redelivery removal, daily accuracy,
scoring on arrival and continuous ingestion of landing lines.

Each job runs its stream over everything available, keeps offsets and state
in a checkpoint below its output folder, and returns the final result read
back as a batch DataFrame.  Running a job again with the same output folder
resumes where it stopped: nothing is lost and nothing counted twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabgrade.functions.columns import (all_present, normalized_role, present, utc_date,
                                        valid_label)
from tabgrade.functions.joins import join_dimension
from tabgrade.operators import models as MD
from tabgrade.operators.batches import is_late, lag_micros
from tabgrade.settings import HOLDOUT_ROLES, MEASUREMENTS, SCORE
from tabgrade.streaming.sinks import (append_files, latest_versions, read_stream,
                                      upsert_changelog)

_MICROS_PER_DAY = 86_400 * 1_000_000


def hourly_arrivals(spark: SparkSession, source: str, schema: StructType, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, distinct batches and labelled rows per UTC hour of receipt.

    The stream keeps one group per (hour, batch) in its state; every late
    row updates its hour however late it arrives.  Result:
    ``(window_start, rows, batches, labelled)``.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    per_batch = rows.groupBy(F.window("received_at", "1 hour")["start"].alias("window_start"),
                             "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("quality").alias("labelled"))
    upsert_changelog(per_batch, f"{out}/changelog", f"{out}/_checkpoint")
    final = latest_versions(spark, f"{out}/changelog", ["window_start", "batch_id"],
                            ["rows", "labelled"])
    return final.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("labelled").cast("bigint").alias("labelled"))


def late_rows(spark: SparkSession, source: str, schema: StructType, out: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows received more than a week after they were measured, with the lag in days."""
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    late = rows.where(is_late()).select(
        "sample_id", "batch_id", "line_no", "measured_at", "received_at",
        (lag_micros() / F.lit(float(_MICROS_PER_DAY))).alias("lag_days"))
    append_files(late, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


def dedup_redeliveries(spark: SparkSession, source: str, schema: StructType, out: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per (batch_id, line_no): repeated deliveries of a line are dropped, while
    re-measurements (same sample, other line) stay.

    The seen keys live in the streaming state store (RocksDB by default in
    these sessions), partitioned by key over the shuffle partitions.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    firsts = rows.dropDuplicates(["batch_id", "line_no"]).select(
        "batch_id", "line_no", "sample_id", "received_at", "quality")
    append_files(firsts, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")


def daily_accuracy(spark: SparkSession, source: str, schema: StructType, batches: DataFrame,
                   grade: Column, out: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Daily accuracy of a grading rule on labelled holdout rows, by UTC day of measurement.

    ``grade`` is a column expression over the row's measurements (a rule, or
    a model's output column).  Rows need a grade in 0..10, a present alcohol
    value and a measurement time; late rows update their own day, however late.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    holdout = batches.where(normalized_role("role").isin(*HOLDOUT_ROLES)).select("batch_id")
    pairs = join_dimension(rows, holdout, "batch_id").where(
        valid_label() & present("alcohol") & F.col("measured_at").isNotNull())
    per_day = pairs.groupBy(utc_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(grade == F.col("quality")).alias("correct"))
    upsert_changelog(per_day, f"{out}/changelog", f"{out}/_checkpoint")
    final = latest_versions(spark, f"{out}/changelog", ["day"], ["n", "correct"])
    return final.select("day", F.col("n").cast("bigint").alias("n"),
                        F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"))


def score_arrivals(spark: SparkSession, source: str, schema: StructType, batches: DataFrame,
                   model: PipelineModel, out: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score usable rows of score batches as they arrive, one prediction per (batch_id,
    line_no); repeated deliveries of a line are scored once."""
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    score_ids = batches.where(normalized_role("role") == SCORE).select("batch_id")
    usable = join_dimension(rows, score_ids, "batch_id").where(all_present(MEASUREMENTS))
    firsts = usable.dropDuplicates(["batch_id", "line_no"])
    scored = MD.score(model, firsts, keep=["batch_id", "line_no", "sample_id", "received_at"])
    append_files(scored, f"{out}/rows", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/rows")
