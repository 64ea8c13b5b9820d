"""The streaming jobs run over a folder of tables, each with its own output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabgrade.plans.model_jobs import saved_models
from tabgrade.session import work_folder
from tabgrade.settings import DEFAULT_MODEL_KEY
from tabgrade.sources.tables import read_table
from tabgrade.streaming import ingest as SI
from tabgrade.streaming import jobs as SJ
from tabgrade.streaming.sinks import table_pattern


def _samples(spark: SparkSession, root: str):
    return table_pattern(root, "lab_samples"), read_table(spark, root, "lab_samples").schema


def stream_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arriving rows per UTC hour of receipt, read as a stream."""
    source, schema = _samples(spark, root)
    return SJ.hourly_arrivals(spark, source, schema, work_folder(spark, "hourly_arrivals"))


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows received more than a week after measurement, read as a stream."""
    source, schema = _samples(spark, root)
    return SJ.late_rows(spark, source, schema, work_folder(spark, "late_rows"))


def stream_dedup_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered batch line, repeated deliveries dropped, read as a stream."""
    source, schema = _samples(spark, root)
    return SJ.dedup_redeliveries(spark, source, schema, work_folder(spark, "dedup"))


def stream_score_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Score-batch rows scored by the default model as they arrive."""
    source, schema = _samples(spark, root)
    model = saved_models(spark, root, [DEFAULT_MODEL_KEY])[DEFAULT_MODEL_KEY]
    return SJ.score_arrivals(spark, source, schema, read_table(spark, root, "lab_batches"),
                             model, work_folder(spark, "score_arrivals"))


def stream_ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines typed as they arrive; returns the typed table."""
    schema = read_table(spark, root, "landing_lines").schema
    typed, _ = SI.ingest_lines_stream(spark, table_pattern(root, "landing_lines"), schema,
                                      read_table(spark, root, "lab_batches"),
                                      work_folder(spark, "stream_ingest"))
    return typed


# Oracle SQL (DuckDB): the final result each stream must reach once the whole
# table has been read.

HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, COUNT(*) AS rows,
       COUNT(DISTINCT batch_id) AS batches, COUNT(quality) AS labelled
FROM lab_samples GROUP BY 1"""

LATE_ROWS_SQL = """
SELECT sample_id, batch_id, line_no, measured_at, received_at,
       (epoch_us(received_at) - epoch_us(measured_at)) / 86400000000.0 AS lag_days
FROM lab_samples
WHERE measured_at IS NOT NULL
  AND epoch_us(received_at) - epoch_us(measured_at) > CAST(604800000000 AS BIGINT)"""

DEDUP_REDELIVERIES_SQL = """
SELECT DISTINCT batch_id, line_no, sample_id, received_at, quality FROM lab_samples"""
