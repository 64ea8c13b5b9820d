"""Checks on delivered batches: inventory, row counts, repeats and re-measurements.

Deliveries repeat and samples are re-measured, so nothing here removes rows;
these operators only measure.  Per-batch figures use grouped aggregates with
partial aggregation, which keeps a batch holding a large share of all rows
from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.functions.columns import is_blank, normalized_role
from tabgrade.settings import LATE_AFTER_DAYS, MEASUREMENTS

_MICROS_PER_DAY = 86_400 * 1_000_000


def lag_micros(received: str = "received_at", measured: str = "measured_at"):
    """Microseconds between measurement and receipt."""
    return F.unix_micros(F.col(received)) - F.unix_micros(F.col(measured))


def is_late(days: int = LATE_AFTER_DAYS):
    """True when a row was received more than ``days`` after it was measured (false if unknown)."""
    return F.coalesce(lag_micros() > F.lit(days * _MICROS_PER_DAY), F.lit(False))


def batch_inventory(batches: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per table batch: role, rows, distinct lines, labelled rows, time range, late rows."""
    per_batch = samples.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count("quality").alias("labelled_rows"),
        F.min("measured_at").alias("first_measured"),
        F.max("measured_at").alias("last_measured"),
        F.count_if(is_late()).alias("late_rows"))
    tables = batches.where(F.col("arrives_as") == "table").select(
        "batch_id", normalized_role("role").alias("role"))
    zero = F.lit(0).cast("bigint")
    return tables.join(per_batch, "batch_id", "left").select(
        "batch_id", "role",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_lines", zero).alias("distinct_lines"),
        F.coalesce("labelled_rows", zero).alias("labelled_rows"),
        "first_measured", "last_measured",
        F.coalesce("late_rows", zero).alias("late_rows"))


def received_rows(batches: DataFrame, samples: DataFrame, lines: DataFrame) -> DataFrame:
    """``(batch_id, received_rows)``: distinct data lines that arrived for every batch.

    A table batch counts distinct ``line_no`` in the typed rows; a delimited
    batch counts distinct non-blank lines after the header.  Repeated
    deliveries count once.
    """
    typed = samples.select("batch_id", "line_no").distinct()
    raw = (lines.where((F.col("line_no") > 1) & ~is_blank("line"))
           .select("batch_id", "line_no").distinct())
    typed_counts = typed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("typed_rows"))
    raw_counts = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    zero = F.lit(0).cast("bigint")
    return (batches.select("batch_id", "arrives_as")
            .join(typed_counts, "batch_id", "left").join(raw_counts, "batch_id", "left")
            .select("batch_id",
                    F.when(F.col("arrives_as") == "delimited", F.coalesce("raw_rows", zero))
                    .otherwise(F.coalesce("typed_rows", zero)).alias("received_rows")))


def declared_rows_mismatch(batches: DataFrame, samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Batches whose announced row count differs from what arrived, with the difference."""
    received = received_rows(batches, samples, lines)
    declared = batches.where(F.col("declared_rows").isNotNull()).select("batch_id", "declared_rows")
    return (declared.join(received, "batch_id")
            .where(F.col("declared_rows") != F.col("received_rows"))
            .select("batch_id", "declared_rows", "received_rows",
                    (F.col("received_rows") - F.col("declared_rows")).alias("diff")))


def duplicate_rows(samples: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows (all columns; null = null, NaN = NaN), repeats, distinct samples.

    Rows are told apart by their batch, line and sample numbers and a digest of all
    columns, so that long remarks stay out of the shuffle.  Nulls count in the
    digest, which would otherwise skip them.
    """
    digest = F.xxhash64(*samples.columns, *[F.isnull(c) for c in samples.columns])
    whole = (samples.groupBy("batch_id", "line_no", "sample_id", digest.alias("digest"))
             .agg(F.count(F.lit(1)).alias("copies")))
    return whole.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("sample_id").alias("distinct_samples"),
    ).select("batch_id", "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
             "distinct_samples")


def latest_per_sample(samples: DataFrame) -> DataFrame:
    """One current row per sample: latest measured_at (unknown counts as earliest), then
    latest received_at, largest batch_id, largest line_no; with the sample's row count.

    ``max`` over a struct ordered by those keys keeps one row per sample and task
    before the shuffle, where a window would send every row.
    """
    current = F.max(F.struct(
        F.col("measured_at").isNotNull().alias("k0"),
        F.col("measured_at").alias("k1"), F.col("received_at").alias("k2"),
        F.col("batch_id").alias("k3"), F.col("line_no").alias("k4"),
        F.col("quality").alias("quality"), F.col("alcohol").alias("alcohol")))
    return samples.groupBy("sample_id").agg(
        current.alias("c"), F.count(F.lit(1)).alias("n_rows")).select(
        "sample_id", F.col("c.k3").alias("batch_id"), F.col("c.k4").alias("line_no"),
        F.col("c.k1").alias("measured_at"), F.col("c.quality").alias("quality"),
        F.col("c.alcohol").alias("alcohol"), "n_rows")


def train_holdout_overlap(rows: DataFrame, train: Column, holdout: Column) -> DataFrame:
    """Sample numbers with rows on both sides of a train/holdout split.

    ``train`` and ``holdout`` are conditions on ``rows``.  ``identical`` is
    true when some training row and some holdout row of the sample agree on
    all eleven measurements (null equal to null).  One scan and one shuffle, by
    sample: both groupings, by measurement tuple and then by sample, use it.
    """
    tagged = rows.where(train | holdout).select(
        "sample_id", *MEASUREMENTS,
        train.cast("int").alias("is_train"), holdout.cast("int").alias("is_holdout")).repartition("sample_id")
    per_tuple = tagged.groupBy("sample_id", *MEASUREMENTS).agg(
        F.sum("is_train").alias("t"), F.sum("is_holdout").alias("h"))
    per_sample = per_tuple.groupBy("sample_id").agg(
        F.sum("t").cast("bigint").alias("train_rows"),
        F.sum("h").cast("bigint").alias("holdout_rows"),
        F.bool_or((F.col("t") > 0) & (F.col("h") > 0)).alias("identical"))
    return per_sample.where((F.col("train_rows") > 0) & (F.col("holdout_rows") > 0))
