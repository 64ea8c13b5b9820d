"""Grade delimited files line by line, and write them back with the grades."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.functions.columns import all_present, strip_cr
from tabgrade.plans.model_jobs import saved_models
from tabgrade.session import work_folder
from tabgrade.settings import DEFAULT_MODEL_KEY, MEASUREMENTS, SCORE
from tabgrade.sources import delimited as DL
from tabgrade.sources import headers as H
from tabgrade.sources import ingest as IG
from tabgrade.sources.tables import in_roles, read_table, stored

#: Name of the column that graded files gain.
GRADE_COLUMN = "predicted quality"


def grade_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """``batch_id, line_no, prediction, reason``: a grade for each data line, or why it has none.

    ``lines`` has ``batch_id, line_no, line, sep``.  Columns are bound by each header's names.
    Reasons are those of ingestion, and 'missing_value' for a good line without all
    measurements.
    """
    parsed = IG.parse_lines(lines, H.header_fields(lines))
    reason = F.coalesce("reason", F.when(~all_present(MEASUREMENTS), F.lit("missing_value")))
    # lines without a grade pass through the model with zeros, so that all lines take one pass
    ready = parsed.select("batch_id", "line_no", reason.alias("reason"), *MEASUREMENTS).withColumns(
        {m: F.when(F.col("reason").isNull(), F.col(m)).otherwise(0.0) for m in MEASUREMENTS})
    return model.transform(ready).select("batch_id", "line_no", F.when(F.col("reason").isNull(), F.col("grade")).alias("prediction"), "reason")


def write_graded_files(lines: DataFrame, grades: DataFrame, folder: str) -> None:
    """Write each batch's file to ``folder/batch_id=<id>/`` with the grades as a last column.

    Tasks write ranges of lines.  The parts of a file, in order of their names, hold
    its lines in order, so one long file is written by many tasks.  The header gains
    the column's name, lines without a grade an empty field; blank lines and line
    ends stay as they are.
    """
    seps = lines.select("batch_id", "sep").distinct()
    whole = DL.batch_file_lines(lines).join(seps, "batch_id").join(grades.select("batch_id", "line_no", "prediction", F.lit(True).alias("data")), ["batch_id", "line_no"], "left")
    field = F.when(F.col("line_no") == 1, F.lit(GRADE_COLUMN)).when(F.col("data"), F.coalesce(F.col("prediction").cast("string"), F.lit("")))
    end = F.when(F.col("line").endswith("\r"), F.lit("\r")).otherwise(F.lit(""))
    line = F.when(field.isNull(), F.col("line")).otherwise(F.concat(strip_cr("line"), F.col("sep"), field, end))
    ordered = stored(whole.select("batch_id", "line_no", line.alias("line")), "graded-lines").repartitionByRange("batch_id", "line_no")
    (ordered.sortWithinPartitions("batch_id", "line_no").select("batch_id", "line")
     .write.partitionBy("batch_id").option("lineSep", "\n").text(folder))


def score_delimited_files(spark: SparkSession, root: str, key: str = DEFAULT_MODEL_KEY, folder: str | None = None) -> DataFrame:
    """Grade every line of the delimited score batches, and write the files with their grades to ``folder``."""
    batches = in_roles(read_table(spark, root, "lab_batches"), read_table(spark, root, "lab_batches"), [SCORE])
    lines = DL.delimited_lines(batches, read_table(spark, root, "landing_lines"))
    grades = stored(grade_lines(lines, saved_models(spark, root, [key])[key]), "line-grades")
    write_graded_files(lines, grades, folder or work_folder(spark, "graded_files"))
    return grades
