"""Delimited batch files: write one text file per batch, scan it back by line.

A delimited batch lands as raw lines (``landing_lines``).  Writing it out
gives the headed text file the sender meant to deliver; scanning it back is
the delimited-file source every other step builds on.  Fields are split on
the batch's own separator without quote handling, so batches with ``;`` and
``,`` separators are read in one distributed pass instead of one read per
separator.

Line numbers survive the round trip exactly: every batch file holds one line
per line number (an empty line where a number is missing), and the scan
numbers lines with per-split counts and a prefix sum over the splits, so a
large file is still read by many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabgrade.functions.columns import is_blank, split_fields
from tabgrade.functions.joins import join_dimension
from tabgrade.sources.tables import stored

# Line numbers generated per task when filling gaps in a batch.
_SLOT_CHUNK = 100_000


def delimited_lines(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """``(batch_id, line_no, line, sep)`` for every landing line of a delimited batch."""
    seps = batches.where(F.col("arrives_as") == "delimited").select("batch_id", "sep")
    return join_dimension(lines.select("batch_id", "line_no", "line"), seps, "batch_id")


def batch_file_lines(lines: DataFrame) -> DataFrame:
    """One ``(batch_id, line_no, line)`` per line number from 1 to the batch's last line.

    A line number delivered twice appears once (repeats are identical), and a
    missing number becomes an empty line, so a line's position in the file is
    its line number.  Missing numbers are generated in chunks spread over
    tasks, so a very large batch does not fall to one task.
    """
    present = lines.select("batch_id", "line_no", "line").distinct()
    last = present.groupBy("batch_id").agg(F.max("line_no").alias("last"))
    chunks = last.select("batch_id", "last", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("last") - 1) / _SLOT_CHUNK)))
        .alias("chunk"))
    slots = chunks.select("batch_id", F.explode(F.sequence(
        F.col("chunk") * _SLOT_CHUNK + 1,
        F.least(F.col("last"), (F.col("chunk") + 1) * _SLOT_CHUNK))).alias("line_no"))
    gaps = (slots.join(present.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
            .withColumn("line", F.lit("")))
    return present.unionByName(gaps)


def write_batch_files(lines: DataFrame, folder: str) -> None:
    """Write each batch's lines, in line order, as one text file below ``folder``.

    The files land in ``folder/batch_id=<id>/``, one per batch; a file is
    written by one task, since a single file has a single writer.  Writing a
    batch again replaces only that batch's file.
    """
    ordered = (batch_file_lines(lines)
               .repartition("batch_id")
               .sortWithinPartitions("batch_id", "line_no"))
    (ordered.select("batch_id", "line").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").option("lineSep", "\n").text(folder))


def to_uri(path: str) -> str:
    """A fully qualified URI for a path (``file://`` for a local path without a scheme)."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + path[len("file:"):].replace("//", "/")
    return "file://" + os.path.abspath(path)


def batch_file_uris(folder: str, batch_ids: Sequence[int]) -> list[str]:
    """The URI addressing each batch's file below ``folder``."""
    base = to_uri(folder).rstrip("/")
    return [f"{base}/batch_id={int(b)}" for b in batch_ids]


def read_numbered_lines(spark: SparkSession, paths: Sequence[str], base_path: str | None = None
                        ) -> DataFrame:
    """Scan text files and number each line by its position in its file (from 1).

    Lines of one file split are read in order by one task, so a line's
    position is the rows of earlier splits of its file (a prefix sum over the
    few split counts) plus its place within its split.  The text is scanned once
    to count and once to number.
    """
    reader = spark.read.option("lineSep", "\n")
    if base_path:
        reader = reader.option("basePath", base_path)
    raw = reader.text(list(paths))
    extra = [c for c in raw.columns if c != "value"]
    tagged = raw.select(*extra, "value", F.input_file_name().alias("_file"),
                        F.input_file_block_start().alias("_block"),
                        F.monotonically_increasing_id().alias("_rid"))
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = join_dimension(tagged, stored(offsets, "split-offsets"), ["_file", "_block"])
    return numbered.select(
        *extra, F.col("_file").alias("file"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"), "value")


def scan_fields(numbered: DataFrame, seps: DataFrame) -> DataFrame:
    """Split scanned data lines into trimmed fields on their batch's separator.

    The header (line 1) and blank lines yield no row.  Result:
    ``(batch_id, line_no, n_fields, fields)``.
    """
    data = numbered.where((F.col("line_no") > 1) & ~is_blank("value"))
    with_sep = join_dimension(data, seps, "batch_id")
    fields = split_fields(F.col("value"), F.col("sep"))
    return with_sep.select(F.col("batch_id").cast("bigint").alias("batch_id"),
                           F.col("line_no").cast("bigint").alias("line_no"),
                           F.size(fields).alias("n_fields"), fields.alias("fields"))


def read_delimited(spark: SparkSession, folder: str, seps: DataFrame,
                   batch_ids: Sequence[int] | None = None) -> DataFrame:
    """Scan the batch files below ``folder`` and return each data line's fields.

    ``seps`` maps ``batch_id`` to its separator.  With ``batch_ids`` every
    batch file is addressed by its own full URI (any scheme the cluster
    mounts: ``file://``, ``hdfs://``, ``s3a://``) instead of by the folder.
    """
    if batch_ids is None:
        numbered = read_numbered_lines(spark, [folder])
    elif batch_ids:
        numbered = read_numbered_lines(spark, batch_file_uris(folder, batch_ids),
                                       base_path=to_uri(folder))
    else:
        return spark.createDataFrame(
            [], "batch_id bigint, line_no bigint, n_fields int, fields array<string>")
    return scan_fields(numbered, seps)


def read_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ";",
             schema: str | None = None) -> DataFrame:
    """Read headed delimited files with Spark's CSV reader and clean their column names.

    ``path`` may be any file-system URI (``file://``, ``hdfs://``, ``s3a://``)
    or a list of them.  Column names are normalised as in
    :func:`normalize_columns`.  Types are inferred unless ``schema`` (a DDL string)
    is given: its columns are then bound by clean name, whatever their order in the
    file, and returned in its own order.  A file whose header differs from the
    first one's is an error.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("enforceSchema", False)
    if schema is None:
        return normalize_columns(reader.option("inferSchema", True).csv(path))
    types = {clean_name(f.name): f.dataType for f in StructType.fromDDL(schema).fields}
    header = reader.csv(path).columns
    missing = set(types) - {clean_name(c) for c in header}
    if missing:
        raise ValueError(f"the file has no columns {sorted(missing)}")
    named = StructType([StructField(c, types.get(clean_name(c), StringType())) for c in header])
    return normalize_columns(reader.schema(named).csv(path)).select(*types)


def clean_name(raw: str) -> str:
    """Normalise one header name: trim, drop surrounding double quotes, trim, lower-case,
    and turn runs of inner blanks into one underscore."""
    return re.sub(r"\s+", "_", raw.strip().strip('"').strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its clean name; two columns with the same clean name are an
    error naming them."""
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def describe_schema(df: DataFrame) -> DataFrame:
    """The table's schema as rows: position (from 1), name, type, nullable."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, name string, type string, nullable boolean")
