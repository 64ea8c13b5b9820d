"""Regain delimited lines that ingestion rejects for a decimal comma or a repeated column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.functions.columns import is_null_marker, parse_decimal
from tabgrade.functions.joins import join_dimension
from tabgrade.settings import LABEL, MEASUREMENTS
from tabgrade.sources.ingest import TYPED_COLUMNS, TYPED_SCHEMA, data_lines
from tabgrade.sources.tables import replace_batches

DECIMAL_COMMA, REPEATED_COLUMN = "decimal_comma", "repeated_column"
RECOVERED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_SCHEMA) + ", repairs array<string>"

_COMMA = r"^[+-]?[0-9]+,[0-9]+$"


def recovered_lines(lines: DataFrame, fields: DataFrame, features: Sequence[str] = MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Typed rows of the lines that become acceptable by a repair, with the ``repairs`` each needed.

    Unless the separator is a comma, ``7,4`` is read as 7.4.  A column that the header
    repeats is one column where its numbers on the line are equal; missing values don't count.
    Lines that ingestion accepts are never among the result.
    """
    names = (*features, label)
    places = [F.array_sort(F.collect_list(F.when(F.col("name") == n, F.col("position")))).alias(f"at_{n}") for n in names]
    layout = fields.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_header"), F.bool_or("collides").alias("repeated"), *places)
    complete = F.lit(True)
    for n in features:
        complete = complete & (F.size(f"at_{n}") > 0)
    data = join_dimension(data_lines(lines), layout.where(complete), "batch_id").where(F.size("fields") == F.col("n_header"))

    def comma(f):
        return (F.col("sep") != ",") & f.rlike(_COMMA)

    filled = data.withColumns({f"at_{n}": F.filter(F.transform(f"at_{n}", lambda p: F.element_at("fields", p)), lambda f: ~is_null_marker(f)) for n in names})
    typed = filled.withColumns({n: F.transform(f"at_{n}", lambda f: parse_decimal(F.when(comma(f), F.translate(f, ",", ".")).otherwise(f))) for n in names})
    good, commas = F.lit(True), F.lit(False)
    for n in names:
        good = good & F.forall(n, lambda x: x.isNotNull()) & ((F.size(n) == 0) | (F.array_min(n) == F.array_max(n)))
        commas = commas | F.exists(f"at_{n}", comma)
    repairs = F.array_compact(F.array(F.when(commas, F.lit(DECIMAL_COMMA)), F.when(F.col("repeated"), F.lit(REPEATED_COLUMN))))
    grade = F.array_max(label)
    rows = typed.where(good & F.coalesce(grade == F.floor(grade), F.lit(True))).withColumn("repairs", repairs).where(F.size("repairs") > 0)
    return rows.select(F.col("batch_id").cast("bigint").alias("batch_id"), F.col("line_no").cast("bigint").alias("line_no"),
                       *[F.array_max(n).alias(n) for n in features], grade.try_cast("int").alias(label), "repairs")


def recover(lines: DataFrame, fields: DataFrame, path: str) -> None:
    """Write the recovered lines to a table of their own.

    Its rows have the columns of ingested ones, so that training and scoring can take
    both.  Recovering a batch again replaces its rows.  Read the table with
    :func:`tabgrade.sources.tables.read_batches` and ``RECOVERED_SCHEMA``.
    """
    replace_batches(recovered_lines(lines, fields).select(*TYPED_COLUMNS, "repairs"), lines, path)
