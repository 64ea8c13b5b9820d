"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabgrade.session import work_folder
from tabgrade.sources.tables import write_table


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage: later jobs read it instead of repeating the work,
    and Spark knows its size in bytes when it plans joins.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
