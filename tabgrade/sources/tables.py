"""Loading the lab tables and attaching batch roles.

Tables are Parquet datasets named after the table below one root folder.
Reads name only the columns a job uses, so Spark prunes the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabgrade.functions.columns import normalized_role
from tabgrade.functions.joins import join_dimension
from tabgrade.session import work_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def batch_roles(batches: DataFrame) -> DataFrame:
    """``(batch_id, role)`` with the role trimmed and case-folded."""
    return batches.select("batch_id", normalized_role("role").alias("role"))


def with_role(samples: DataFrame, batches: DataFrame, how: str = "left") -> DataFrame:
    """Attach each row's normalised batch role (null for an unknown batch when ``how='left'``)."""
    return join_dimension(samples, batch_roles(batches), "batch_id", how)


def in_roles(samples: DataFrame, batches: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Rows of batches whose normalised role is one of ``roles`` (a semi-join, columns unchanged)."""
    chosen = batch_roles(batches).where(F.col("role").isin(*roles)).select("batch_id")
    return join_dimension(samples, chosen, "batch_id", "left_semi")


def samples_of_roles(spark: SparkSession, root: str, roles: Iterable[str]) -> DataFrame:
    """``lab_samples`` rows of batches with one of the given roles."""
    samples = read_table(spark, root, "lab_samples")
    batches = read_table(spark, root, "lab_batches")
    return in_roles(samples, batches, roles)


def replace_batches(df: DataFrame, batches: DataFrame, path: str) -> None:
    """Write ``df`` below ``path`` by batch, so that each batch named in ``batches`` holds just its rows of ``df``.

    An overwrite replaces only partitions that it writes, so every batch also
    gets one row without a line number, which :func:`read_batches` leaves out: a
    batch that yields no rows any more thus loses its old ones.  Rebalancing gives
    small batches one file each and splits large ones.
    """
    named = batches.select(F.col("batch_id").cast("bigint").alias("batch_id")).where("batch_id is not null").distinct()
    rows = df.unionByName(named, allowMissingColumns=True).hint("rebalance", "batch_id")
    write_table(rows, path, partition_by=["batch_id"], replace_partitions=True)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows that :func:`replace_batches` wrote below ``path``."""
    return spark.read.schema(schema).parquet(path).where("line_no is not null")


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                replace_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``replace_partitions`` the write replaces only the partitions present
    in ``df`` (dynamic partition overwrite), so rewriting one batch leaves the
    others untouched.  Otherwise the path must not hold data yet: nothing
    already there is ever removed.
    """
    cols = list(partition_by)
    if replace_partitions:
        if not cols:
            raise ValueError("replacing partitions needs partition columns")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("errorifexists")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back, so that
    later jobs neither repeat its work nor depend on executors that may be lost."""
    path = work_folder(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
