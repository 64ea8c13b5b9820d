"""Exchange values at random among all rows of a table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.functions.joins import join_dimension
from tabgrade.sources.tables import stored

# monotonically_increasing_id keeps the partition above this many bits and the row below.
_ROW_BITS = 33


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with consecutive numbers from 0 in ``name``, in the order of its partitions and rows.

    Each task numbers its own rows; only the tasks' row counts are added up in one place.
    """
    tagged = stored(df.withColumn("_at", F.monotonically_increasing_id()), "numbered-rows").withColumn("_part", F.shiftright("_at", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return join_dimension(tagged, before, "_part").withColumn(name, number).select(*df.columns, name)


def with_exchanged(df: DataFrame, columns: Sequence[str], seed: int = 42, name: str = "other") -> DataFrame:
    """Add ``name``, a struct of ``columns`` taken from another row, so that every row gives its values to exactly one.

    Rows are numbered twice, once as they lie and once in random order, and joined by number.
    """
    rows = stored(numbered(df, "_row"), "rows-in-order")
    mixed = rows.select(F.struct(*columns).alias(name), F.xxhash64("_row", F.lit(seed)).alias("_draw"))
    drawn = numbered(mixed.repartitionByRange("_draw").sortWithinPartitions("_draw"), "_row")
    return rows.join(drawn.select("_row", name), "_row").drop("_row")
