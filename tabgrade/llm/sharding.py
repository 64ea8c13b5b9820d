"""Weighted rendezvous hashing: a record's key and the shards decide where it goes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard that scores highest for ``key``; an added shard takes keys only into itself.

    A shard's share of keys follows its weight.  Null keys all go to one shard.
    """
    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_within_shards(records: DataFrame, parts: int = 1024) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``.

    Equal rows are counted first, so many copies are one row here, and each shard
    is numbered in ``parts`` parts that follow each other: no task holds a shard.
    An empty table stays empty.
    """
    columns = records.columns
    counted = staged(records.groupBy(*columns).agg(F.count("*").alias("_copies"))
                     .withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(parts))), "shard-records")
    sizes = counted.groupBy("shard", "_part").agg(F.sum("_copies").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    within = (Window.partitionBy("shard", "_part").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_from") + F.coalesce(F.sum("_copies").over(within), F.lit(0))
    return (counted.join(offsets, ["shard", "_part"])
            .withColumn("_first", first)
            .select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias("slot")))
