"""Which sides of a join may be broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabgrade.functions.joins import fits_broadcast


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    ids = spark.range(100)
    assert fits_broadcast(ids, max_rows=100) and not fits_broadcast(ids, max_rows=99)
    assert fits_broadcast(ids.where("id < 0")) and not fits_broadcast(ids, max_bytes=800)
    texts = ids.withColumns({"text": F.repeat(F.lit("é"), F.lit(10_000)), "none": F.lit(None).cast("string")})
    assert fits_broadcast(texts, max_bytes=3_000_000) and not fits_broadcast(texts, max_bytes=2_000_000)
