"""Attach to each row the next event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, events: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``rows`` that an event with the same ``key`` follows, with the time and ``value`` of the next one.

    Both tables have the columns ``key`` and ``at``; the event's time is added as
    ``next_at``.  Events at the row's own time don't follow it, and of several at one time the smallest
    value counts.  Only distinct times of a key are put in order, so repeated
    rows of a frequent key cost nothing there.
    """
    moments = rows.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()
    first = events.groupBy(key, at).agg(F.min(value).alias(value))
    both = moments.withColumn("event", F.lit(False)).unionByName(first.withColumn("event", F.lit(True)), allowMissingColumns=True)
    # from the latest time to the earliest, the last event met is the next one in time
    backwards = Window.partitionBy(key).orderBy(F.desc(at), "event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.when(F.col("event"), F.struct(F.col(at).alias("next_at"), F.col(value).alias(value)))
    found = both.select(key, at, "event", F.last(event, ignorenulls=True).over(backwards).alias("next")).where("not event and next is not null")
    return rows.join(found.select(key, at, "next.*"), [key, at])
