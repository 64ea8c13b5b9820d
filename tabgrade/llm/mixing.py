"""Mix sources to target weights, with a limit on how often a source is repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of the draw range per source that decide how many documents get one repetition more.
DRAW_PARTS = 4096
DRAWS = 1 << 40


def water_fill(sources: DataFrame, total: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share ``total`` (by default the size of all sources) by weight.  A
    source whose share exceeds ``max_epochs`` times its size stops there and the
    excess is shared again by weight.  Sources sorted by the level at which they
    stop make this one pass: a source is clamped if, at its own level, all those
    before it stopped and the rest together need no more than the total.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy("_level", "_source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    wanted = F.lit(float(total)) if total is not None else F.sum("source_size").over(everything).cast("double")
    filled = (sources.withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col("weight"))
              .withColumn("_source", F.struct("source"))
              .withColumn("_total", wanted)
              .withColumn("_stopped", F.sum("_cap").over(ordered))
              .withColumn("_open", F.sum("weight").over(everything) - F.sum("weight").over(ordered))
              .withColumn("_clamped", F.col("_stopped") + F.col("_open") * F.col("_level") <= F.col("_total")))
    rest = (F.col("_total") - F.coalesce(F.sum(F.when(F.col("_clamped"), F.col("_cap"))).over(everything), F.lit(0.0)))
    shared = F.sum(F.when(~F.col("_clamped"), F.col("weight"))).over(everything)
    return (filled.withColumn("target", F.when(F.col("_clamped"), F.col("_cap"))
                              .otherwise(F.least("_cap", rest * F.col("weight") / shared)))
            .select(*sources.columns, "target"))


def epochs(sized: DataFrame, sources: DataFrame, seed: int = 17) -> DataFrame:
    """One row per source, ``source`` and ``mix``, that tells :func:`copies` how often to take its documents.

    ``sized`` holds ``doc_id, source, size`` and ``sources`` one row per source
    with ``source_size`` and ``target``; both stay in ``mix``.  Every document is
    taken for each whole epoch of its source.  For the fraction that is left,
    documents are drawn in an order that ``seed`` and the id fix, up to the one
    whose taking brings the source nearest to its target.  A null source is a
    source; rows with equal ids are drawn together; a source of size 0 is never taken.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    filled = (sources.withColumn("_key", F.struct("source")).withColumn("_whole", whole.cast("int"))
              .withColumn("_left", F.col("target") - F.col("_whole") * F.col("source_size")))
    drawn = (sized.select(F.struct("source").alias("_key"), "size", _draw(F.col("doc_id"), seed).alias("_draw"))
             .withColumn("_part", _part(F.col("_draw"))))

    def running(order: str):
        return Window.partitionBy("_key").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    parts = (drawn.groupBy("_key", "_part").agg(F.sum("size").alias("_size"))
             .withColumn("_upto", F.sum("_size").over(running("_part"))))
    met = (parts.join(filled.select("_key", "_left"), "_key").where("_upto > _left").groupBy("_key", "_left")
           .agg(F.min("_part").alias("_part"), F.min_by(F.col("_upto") - F.col("_size"), "_part").alias("_before")))
    edge = (drawn.join(met, ["_key", "_part"]).groupBy("_key", "_part", "_left", "_before", "_draw").agg(F.sum("size").alias("_size"))
            .withColumn("_upto", F.col("_before") + F.sum("_size").over(running("_draw"))))
    last = edge.groupBy("_key", "_part").agg(
        F.max(F.when(F.col("_upto") - F.col("_size") / 2 <= F.col("_left"), F.col("_draw"))).alias("_last"))
    return (filled.join(last, "_key", "left")
            .select("source", F.struct("source_size", "target", F.col("_whole").alias("whole"), F.col("_left").alias("left"),
                                       F.col("_part").alias("part"), F.col("_last").alias("last")).alias("mix")))


def copies(doc_id: Column, mix: Column, seed: int = 17) -> Column:
    """How often the mix takes a document, given its source's ``mix`` of :func:`epochs` with the same ``seed``."""
    draw = _draw(doc_id, seed)
    extra = F.coalesce((_part(draw) < mix["part"]) | (draw <= mix["last"]), F.lit(False)) & (mix["left"] > 0)
    return mix["whole"] + extra.cast("int")


def _draw(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(DRAWS))


def _part(draw: Column) -> Column:
    return F.floor(draw / F.lit(DRAWS // DRAW_PARTS))
