"""Quality metrics of scored rows, computed as Spark aggregations.

Everything starts from the confusion cells ``(label, prediction, n)``: a
partial aggregation on every task leaves at most K² rows per task (K grades),
so a single small exchange carries the whole matrix no matter how many rows
were scored.  Accuracy, F1 scores and per-class figures are then derived from
those cells; no row-level data ever reaches the driver.

For class c: ``tp`` rows labelled and predicted c, ``support`` rows labelled
c, ``predicted`` rows predicted c, and ``F1(c) = 2·tp / (support + predicted)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(by: Sequence[str]) -> list[str]:
    return list(by)


def label_pairs(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                keep: Sequence[str] = ()) -> DataFrame:
    """The label and prediction of every scored row (plus ``keep`` columns), lazily."""
    return scored.select(*keep, F.col(label).cast("int").alias("label"),
                         F.col(prediction).cast("int").alias("prediction"))


def confusion(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction) cell that occurs: ``(*by, label, prediction, n)``."""
    return (pairs.groupBy(*_cols(by), "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n")))


def class_stats(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class occurring as label or prediction: ``(*by, grade, support, predicted, tp)``.

    Each cell contributes to its label's support and its prediction's count
    in one pass (an ``inline`` of two entries per cell), so the cells are
    computed once.
    """
    keys = _cols(by)
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("label").alias("grade"), F.col("n").alias("support"),
                 zero.alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(zero).alias("tp")),
        F.struct(F.col("prediction").alias("grade"), zero.alias("support"),
                 F.col("n").alias("predicted"), zero.alias("tp")))
    return (cells.select(*keys, F.inline(sides))
            .groupBy(*keys, "grade")
            .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                 F.sum("tp").alias("tp")))


def quality_metrics(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, accuracy, micro_f1, weighted_f1)`` from confusion cells.

    accuracy = Σtp / n; micro_f1 = 2·Σtp / Σ(support + predicted), which equals
    accuracy; weighted_f1 = Σ support(c)·F1(c) / n, a class never predicted
    scoring 0.  Without ``by`` there is always one row: n = 0 and null metrics
    when nothing was scored.
    """
    stats = class_stats(cells, by)
    weighted_term = F.try_divide(2.0 * F.col("tp") * F.col("support"),
                                 F.col("support") + F.col("predicted"))
    n = F.coalesce(F.sum("support"), F.lit(0)).cast("bigint")
    return (stats.groupBy(*_cols(by))
            .agg(n.alias("n"),
                 F.try_divide(F.sum("tp").cast("double"), F.sum("support")).alias("accuracy"),
                 F.try_divide(2.0 * F.sum("tp"), F.sum(F.col("support") + F.col("predicted")))
                 .alias("micro_f1"),
                 F.try_divide(F.sum(weighted_term), F.sum("support")).alias("weighted_f1")))


def per_class_f1(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per grade: support, predicted, tp, precision, recall (null on a zero denominator) and F1."""
    stats = class_stats(cells, by)
    return stats.select(
        *_cols(by), F.col("grade").cast("int").alias("grade"), "support", "predicted", "tp",
        F.try_divide(F.col("tp").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support")).alias("recall"),
        F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("support") + F.col("predicted")),
                   F.lit(0.0)).alias("f1"))


def confusion_dense(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The full square matrix over every grade seen, zeros included: ``(*by, label, prediction, n)``.

    A group's cells (at most K² of them, K being the grades seen) are gathered
    into one array; the sorted classes and the square are built from it with
    higher-order functions, so the cells are computed once and nothing is
    joined.
    """
    keys = _cols(by)
    grouped = cells.groupBy(*keys).agg(
        F.collect_list(F.struct("label", "prediction", "n")).alias("cells"))
    classes = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "cells", lambda c: F.array(c["label"], c["prediction"])))))

    def count(label, prediction):
        hits = F.filter("cells", lambda c: (c["label"] == label) & (c["prediction"] == prediction))
        return F.aggregate(hits, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])

    square = F.flatten(F.transform(classes, lambda lab: F.transform(
        classes, lambda pred: F.struct(lab.alias("label"), pred.alias("prediction"),
                                       count(lab, pred).alias("n")))))
    return grouped.select(*keys, F.inline(square)).select(
        *keys, F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"), F.col("n").cast("bigint").alias("n"))


def confusion_wide(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Display form: one row per true grade with a map of counts for every predicted grade."""
    keys = _cols(by)
    dense = confusion_dense(cells, by)
    return (dense.groupBy(*keys, "label")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("prediction", "n"))))
                 .alias("counts"),
                 F.sum("n").cast("bigint").alias("total")))


def top_confusions(cells: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent wrong cells: rank, label, prediction, n, share of all pairs.

    Ranked by n descending, then label and prediction ascending.  The input
    is the confusion cells (at most K² rows), so the ordering runs on a
    handful of rows.
    """
    total = F.sum("n").over(Window.partitionBy())
    order = [F.col("n").desc(), F.col("label").asc(), F.col("prediction").asc()]
    wrong = (cells.withColumn("share", F.try_divide(F.col("n").cast("double"), total))
             .where(F.col("label") != F.col("prediction"))
             .orderBy(*order).limit(k))
    return wrong.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "label", "prediction", "n", "share")


def preview(scored: DataFrame, order_by: Sequence[str], n: int = 5,
            columns: Sequence[str] = ("label", "prediction")) -> DataFrame:
    """The first ``n`` scored rows in a stated order (a per-task top-n, then a merge)."""
    return scored.orderBy(*order_by).limit(n).select(*order_by, *[c for c in columns
                                                                  if c not in order_by])


def misclassified(scored: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Scored rows whose prediction differs from the label, repeats kept."""
    return scored.where(F.col("prediction") != F.col("label")).select(*columns)


def rank_models(scores: DataFrame, key: str = "model_key") -> DataFrame:
    """Add ``rank`` 1.. by weighted F1 descending, accuracy descending, then ``key``.

    ``scores`` has one row per model, so the global ordering is over a few rows.
    """
    order = Window.orderBy(F.col("weighted_f1").desc_nulls_last(),
                           F.col("accuracy").desc_nulls_last(), F.col(key).asc())
    return scores.withColumn("rank", F.row_number().over(order).cast("int"))
