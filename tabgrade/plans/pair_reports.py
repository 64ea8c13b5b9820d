"""Reports over scored rows: any DataFrame of ``(label, prediction)`` pairs.

The pairs may come from a saved model, a rule, or another system's output;
each report is one distributed aggregation (or a per-task top-n for
previews), so they work the same on a few rows or on billions.  Columns the
reports use besides ``label`` and ``prediction``: ``batch_id`` and
``line_no`` (per-batch figures, previews), ``measured_at`` (per-month
figures), ``sample_id`` and measurements (misclassified rows), and ``model``
(model comparison).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabgrade.functions.columns import utc_month
from tabgrade.operators import metrics as M


def label_pairs(pairs: DataFrame) -> DataFrame:
    """Label and prediction of every scored row, with its batch and line, never collected."""
    return M.label_pairs(pairs, keep=("batch_id", "line_no"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Confusion cells that occur: label, prediction, n."""
    return M.confusion(pairs)


def confusion_dense(pairs: DataFrame) -> DataFrame:
    """Square confusion matrix over every grade seen, zeros included."""
    return M.confusion_dense(M.confusion(pairs))


def confusion_wide(pairs: DataFrame) -> DataFrame:
    """One row per true grade with a map of counts per predicted grade."""
    return M.confusion_wide(M.confusion(pairs))


def accuracy(pairs: DataFrame) -> DataFrame:
    """One row: number of pairs and accuracy (null when there are none)."""
    return M.quality_metrics(M.confusion(pairs)).select("n", "accuracy")


def micro_f1(pairs: DataFrame) -> DataFrame:
    """One row: number of pairs and micro-averaged F1."""
    return M.quality_metrics(M.confusion(pairs)).select("n", "micro_f1")


def weighted_f1(pairs: DataFrame) -> DataFrame:
    """One row: number of pairs and support-weighted F1."""
    return M.quality_metrics(M.confusion(pairs)).select("n", "weighted_f1")


def per_class_f1(pairs: DataFrame) -> DataFrame:
    """Per grade: support, predicted, tp, precision, recall, F1."""
    return M.per_class_f1(M.confusion(pairs))


def metrics_by_batch(pairs: DataFrame) -> DataFrame:
    """Accuracy, micro F1 and weighted F1 per batch."""
    return M.quality_metrics(M.confusion(pairs, by=["batch_id"]), by=["batch_id"])


def metrics_by_month(pairs: DataFrame, time_col: str = "measured_at") -> DataFrame:
    """Accuracy and weighted F1 per UTC month of ``time_col`` (null month for unknown times)."""
    monthly = pairs.withColumn("month", utc_month(time_col))
    return M.quality_metrics(M.confusion(monthly, by=["month"]), by=["month"]).select(
        "month", "n", "accuracy", "weighted_f1")


def top_confusions(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent wrong (label, prediction) cells with their share of all pairs."""
    return M.top_confusions(M.confusion(pairs), k=k)


def misclassified_rows(pairs: DataFrame,
                       columns: Sequence[str] = ("sample_id", "batch_id", "line_no", "label",
                                                 "prediction", "alcohol", "volatile_acidity",
                                                 "sulphates")) -> DataFrame:
    """Wrongly graded rows with the measurements worth inspecting, repeats kept."""
    return M.misclassified(pairs, columns=columns)


def prediction_preview(pairs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` pairs ordered by batch_id, line_no."""
    return M.preview(pairs, order_by=("batch_id", "line_no"), n=n)


def compare_models(pairs: DataFrame) -> DataFrame:
    """Rank the models of ``(model, label, prediction)`` rows scored on the same rows.

    One row per model: n, accuracy, micro_f1, weighted_f1 and rank (weighted
    F1, then accuracy, descending; then the model name).
    """
    scores = M.quality_metrics(M.confusion(pairs, by=["model"]), by=["model"])
    return M.rank_models(scores, key="model")


# Oracle SQL (DuckDB) for each report, reading the scored rows from a view
# named ``pairs``; the tests compare every report with its statement.

_CELLS = "cells AS (SELECT label, prediction, COUNT(*) AS n FROM pairs GROUP BY label, prediction)"

_STATS = """,
sides AS (
  SELECT label AS grade, CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
         n AS support, 0 AS predicted FROM cells
  UNION ALL SELECT prediction, 0, 0, n FROM cells),
stats AS (
  SELECT grade, SUM(tp) AS tp, SUM(support) AS support, SUM(predicted) AS predicted
  FROM sides GROUP BY grade)"""

_METRICS = """
SELECT CAST(COALESCE(SUM(support), 0) AS BIGINT) AS n,
       SUM(tp) / SUM(support) AS accuracy,
       2 * SUM(tp) / SUM(support + predicted) AS micro_f1,
       SUM(2.0 * tp * support / (support + predicted)) / SUM(support) AS weighted_f1
FROM stats"""

_DENSE = """,
classes AS (SELECT label AS grade FROM cells UNION SELECT prediction FROM cells),
dense AS (
  SELECT a.grade AS label, b.grade AS prediction, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
  FROM classes a, classes b
  LEFT JOIN cells c ON c.label = a.grade AND c.prediction = b.grade)"""

LABEL_PAIRS_SQL = "SELECT batch_id, line_no, label, prediction FROM pairs"

CONFUSION_MATRIX_SQL = "WITH " + _CELLS + """
SELECT label, prediction, CAST(n AS BIGINT) AS n FROM cells"""

CONFUSION_DENSE_SQL = "WITH " + _CELLS + _DENSE + """
SELECT label, prediction, n FROM dense"""

CONFUSION_WIDE_SQL = "WITH " + _CELLS + _DENSE + """
SELECT label, map_from_entries(list(struct_pack(k := prediction, v := n) ORDER BY prediction))
       AS counts, CAST(SUM(n) AS BIGINT) AS total
FROM dense GROUP BY label"""

ACCURACY_SQL = "WITH " + _CELLS + _STATS + "\nSELECT n, accuracy FROM (" + _METRICS + ")"

MICRO_F1_SQL = "WITH " + _CELLS + _STATS + "\nSELECT n, micro_f1 FROM (" + _METRICS + ")"

WEIGHTED_F1_SQL = "WITH " + _CELLS + _STATS + "\nSELECT n, weighted_f1 FROM (" + _METRICS + ")"

PER_CLASS_F1_SQL = "WITH " + _CELLS + _STATS + """
SELECT CAST(grade AS INTEGER) AS grade, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(tp AS BIGINT) AS tp,
       CASE WHEN predicted = 0 THEN NULL ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN NULL ELSE tp / support END AS recall,
       2.0 * tp / (support + predicted) AS f1
FROM stats"""


def _grouped_metrics(key_sql: str, key: str, columns: str) -> str:
    return f"""WITH cells AS (SELECT {key_sql} AS {key}, label, prediction, COUNT(*) AS n
                   FROM pairs GROUP BY ALL),
sides AS (
  SELECT {key}, label AS grade, CASE WHEN label = prediction THEN n ELSE 0 END AS tp,
         n AS support, 0 AS predicted FROM cells
  UNION ALL SELECT {key}, prediction, 0, 0, n FROM cells),
stats AS (SELECT {key}, grade, SUM(tp) AS tp, SUM(support) AS support,
                 SUM(predicted) AS predicted FROM sides GROUP BY {key}, grade),
scores AS (
  SELECT {key}, CAST(SUM(support) AS BIGINT) AS n, SUM(tp) / SUM(support) AS accuracy,
         2 * SUM(tp) / SUM(support + predicted) AS micro_f1,
         SUM(2.0 * tp * support / (support + predicted)) / SUM(support) AS weighted_f1
  FROM stats GROUP BY {key})
SELECT {columns} FROM scores"""


METRICS_BY_BATCH_SQL = _grouped_metrics(
    "batch_id", "batch_id", "batch_id, n, accuracy, micro_f1, weighted_f1")

METRICS_BY_MONTH_SQL = _grouped_metrics(
    "CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE)", "month",
    "month, n, accuracy, weighted_f1")

COMPARE_MODELS_SQL = _grouped_metrics(
    "model", "model", "model, n, accuracy, micro_f1, weighted_f1, "
    "CAST(ROW_NUMBER() OVER (ORDER BY weighted_f1 DESC, accuracy DESC, model) AS INTEGER) AS rank")

TOP_CONFUSIONS_SQL = "WITH " + _CELLS + """,
ranked AS (SELECT label, prediction, n, n / SUM(n) OVER () AS share FROM cells)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, label, prediction) AS INTEGER) AS rank,
       label, prediction, CAST(n AS BIGINT) AS n, share
FROM ranked WHERE label <> prediction
ORDER BY n DESC, label, prediction LIMIT 10"""

MISCLASSIFIED_ROWS_SQL = """
SELECT sample_id, batch_id, line_no, label, prediction, alcohol, volatile_acidity, sulphates
FROM pairs WHERE label <> prediction"""

PREDICTION_PREVIEW_SQL = """
SELECT batch_id, line_no, label, prediction FROM pairs ORDER BY batch_id, line_no LIMIT 5"""
