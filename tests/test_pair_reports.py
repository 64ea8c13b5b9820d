"""Reports over scored pairs, checked against their SQL on pairs the test builds."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tabgrade.functions.columns import present, valid_label
from tabgrade.plans import model_jobs as J
from tabgrade.plans import pair_reports as R
from tabgrade.sources.tables import samples_of_roles
from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark

REPORTS = [
    (R.label_pairs, R.LABEL_PAIRS_SQL),
    (R.confusion_matrix, R.CONFUSION_MATRIX_SQL),
    (R.confusion_dense, R.CONFUSION_DENSE_SQL),
    (R.confusion_wide, R.CONFUSION_WIDE_SQL),
    (R.accuracy, R.ACCURACY_SQL),
    (R.micro_f1, R.MICRO_F1_SQL),
    (R.weighted_f1, R.WEIGHTED_F1_SQL),
    (R.per_class_f1, R.PER_CLASS_F1_SQL),
    (R.metrics_by_batch, R.METRICS_BY_BATCH_SQL),
    (R.metrics_by_month, R.METRICS_BY_MONTH_SQL),
    (R.top_confusions, R.TOP_CONFUSIONS_SQL),
    (R.misclassified_rows, R.MISCLASSIFIED_ROWS_SQL),
    (R.prediction_preview, R.PREDICTION_PREVIEW_SQL),
]


def _view(spark, pairs):
    folder = os.path.join(tempfile.mkdtemp(prefix="pairs-"), "pairs")
    pairs.write.parquet(folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW pairs AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return spark.read.parquet(folder), con


@pytest.fixture(scope="module")
def model_pairs(spark, mid_dir):
    """Holdout rows scored by the saved decision tree."""
    _, model = J.ST.load_model(J.model_store(spark, mid_dir, ["dst"]), "dst")
    rows = J.labelled(samples_of_roles(spark, mid_dir, ["validation", "test"]))
    scored = J.MD.score(model, rows, keep=["sample_id", "batch_id", "line_no", "measured_at",
                                          "alcohol", "volatile_acidity", "sulphates", "quality"])
    return _view(spark, scored.withColumnRenamed("quality", "label"))


@pytest.fixture(scope="module")
def odd_pairs(spark, odd_dir):
    """Odd-table holdout rows graded by a rule made up for this test."""
    rows = samples_of_roles(spark, odd_dir, ["validation", "test"]).where(
        valid_label() & present("alcohol"))
    return _view(spark, rows.select(
        "sample_id", "batch_id", "line_no", "measured_at", "alcohol", "volatile_acidity",
        "sulphates", F.col("quality").alias("label"),
        F.when(F.col("alcohol") > 11, 7).otherwise(5).alias("prediction")))


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_reports_on_model_predictions(model_pairs, report, sql):
    pairs, con = model_pairs
    assert_same_rows(rows_of_spark(report(pairs)), rows_of_duck(con, sql))


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_reports_on_odd_rows(odd_pairs, report, sql):
    pairs, con = odd_pairs
    assert_same_rows(rows_of_spark(report(pairs)), rows_of_duck(con, sql))


def test_compare_models(spark):
    # three made-up graders over the same six rows
    rows = [("a", 5, 5), ("a", 6, 6), ("a", 7, 6), ("b", 5, 5), ("b", 6, 5), ("b", 7, 5),
            ("c", 5, 6), ("c", 6, 6), ("c", 7, 7)]
    pairs, con = _view(spark, spark.createDataFrame(rows, "model string, label int, prediction int"))
    out = R.compare_models(pairs)
    assert_same_rows(rows_of_spark(out), rows_of_duck(con, R.COMPARE_MODELS_SQL))
    assert [r.model for r in out.orderBy("rank").collect()][-1] == "b"
