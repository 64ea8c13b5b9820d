"""Profiles, batch checks and the model-save log, checked against plain SQL."""

from __future__ import annotations

import pytest

from tabgrade.plans import data_checks as D
from tabgrade.plans import model_log as L
from tests.oracle import check_against_sql

CASES = [
    (D.feature_summary, D.FEATURE_SUMMARY_SQL,
     ["feature", "rows", "nulls", "nans", "min", "max", "mean", "stddev"]),
    (D.class_distribution, D.CLASS_DISTRIBUTION_SQL, ["role", "quality", "n", "share"]),
    (D.feature_drift, D.FEATURE_DRIFT_SQL,
     ["feature", "train_mean", "train_stddev", "score_mean", "score_stddev", "shift"]),
    (D.batch_inventory, D.BATCH_INVENTORY_SQL,
     ["batch_id", "role", "rows", "distinct_lines", "labelled_rows", "first_measured",
      "last_measured", "late_rows"]),
    (D.declared_rows_mismatch, D.DECLARED_ROWS_MISMATCH_SQL,
     ["batch_id", "declared_rows", "received_rows", "diff"]),
    (D.duplicate_rows, D.DUPLICATE_ROWS_SQL,
     ["batch_id", "rows", "distinct_rows", "repeated", "distinct_samples"]),
    (D.latest_measurement_per_sample, D.LATEST_MEASUREMENT_PER_SAMPLE_SQL,
     ["sample_id", "batch_id", "line_no", "measured_at", "quality", "alcohol", "n_rows"]),
    (D.train_holdout_overlap, D.TRAIN_HOLDOUT_OVERLAP_SQL,
     ["sample_id", "train_rows", "holdout_rows", "identical"]),
    (D.assemble_features, D.ASSEMBLE_FEATURES_SQL,
     ["sample_id", "batch_id", "line_no", "features", "label"]),
    (D.validate_features, D.VALIDATE_FEATURES_SQL,
     ["sample_id", "batch_id", "line_no", "bad_columns"]),
    (D.validate_labels, D.VALIDATE_LABELS_SQL,
     ["sample_id", "batch_id", "line_no", "quality", "reason"]),
    (D.training_rows_left_out, D.TRAINING_ROWS_LEFT_OUT_SQL,
     ["batch_id", "rows", "missing_measurement", "unusable_grade", "usable_rows"]),
    (D.label_leak_check, D.LABEL_LEAK_CHECK_SQL,
     ["candidate", "distinct_values", "purity", "determines", "equals_label"]),
    (L.model_key_resolution, L.MODEL_KEY_RESOLUTION_SQL,
     ["request_id", "requested_key", "resolved_key", "fallback", "error"]),
    (L.requests_per_key, L.REQUESTS_PER_KEY_SQL,
     ["month", "resolved_key", "requests", "fallbacks", "failures"]),
    (L.current_model_per_key, L.CURRENT_MODEL_PER_KEY_SQL,
     ["model_key", "save_id", "saved_at", "store_uri", "train_batches", "n_saves"]),
    (L.model_lineage, L.MODEL_LINEAGE_SQL, ["model_key", "save_id", "batch_id", "role", "rows"]),
]


@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, query, sql, columns):
    check_against_sql(query(spark, mid_dir), mid_dir, sql, columns)


@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql, columns):
    check_against_sql(query(spark, odd_dir), odd_dir, sql, columns)


def test_summary_of_an_empty_table_names_every_measurement(spark, mid_dir):
    from tabgrade.operators.profiling import feature_summary
    from tabgrade.sources.tables import read_table

    rows = feature_summary(read_table(spark, mid_dir, "lab_samples").limit(0)).collect()
    assert len(rows) == 11 and {(r.rows, r.nulls, r.nans, r["min"]) for r in rows} == {(0, 0, 0, None)}
