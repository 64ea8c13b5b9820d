"""Delimited batches: headers, scans, schema inference and ingestion against plain SQL."""

from __future__ import annotations

import pytest

from tabgrade.plans import delimited_jobs as J
from tests.oracle import check_against_sql

TYPED = ["batch_id", "line_no", "fixed_acidity", "volatile_acidity", "citric_acid",
         "residual_sugar", "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density",
         "ph", "sulphates", "alcohol", "quality"]

CASES = [
    (J.normalize_headers, J.NORMALIZE_HEADERS_SQL,
     ["batch_id", "position", "raw_name", "name", "collides"]),
    (J.header_collisions, J.HEADER_COLLISIONS_SQL, ["batch_id", "name", "positions"]),
    (J.feature_roles, J.FEATURE_ROLES_SQL, ["batch_id", "position", "name", "role"]),
    (J.align_features, J.ALIGN_FEATURES_SQL,
     ["batch_id", "positions", "missing", "extra", "has_label", "ok"]),
    (J.read_delimited, J.READ_DELIMITED_SQL, ["batch_id", "line_no", "n_fields", "fields"]),
    (J.read_delimited_uri, J.READ_DELIMITED_SQL, ["batch_id", "line_no", "n_fields", "fields"]),
    (J.schema_report, J.SCHEMA_REPORT_SQL, ["batch_id", "position", "name", "type", "nullable"]),
    (J.schema_drift, J.SCHEMA_DRIFT_SQL, ["batch_id", "name", "type"]),
    (J.quarantine_bad_lines, J.QUARANTINE_BAD_LINES_SQL, ["batch_id", "line_no", "reason", "line"]),
    (J.ingest_delimited_batches, J.INGEST_DELIMITED_BATCHES_SQL, TYPED),
]


@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, query, sql, columns):
    check_against_sql(query(spark, mid_dir), mid_dir, sql, columns)


@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql, columns):
    check_against_sql(query(spark, odd_dir), odd_dir, sql, columns)
