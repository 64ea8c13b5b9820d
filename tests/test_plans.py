"""Physical plans: work stays in the JVM, scans read only the columns they need, and
filters reach the Parquet reader."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pyspark.sql import functions as F

from tabgrade.functions.columns import present, valid_label
from tabgrade.plans import data_checks as D
from tabgrade.plans import delimited_jobs as DJ
from tabgrade.plans import model_jobs as J
from tabgrade.plans import pair_reports as R
from tabgrade.settings import HOLDOUT_ROLES
from tabgrade.sources.tables import samples_of_roles


def holdout_pairs(spark, root):
    """Holdout rows graded by a rule made up for these tests."""
    rows = samples_of_roles(spark, root, HOLDOUT_ROLES).where(valid_label() & present("alcohol"))
    return rows.select("batch_id", "line_no", F.col("quality").alias("label"),
                       (F.floor("alcohol") - 5).cast("int").alias("prediction"))


def accuracy_job(spark, root):
    return R.accuracy(holdout_pairs(spark, root))


def dense_job(spark, root):
    return R.confusion_dense(holdout_pairs(spark, root))


def by_batch_job(spark, root):
    return R.metrics_by_batch(holdout_pairs(spark, root))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize("job", [accuracy_job, dense_job, by_batch_job,
                                 D.feature_summary, D.duplicate_rows, DJ.quarantine_bad_lines,
                                 J.score_rows, J.evaluate_all_models],
                         ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, mid_dir, job):
    plan = plan_of(job(spark, mid_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_metric_scan_is_pruned_and_filtered(spark, mid_dir):
    plan = plan_of(accuracy_job(spark, mid_dir))
    schemas = read_schemas(plan)
    samples = [s for s in schemas if "alcohol" in s]
    assert samples == ["batch_id:bigint,alcohol:double,quality:int"]
    assert "PushedFilters: [IsNotNull(alcohol)" in plan
    # the class sides come from one pass over the cells, so lab_samples is scanned once
    assert plan.count("lab_samples.parquet") == 1


def test_scoring_reads_only_features_and_keys(spark, mid_dir):
    plan = plan_of(J.score_rows(spark, mid_dir))
    (schema,) = [s for s in read_schemas(plan) if "alcohol" in s]
    assert "remark" not in schema and "received_at" not in schema and "quality" not in schema


def test_dimension_joins_are_broadcast(spark, mid_dir):
    plan = plan_of(R.label_pairs(holdout_pairs(spark, mid_dir)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
