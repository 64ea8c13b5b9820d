"""Train in one process and predict in another; only the model store passes between them.

As a program it is the second process: it loads the models in a store, grades the
test batches, and writes the grades.

    python -m tabgrade.plans.handover STORE TABLES OUTPUT KEY...
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tabgrade
from tabgrade.functions.columns import valid_label
from tabgrade.operators import models as MD
from tabgrade.operators import store as ST
from tabgrade.plans.model_jobs import train_models, usable
from tabgrade.session import build_session, work_folder
from tabgrade.settings import LABEL, MODEL_KEYS, TEST
from tabgrade.sources.tables import read_table, samples_of_roles, write_table

#: Settings that a new process needs to reach the same cluster and files.
_SHARED = ("spark.master", "spark.checkpoint.dir", "spark.sql.", "spark.hadoop.", "spark.jars", "spark.files", "spark.executor", "spark.driver.memory", "spark.driver.extraClassPath",
           "spark.driver.host", "spark.driver.bindAddress")
_SETTINGS = "TABGRADE_SPARK_SETTINGS"
#: Seconds that the new process waits for the cluster to run its first task.
PATIENCE = 60


def write_grades(models: dict, spark: SparkSession, root: str, out: str) -> None:
    """Grade all usable test rows with ``models``; rows equal in batch and line are copies and written once, with their number."""
    scored = MD.score_many(models, usable(samples_of_roles(spark, root, [TEST])), keep=["batch_id", "line_no", LABEL])
    write_table(scored.groupBy(*scored.columns).agg(F.count(F.lit(1)).alias("copies")), out)


def predict_elsewhere(spark: SparkSession, store: str, root: str, out: str, keys: Sequence[str]) -> None:
    """Grade the test batches in a new process, which gets nothing but the names of the store, the tables, the output and the models."""
    settings = {k: v for k, v in spark.sparkContext.getConf().getAll() if k.startswith(_SHARED) and k != "spark.executor.id"}
    package = str(Path(tabgrade.__file__).parents[1])
    path = os.pathsep.join(filter(None, [package, os.environ.get("PYTHONPATH")]))
    inherited = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "PYSPARK_DRIVER_CONN", "_PYSPARK"))}
    done = subprocess.run([sys.executable, "-m", "tabgrade.plans.handover", store, root, out, *keys], capture_output=True, text=True,
                          env={**inherited, "PYTHONPATH": path, _SETTINGS: json.dumps(settings)}, check=False)
    if done.returncode:
        raise RuntimeError(f"the predicting process failed:\n{done.stderr[-4000:]}")


def predict_in_new_process(spark: SparkSession, root: str, store: str | None = None, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Fit and save the registered models here, load them in another process, and compare both processes' grades of the test batches.

    ``store`` may be any folder that both processes reach; the models stay there.
    Returns ``model_key, n, agree, labelled, accuracy``.
    """
    store = store or work_folder(spark, "handed_over_models")
    fitted = train_models(read_table(spark, root, "lab_samples"), read_table(spark, root, "lab_batches"), read_table(spark, root, "model_specs"),
                          store, keys=keys)
    outputs = [work_folder(spark, f"grades_{who}") for who in ("here", "elsewhere")]
    write_grades({key: f.model for key, f in fitted.items()}, spark, root, outputs[0])
    predict_elsewhere(spark, store, root, outputs[1], keys)
    here, there = (spark.read.parquet(path) for path in outputs)
    both = here.join(there.select("batch_id", "line_no", *[F.col(f"pred_{k}").alias(f"there_{k}") for k in keys]), ["batch_id", "line_no"], "left")
    copies, good = F.col("copies"), valid_label()

    def rows(condition=None):
        return F.coalesce(F.sum(copies if condition is None else F.when(condition, copies)), F.lit(0))

    totals = both.agg(rows().alias("n"), rows(good).alias("labelled"), F.array(*[F.struct(
        F.lit(k).alias("model_key"), rows(F.col(f"pred_{k}") == F.col(f"there_{k}")).alias("agree"),
        rows(good & (F.col(f"there_{k}") == F.col(LABEL))).alias("right")) for k in keys]).alias("models"))
    return totals.select("n", "labelled", F.inline("models")).select(
        "model_key", "n", "agree", "labelled", F.try_divide(F.col("right").cast("double"), F.col("labelled")).alias("accuracy"))


def session_that_runs(settings: dict[str, str], patience: float = PATIENCE) -> SparkSession:
    """A session on the cluster of ``settings``, or on this machine alone if the cluster runs no task within ``patience`` seconds.

    The training process may hold all of the cluster's cores until it ends, and it
    waits for this one.
    """
    spark = build_session(app_name="tabgrade-predict", **settings)
    with ThreadPoolExecutor(1) as pool:
        first = pool.submit(spark.range(1).count)
        try:
            first.result(patience)
            return spark
        except TimeoutError:
            spark.stop()  # also ends the waiting task
    return build_session(app_name="tabgrade-predict", **{**settings, "spark.master": "local[*]"})


def main() -> None:
    store, root, out, *keys = sys.argv[1:]
    spark = session_that_runs(json.loads(os.environ.get(_SETTINGS, "{}")))
    write_grades({key: ST.load_model(store, key)[1] for key in keys}, spark, root, out)
    spark.stop()


if __name__ == "__main__":
    main()
