"""Training, saving, evaluating and scoring the registered grade models.

``train_and_compare`` fits every registered model on the training batches,
saves each under its key, and ranks them on the validation batches.  The other
jobs load models from that store by key; within one session a store trained
from a table folder is reused, and a job that needs a model not trained yet
fits and saves it with exactly the same configuration and rows first.
"""

from __future__ import annotations

import logging
import math
import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.functions.columns import all_present, valid_label
from tabgrade.operators import features as FT
from tabgrade.operators import metrics as M
from tabgrade.operators import models as MD
from tabgrade.operators.profiling import share_within
from tabgrade.operators import store as ST
from tabgrade.session import stable_folder, work_folder
from tabgrade.settings import (DEFAULT_MODEL_KEY, MEASUREMENTS, MODEL_KEYS, SCORE, TEST, TRAIN,
                               VALIDATION)
from tabgrade.sources.tables import in_roles, read_table, samples_of_roles

log = logging.getLogger(__name__)

ROW_KEYS = ("batch_id", "line_no")


# ---------------------------------------------------------------- training


def usable(rows: DataFrame) -> DataFrame:
    """Rows with all eleven measurements present."""
    return rows.where(all_present(MEASUREMENTS))


def labelled(rows: DataFrame) -> DataFrame:
    """Usable rows whose grade can be trained or scored against (0..10)."""
    return rows.where(all_present(MEASUREMENTS) & valid_label())


def report_left_out(rows: DataFrame, what: str, skip_invalid: bool = True
                    ) -> tuple[DataFrame, dict[str, int]]:
    """Prepare training rows, logging how many are left out for missing measurements or
    unusable labels (an error instead when ``skip_invalid`` is false)."""
    prepared, counts = FT.prepare_training(rows, skip_invalid=skip_invalid)
    log.warning("%s: %d rows, %d left out for missing measurements, %d for unusable labels",
                what, counts["rows"], counts["invalid_features"], counts["invalid_labels"])
    return prepared, counts


def rows_per_partition(n: int, least: int = 20_000, most: int = 1_000_000) -> int:
    """How many of ``n`` training rows share a partition.

    MLlib runs two tasks for each partition at every level of every tree, and each task
    costs some milliseconds and reports to the driver.  So partitions grow along with their
    number, up to a size that a task can hold.
    """
    return min(most, max(least, 100 * math.isqrt(n)))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows to partitions in a way that depends on the rows alone.

    Tree learners sample and bin rows partition by partition, so the same rows give
    the same model on any cluster only if partitions and their order are the same.
    """
    n = df.count()
    partitions = max(1, math.ceil(n / rows_per_partition(n)))
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def fit_models(train: DataFrame, configs: dict[str, MD.ModelConfig], keys: Sequence[str],
               store: str, spec: FT.FeatureSpec = FT.FeatureSpec(), parallel: int = 1,
               weight: str | None = None) -> dict[str, MD.FittedModel]:
    """Fit each key's configuration on prepared training rows and save it in ``store``.

    The training rows are spread over the cluster and persisted for the
    duration of the fits (MLlib makes many passes), then released.  With
    ``parallel`` above 1, that many models are fitted at once from separate
    threads (useful when one model's small per-iteration jobs leave a large
    cluster idle; each fit is the same as on its own, but its wall time then
    includes the others').  With ``weight`` rows count by that column.  Fails
    before fitting when no usable training row exists.
    """
    train = spread(train.select(*spec.features, spec.label, *([weight] if weight else []))).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        bounds = train.agg(F.count(F.lit(1)).alias("n"), F.min(spec.label).alias("lo"),
                           F.max(spec.label).alias("hi")).first()
        if bounds["n"] == 0:
            raise ValueError("no usable training rows: every row lacks a measurement or label")

        def fit_and_save(key: str) -> MD.FittedModel:
            fitted = MD.fit(train, configs[key], spec, (bounds["lo"], bounds["hi"]), weight=weight)
            ST.save_model(fitted.model, store, key)
            return fitted

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(keys)))) as pool:
            futures = {key: pool.submit(fit_and_save, key) for key in keys}
            return {key: futures[key].result() for key in keys}
    finally:
        train.unpersist()


_LOCK = threading.Lock()
# Models this process has read, by session and path, with the stamp of their save.
_LOADED: dict[tuple[str, str], tuple[str, PipelineModel]] = {}


def model_store(spark: SparkSession, root: str, keys: Sequence[str] = MODEL_KEYS,
                store: str | None = None) -> str:
    """The store of models trained on the training batches of ``root``.

    By default it lies below ``spark.checkpoint.dir``, where later sessions find
    it again.  Only keys without a saved model are fitted (with the registered
    configuration from ``model_specs``) and saved first.
    """
    store = store or stable_folder(spark, "models", root)
    with _LOCK:
        todo = [k for k in keys if ST.save_stamp(spark, store, k) is None]
        if todo:
            configs = MD.configs_from_table(read_table(spark, root, "model_specs"))
            fit_models(labelled(samples_of_roles(spark, root, [TRAIN])), configs, todo, store)
    return store


def saved_models(spark: SparkSession, root: str, keys: Sequence[str],
                 store: str | None = None) -> dict[str, PipelineModel]:
    """The models now saved under ``keys`` in the store of ``root`` (fitted first if needed);
    a model is read again only after a newer save."""
    store = model_store(spark, root, keys, store)
    found = {}
    for key in keys:
        name = spark.sparkContext.applicationId, ST.key_folder(store, key)
        stamp = ST.save_stamp(spark, store, key)
        if name not in _LOADED or _LOADED[name][0] != stamp:
            _LOADED[name] = stamp, ST.load_model(store, key)[1]
        found[key] = _LOADED[name][1]
    return found


def train_and_compare(samples: DataFrame, batches: DataFrame, specs: DataFrame, store: str,
                      train_roles: Sequence[str] = (TRAIN,),
                      valid_roles: Sequence[str] = (VALIDATION,),
                      keys: Sequence[str] | None = None, skip_invalid: bool = True
                      ) -> DataFrame:
    """Fit every registered model on the training batches, save each under its key in
    ``store``, and rank them on the validation batches.

    Returns one row per key: n, accuracy, micro_f1, weighted_f1, fit_seconds
    and rank (by weighted F1, then accuracy, descending; then key).  The
    metrics come from the fitted models, which are exactly the saved ones.
    """
    fitted = train_models(samples, batches, specs, store, train_roles, keys, skip_invalid)
    return compare_fitted(samples, batches, fitted, valid_roles)


def train_models(samples: DataFrame, batches: DataFrame, specs: DataFrame, store: str,
                 train_roles: Sequence[str] = (TRAIN,), keys: Sequence[str] | None = None,
                 skip_invalid: bool = True) -> dict[str, MD.FittedModel]:
    """Fit and save the configurations of ``specs`` on the rows of the training roles,
    reporting rows left out (or failing on them when ``skip_invalid`` is false)."""
    configs = MD.configs_from_table(specs)
    train, _ = report_left_out(in_roles(samples, batches, train_roles), "training rows",
                               skip_invalid)
    return fit_models(train, configs, list(keys or configs), store)


def compare_fitted(samples: DataFrame, batches: DataFrame, fitted: dict[str, MD.FittedModel],
                   valid_roles: Sequence[str] = (VALIDATION,)) -> DataFrame:
    """Rank fitted models on labelled rows of the validation roles, all scored in one pass."""
    valid = labelled(in_roles(samples, batches, valid_roles))
    scores = evaluate_models({k: f.model for k, f in fitted.items()}, valid)
    timings = samples.sparkSession.createDataFrame(
        [(k, float(f.fit_seconds)) for k, f in fitted.items()],
        "model_key string, fit_seconds double")
    ranked = M.rank_models(scores.join(timings, "model_key"), key="model_key")
    return ranked.select("model_key", "n", "accuracy", "micro_f1", "weighted_f1",
                         "fit_seconds", "rank")


# -------------------------------------------------------------- evaluation


def model_pairs(models: dict[str, PipelineModel], rows: DataFrame,
                keep: Sequence[str] = ("quality",)) -> DataFrame:
    """``(*keep, model_key, prediction)`` for every row and model, scored in one pass."""
    scored = MD.score_many(models, rows, keep=list(keep))
    tagged = F.array(*[F.struct(F.lit(k).alias("model_key"), F.col(f"pred_{k}").alias("prediction"))
                       for k in models])
    return scored.select(*keep, F.inline(tagged))


def evaluate_models(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """Per model: n, accuracy, micro_f1 and weighted_f1 on labelled rows."""
    pairs = model_pairs(models, rows).withColumnRenamed("quality", "label")
    return M.quality_metrics(M.confusion(pairs, by=["model_key"]), by=["model_key"])


def _fit_and_predict(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Fit one registered model on the training batches as they are now and predict the
    validation rows; models saved earlier are neither used nor replaced."""
    configs = MD.configs_from_table(read_table(spark, root, "model_specs"))
    train = labelled(samples_of_roles(spark, root, [TRAIN]))
    model = fit_models(train, configs, [key], work_folder(spark, "model_store"))[key].model
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    return MD.score(model, rows, keep=[*ROW_KEYS, "quality"]).select(
        *ROW_KEYS, F.col("quality").alias("label"), "prediction")


# ------------------------------------------------------------ query jobs


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression fitted on training batches, predicting validation rows."""
    return _fit_and_predict(spark, root, "lgr")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest fitted on training batches, predicting validation rows."""
    return _fit_and_predict(spark, root, "rfc")


def fit_tree(spark: SparkSession, root: str) -> DataFrame:
    """Decision tree fitted on training batches, predicting validation rows."""
    return _fit_and_predict(spark, root, "dst")


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted regression trees fitted on training batches, validation grades after rounding."""
    return _fit_and_predict(spark, root, "gbt")


def boosted_raw_scores(spark: SparkSession, root: str) -> DataFrame:
    """The boosted regressor's raw output beside its rounded grade on validation rows."""
    model = saved_models(spark, root, ["gbt"])["gbt"]
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    return MD.score(model, rows, keep=list(ROW_KEYS), prediction="grade", raw="raw_score").select(
        *ROW_KEYS, "raw_score", "grade")


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the default decision tree on training batches and save it under 'dst'.

    Returns what was saved, read back from the store: key, features in order,
    label and the number of training rows.
    """
    store = work_folder(spark, "model_store")
    configs = MD.configs_from_table(read_table(spark, root, "model_specs"))
    train = labelled(samples_of_roles(spark, root, [TRAIN]))
    fit_models(train, configs, [DEFAULT_MODEL_KEY], store)
    key, model = ST.load_model(store, DEFAULT_MODEL_KEY)
    spec = MD.spec_of(model)
    n_train = train.count()
    return spark.createDataFrame(
        [(key, list(spec.features), spec.label, n_train)],
        "model_key string, features array<string>, label string, n_train bigint")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit the decision tree, save it under 'dst', reload it, and score validation rows with
    both; the reloaded model is given its input with the columns in reverse order."""
    store = work_folder(spark, "model_store")
    configs = MD.configs_from_table(read_table(spark, root, "model_specs"))
    train = labelled(samples_of_roles(spark, root, [TRAIN]))
    fitted = fit_models(train, configs, [DEFAULT_MODEL_KEY], store)[DEFAULT_MODEL_KEY]
    _, reloaded = ST.load_model(store, DEFAULT_MODEL_KEY)
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    both = MD.score(fitted.model, rows, keep=[*ROW_KEYS, *MEASUREMENTS], prediction="before")
    reordered = both.select(*reversed(both.columns))
    return MD.score(reloaded, reordered, keep=[*ROW_KEYS, "before"], prediction="after")


def train_and_compare_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit the registered models on training batches, save them, rank them on validation."""
    store = stable_folder(spark, "models", root)
    samples = read_table(spark, root, "lab_samples")
    batches = read_table(spark, root, "lab_batches")
    with _LOCK:
        fitted = train_models(samples, batches, read_table(spark, root, "model_specs"), store)
    return compare_fitted(samples, batches, fitted)


def fit_time_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Wall time of each registered model's fit on the training batches, one at a time."""
    store = work_folder(spark, "model_store")
    specs = read_table(spark, root, "model_specs")
    configs = MD.configs_from_table(specs)
    train = labelled(samples_of_roles(spark, root, [TRAIN]))
    n_train = train.count()
    fitted = fit_models(train, configs, list(configs), store)
    return spark.createDataFrame(
        [(k, configs[k].family, n_train, float(f.fit_seconds)) for k, f in fitted.items()],
        "model_key string, family string, n_train bigint, fit_seconds double")


def evaluate_holdout(spark: SparkSession, root: str, key: str = DEFAULT_MODEL_KEY) -> DataFrame:
    """One saved model's metrics on the validation batches."""
    models = saved_models(spark, root, [key])
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    return evaluate_models(models, rows).select("model_key", "n", "accuracy", "micro_f1",
                                                "weighted_f1")


def evaluate_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model's metrics on the test batches, side by side."""
    rows = labelled(samples_of_roles(spark, root, [TEST]))
    return evaluate_models(saved_models(spark, root, MODEL_KEYS), rows).select(
        "model_key", "n", "accuracy", "micro_f1", "weighted_f1")


def confusion_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of every saved model on the validation batches."""
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    pairs = model_pairs(saved_models(spark, root, MODEL_KEYS), rows).withColumnRenamed(
        "quality", "label")
    return M.confusion(pairs, by=["model_key"]).select("model_key", "label", "prediction", "n")


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of saved models predicts the same grade on the test batches."""
    rows = usable(samples_of_roles(spark, root, [TEST]))
    keys = sorted(MODEL_KEYS)
    scored = MD.score_many(saved_models(spark, root, keys), rows, keep=["batch_id"])
    pairs = [(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col(f"pred_{a}") == F.col(f"pred_{b}")).alias(f"{a}_{b}")
             for a, b in pairs]
    totals = scored.agg(*aggs)
    tagged = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                                F.col(f"{a}_{b}").alias("same")) for a, b in pairs])
    return totals.select("n", F.inline(tagged)).select(
        "model_a", "model_b", "n", F.try_divide(F.col("same").cast("double"), F.col("n"))
        .alias("agree"))


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every usable typed row of every batch scored by the default model."""
    model = saved_models(spark, root, [DEFAULT_MODEL_KEY])[DEFAULT_MODEL_KEY]
    rows = usable(read_table(spark, root, "lab_samples"))
    return MD.score(model, rows, keep=["sample_id", *ROW_KEYS])


def score_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows of the score batches scored by the default model (no metrics)."""
    model = saved_models(spark, root, [DEFAULT_MODEL_KEY])[DEFAULT_MODEL_KEY]
    rows = usable(samples_of_roles(spark, root, [SCORE]))
    return MD.score(model, rows, keep=["sample_id", *ROW_KEYS])


def prediction_shift(spark: SparkSession, root: str) -> DataFrame:
    """Grade mix the default model predicts on score batches against the training label mix."""
    train = usable(samples_of_roles(spark, root, [TRAIN])).where(valid_label())
    train_mix = train.groupBy(F.col("quality").alias("grade")).agg(F.count(F.lit(1)).alias("n"))
    scored = score_unlabelled(spark, root)
    pred_mix = scored.groupBy(F.col("prediction").alias("grade")).agg(
        F.count(F.lit(1)).alias("n"))
    t = share_within(train_mix, []).select("grade", F.col("share").alias("train_share"))
    p = share_within(pred_mix, []).select("grade", F.col("share").alias("predicted_share"))
    return t.join(p, "grade", "full").select(
        F.col("grade").cast("int").alias("grade"),
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("predicted_share", F.lit(0.0)).alias("predicted_share"))


def per_class_f1_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model and grade on the validation batches: support, predicted, tp,
    precision, recall and F1, to see which grades each model gets wrong."""
    rows = labelled(samples_of_roles(spark, root, [VALIDATION]))
    pairs = model_pairs(saved_models(spark, root, MODEL_KEYS), rows).withColumnRenamed(
        "quality", "label")
    return M.per_class_f1(M.confusion(pairs, by=["model_key"]), by=["model_key"])
