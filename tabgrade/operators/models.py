"""Model registry, fitting and scoring.

A model is a ``pyspark.ml`` pipeline of three stages, saved and loaded as one:

1. a ``VectorAssembler`` over the feature columns, bound by name in training
   order (so reordered or extra input columns change nothing);
2. the estimator of the model's family, with its registered parameters
   (seed 42 for every tree model);
3. a ``SQLTransformer`` that turns the estimator output into an integer
   ``grade``: the class index for classifiers, and for the regressor
   ``floor(x + 0.5)`` clamped to the lowest and highest training label, with
   the raw output kept as ``raw_score``.

Fitting and scoring run entirely in MLlib on the executors.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.operators.features import FeatureSpec

LOGISTIC = "logistic_regression"
FOREST = "random_forest_classifier"
TREE = "decision_tree_classifier"
BOOSTED = "boosted_trees_regressor"
CLASSIFIERS = (LOGISTIC, FOREST, TREE)

TREE_SEED = 42


@dataclass(frozen=True)
class ModelConfig:
    """A registered model: its key, family and hyper-parameters."""

    key: str
    family: str
    params: dict[str, Any] = field(default_factory=dict)

    @property
    def is_regressor(self) -> bool:
        return self.family == BOOSTED


# The four registered configurations: logistic regression (100 iterations,
# L1 penalty 0.001, standardised), random forest (60 trees, depth 4, 32 bins),
# decision tree (depth 4, 32 bins; the default), and boosted regression trees
# (100 rounds, depth 5, step 0.001, subsampling 0.5).
REGISTERED = {
    "lgr": ModelConfig("lgr", LOGISTIC, {"max_iter": 100, "reg_param": 0.001,
                                         "elastic_net_param": 1.0, "standardize": True}),
    "rfc": ModelConfig("rfc", FOREST, {"num_trees": 60, "max_depth": 4, "max_bins": 32,
                                       "random_state": TREE_SEED}),
    "dst": ModelConfig("dst", TREE, {"max_depth": 4, "max_bins": 32, "random_state": TREE_SEED}),
    "gbt": ModelConfig("gbt", BOOSTED, {"max_iter": 100, "max_depth": 5, "max_bins": 32,
                                        "step_size": 0.001, "subsampling_rate": 0.5,
                                        "random_state": TREE_SEED}),
}

_SPEC_PARAMS = ("max_iter", "reg_param", "elastic_net_param", "standardize", "num_trees",
                "max_depth", "max_bins", "step_size", "subsampling_rate", "random_state")


def configs_from_table(specs: DataFrame) -> dict[str, ModelConfig]:
    """Model configurations from a spec table (one row per model key, a handful of rows)."""
    out = {}
    for row in specs.collect():
        params = {p: row[p] for p in _SPEC_PARAMS if p in row and row[p] is not None}
        out[row["model_key"]] = ModelConfig(row["model_key"], row["family"], params)
    return out


def estimator(config: ModelConfig, spec: FeatureSpec, features_col: str = "features",
              weight: str | None = None):
    """The MLlib estimator of a configuration; rows count by the column ``weight``, if given."""
    p = config.params
    seed = int(p.get("random_state", TREE_SEED))
    common = {"featuresCol": features_col, "labelCol": spec.label}
    if weight:
        common["weightCol"] = weight
    if config.family == LOGISTIC:
        return LogisticRegression(
            maxIter=int(p.get("max_iter", 100)), regParam=float(p.get("reg_param", 0.0)),
            elasticNetParam=float(p.get("elastic_net_param", 0.0)),
            standardization=bool(p.get("standardize", True)), family="multinomial",
            fitIntercept=True, tol=1e-6, **common)
    if config.family == FOREST:
        return RandomForestClassifier(
            numTrees=int(p.get("num_trees", 20)), maxDepth=int(p.get("max_depth", 5)),
            maxBins=int(p.get("max_bins", 32)), impurity="gini", bootstrap=True, seed=seed,
            **common)
    if config.family == TREE:
        return DecisionTreeClassifier(
            maxDepth=int(p.get("max_depth", 5)), maxBins=int(p.get("max_bins", 32)),
            impurity="gini", minInstancesPerNode=1, seed=seed, **common)
    if config.family == BOOSTED:
        return GBTRegressor(
            maxIter=int(p.get("max_iter", 20)), maxDepth=int(p.get("max_depth", 5)),
            maxBins=int(p.get("max_bins", 32)), stepSize=float(p.get("step_size", 0.1)),
            subsamplingRate=float(p.get("subsampling_rate", 1.0)), lossType="squared",
            seed=seed, **common)
    raise ValueError(f"unknown model family {config.family!r}")


def grade_stage(config: ModelConfig, lo: int | None = None, hi: int | None = None
                ) -> SQLTransformer:
    """The final stage: an integer ``grade`` column (and ``raw_score`` for a regressor)."""
    if not config.is_regressor:
        return SQLTransformer(statement=(
            "SELECT *, CAST(prediction AS INT) AS grade FROM __THIS__"))
    if lo is None or hi is None:
        raise ValueError("a regressor needs the training label range to grade its output")
    return SQLTransformer(statement=(
        "SELECT *, prediction AS raw_score, "
        "CASE WHEN prediction IS NULL OR isnan(prediction) THEN NULL "
        f"ELSE CAST(LEAST({int(hi)}, GREATEST({int(lo)}, FLOOR(prediction + 0.5))) AS INT) END "
        "AS grade FROM __THIS__"))


def pipeline(config: ModelConfig, spec: FeatureSpec, lo: int | None = None,
             hi: int | None = None, on_invalid: str = "error",
             weight: str | None = None) -> Pipeline:
    """Assembler, estimator and grading stage of one configuration.

    ``on_invalid`` is the assembler's policy for a null or NaN feature when
    the saved model scores: 'error' (the default) or 'skip' (drop the row).
    """
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features",
                                handleInvalid=on_invalid)
    return Pipeline(stages=[assembler, estimator(config, spec, weight=weight),
                            grade_stage(config, lo, hi)])


@dataclass
class FittedModel:
    key: str
    model: PipelineModel
    fit_seconds: float


def fit(train: DataFrame, config: ModelConfig, spec: FeatureSpec = FeatureSpec(),
        label_range: tuple[int, int] | None = None, on_invalid: str = "error",
        weight: str | None = None) -> FittedModel:
    """Fit one configuration on prepared training rows (all features present, valid labels).

    ``label_range`` is the lowest and highest training label; it is computed
    when not given and only used by the regressor.  With ``weight`` rows count by
    that column, else all alike.
    """
    lo = hi = None
    if config.is_regressor:
        if label_range is None:
            bounds = train.agg(F.min(spec.label), F.max(spec.label)).first()
            label_range = (bounds[0], bounds[1])
        lo, hi = label_range
    started = time.perf_counter()
    model = pipeline(config, spec, lo, hi, on_invalid, weight).fit(train)
    return FittedModel(config.key, model, time.perf_counter() - started)


def spec_of(model: PipelineModel) -> FeatureSpec:
    """The feature names, order and label a saved model was trained with."""
    assembler, learner = model.stages[0], model.stages[1]
    return FeatureSpec(tuple(assembler.getInputCols()), learner.getOrDefault("labelCol"))


def score(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...] | list[str] = (),
          prediction: str = "prediction", raw: str | None = None) -> DataFrame:
    """Score rows whose features are all present: ``keep`` columns plus the integer grade.

    Columns are bound by name, so the input may carry its columns in any
    order and extra ones.  With ``raw`` the regressor's unrounded output is
    kept under that name.
    """
    out = model.transform(rows)
    cols = [F.col(c) for c in keep] + [F.col("grade").alias(prediction)]
    if raw:
        cols.append(F.col("raw_score").alias(raw))
    return out.select(*cols)


def score_many(models: dict[str, PipelineModel], rows: DataFrame,
               keep: tuple[str, ...] | list[str]) -> DataFrame:
    """Score rows with several models in one pass: ``keep`` plus ``pred_<key>`` per model."""
    out = rows
    carried = list(dict.fromkeys([*keep, *spec_union(models)]))
    done: list[str] = []
    for key, model in models.items():
        out = score(model, out, keep=[*carried, *done], prediction=f"pred_{key}")
        done.append(f"pred_{key}")
    return out.select(*keep, *done)


def spec_union(models: dict[str, PipelineModel]) -> list[str]:
    cols: list[str] = []
    for model in models.values():
        cols.extend(spec_of(model).features)
    return list(dict.fromkeys(cols))
