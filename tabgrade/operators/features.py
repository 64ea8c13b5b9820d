"""Feature roles, row validation and feature assembly.

The label is resolved once, by name, and features are derived from it, so
the label can never end up among the features.  Rows whose measurements are
missing are routed to a quarantine rather than silently dropped, and rows
with unusable labels are rejected before any model is fitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrade.functions.columns import all_present, missing_columns, valid_label
from tabgrade.settings import LABEL, LABEL_MAX, MEASUREMENTS


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed a model, in which order, and which column is the label."""

    features: tuple[str, ...] = MEASUREMENTS
    label: str = LABEL

    def __post_init__(self):
        if self.label in self.features:
            raise ValueError(f"the label {self.label!r} cannot also be a feature")
        if len(set(self.features)) != len(self.features):
            raise ValueError(f"features repeat a column: {self.features}")
        if not self.features:
            raise ValueError("a model needs at least one feature")


def feature_spec(columns: Sequence[str], label: str | None = None,
                 exclude: Sequence[str] = ()) -> FeatureSpec:
    """Resolve a spec from a table's columns: the named label (else the last column), and
    every other column not excluded as a feature, in table order."""
    label = label or columns[-1]
    if label not in columns:
        raise ValueError(f"label {label!r} is not a column of {list(columns)}")
    features = tuple(c for c in columns if c != label and c not in exclude)
    return FeatureSpec(features, label)


def align(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Bind a table's columns to the spec by name (never by position), cast to double.

    Reordered or extra columns change nothing; a missing feature is an error
    that names it.
    """
    missing = [c for c in spec.features if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    extra = [c for c in keep if c not in spec.features]
    return df.select(*extra, *[F.col(c).cast("double").alias(c) for c in spec.features])


def usable_rows(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows whose features are all neither null nor NaN."""
    return df.where(all_present(spec.features))


def assemble_array(df: DataFrame, spec: FeatureSpec = FeatureSpec(),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Rows with all features present, with ``features`` as an array of doubles in spec order
    and ``label`` (null kept)."""
    return usable_rows(df, spec).select(
        *keep, F.array(*[F.col(c).cast("double") for c in spec.features]).alias("features"),
        F.col(spec.label).alias("label"))


def assemble(df: DataFrame, spec: FeatureSpec = FeatureSpec(), on_invalid: str = "error",
             output: str = "features") -> DataFrame:
    """Append the features as one ML vector column, bound by name in spec order.

    A null or NaN feature is an error by default; ``on_invalid='skip'`` drops
    such rows instead ('keep' keeps NaN in the vector).
    """
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(spec.features), outputCol=output,
                                handleInvalid=on_invalid)
    return assembler.transform(df)


def invalid_feature_rows(df: DataFrame, spec: FeatureSpec = FeatureSpec(),
                         keep: Sequence[str] = ()) -> DataFrame:
    """Rows with a null or NaN feature, naming those columns in ``bad_columns`` (spec order)."""
    return df.where(~all_present(spec.features)).select(
        *keep, missing_columns(spec.features).alias("bad_columns"))


def label_problem(label: str = LABEL):
    """Why a label cannot be trained on: 'null', 'negative', 'out_of_range', or null if usable."""
    c = F.col(label)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c < 0, F.lit("negative"))
            .when(c > LABEL_MAX, F.lit("out_of_range")))


def invalid_label_rows(df: DataFrame, label: str = LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose label is null, negative or above the highest grade, with the reason."""
    return (df.withColumn("reason", label_problem(label))
            .where(F.col("reason").isNotNull())
            .select(*keep, F.col(label), "reason"))


def training_rows(df: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Rows a model can learn from: all features present and a label in 0..10."""
    return df.where(all_present(spec.features) & valid_label(spec.label))


class InvalidTrainingRows(ValueError):
    """Raised when training rows have missing features or unusable labels and skipping
    them was not asked for."""


def prepare_training(rows: DataFrame, spec: FeatureSpec = FeatureSpec(),
                     skip_invalid: bool = True) -> tuple[DataFrame, dict[str, int]]:
    """Training rows ready for fitting, and the counts of rows that are not.

    Rows with a null or NaN feature, or a label that is null, negative or above
    the highest grade, are left out when ``skip_invalid`` is true and reported
    in the counts; otherwise any such row is an error, raised before fitting.
    """
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~all_present(spec.features)).alias("invalid_features"),
        F.count_if(all_present(spec.features) & ~valid_label(spec.label))
        .alias("invalid_labels")).first().asDict()
    bad = counts["invalid_features"] + counts["invalid_labels"]
    if bad and not skip_invalid:
        raise InvalidTrainingRows(
            f"{counts['invalid_features']} rows lack a feature and {counts['invalid_labels']} "
            "have an unusable label; pass skip_invalid=True to leave them out")
    return training_rows(rows, spec), counts
