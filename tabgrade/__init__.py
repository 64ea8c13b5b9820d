"""tabgrade: train, compare, save, score and evaluate grade models on Spark.

The library predicts an integer quality grade from eleven lab measurements.
Every pass over the data is a Spark job: delimited files are scanned and typed
with DataFrame expressions, models are ``pyspark.ml`` pipelines, and every
metric is a distributed aggregation returned as a DataFrame.
"""

from tabgrade.settings import DEFAULT_MODEL_KEY, LABEL, MEASUREMENTS, MODEL_KEYS

__all__ = ["DEFAULT_MODEL_KEY", "LABEL", "MEASUREMENTS", "MODEL_KEYS"]
