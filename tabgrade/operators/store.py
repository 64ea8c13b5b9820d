"""The model store: saved pipelines under model keys below a root folder.

Every save goes to a new folder, and is then named in the key's list of saves.
The last one named is the model in force, so a save that breaks off halfway
leaves the earlier model in use, and readers never meet a half-written one.
Loading resolves the key first: no key means the default model, and an unknown
key falls back to it with a warning (or fails when strict), so the model used is
always the one named.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from tabgrade.operators.registry import resolve_key

_SAVES = "number long, folder string"


def key_folder(root: str, key: str) -> str:
    """Where all saves under ``key`` lie."""
    return f"{root.rstrip('/')}/{key}"


def _last_save(spark: SparkSession, root: str, key: str) -> Row | None:
    try:
        saves = spark.read.schema(_SAVES).json(f"{key_folder(root, key)}/saves")
        return saves.orderBy(F.desc("number"), "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_model(model: PipelineModel, root: str, key: str) -> str:
    """Save a fitted pipeline (features, order, label and all) under ``key``, in force from
    then on; returns its path."""
    spark = SparkSession.active()
    folder = f"save-{uuid.uuid4().hex[:12]}"
    path = f"{key_folder(root, key)}/{folder}"
    model.write().save(path)
    last = _last_save(spark, root, key)
    (spark.createDataFrame([((last.number if last else 0) + 1, folder)], _SAVES).coalesce(1)
     .write.mode("append").json(f"{key_folder(root, key)}/saves"))
    return path


def save_stamp(spark: SparkSession, root: str, key: str) -> str | None:
    """The folder of the save in force under ``key``; None if nothing was saved."""
    last = _last_save(spark, root, key)
    return last.folder if last else None


def load_model(root: str, key: str | None = None, strict: bool = False
               ) -> tuple[str, PipelineModel]:
    """Load the model named by ``key`` (resolved as in :func:`resolve_key`)."""
    resolved = resolve_key(key, strict)
    folder = save_stamp(SparkSession.active(), root, resolved)
    if folder is None:
        raise FileNotFoundError(f"no model is saved under {resolved!r} in {root}")
    return resolved, PipelineModel.load(f"{key_folder(root, resolved)}/{folder}")
