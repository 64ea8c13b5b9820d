"""Turn raw documents into sharded training data, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and
the folder of tables.  Each result is written and read back before the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.llm.decontaminate import shared_passages
from tabgrade.llm.jobs import SHARDS, source_epochs
from tabgrade.llm.language import UNKNOWN, fit, language
from tabgrade.llm.mixing import copies
from tabgrade.llm.sharding import shard_of
from tabgrade.llm.simhash import near_duplicates
from tabgrade.llm.staging import staged
from tabgrade.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``doc``, with a ``key`` that tells apart texts with the same id or with none; ids decide the order."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str, wanted: Sequence[str] = (), least_score: float = 0.0) -> DataFrame:
    """Documents in one of the ``wanted`` languages, of which the score is a share of their words.

    By default all languages are wanted that any document is labelled with, and only texts
    without a letter go.  If no document has a label, no language can be told, and
    again only those texts go.
    """
    model = fit(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = language(F.col("text"), model, spark)
    good = guess["lang"].isin(*wanted) if wanted else guess["lang"] != UNKNOWN
    return docs.where(good & (guess["score"] >= least_score) if least_score else good)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; one without an id only if none has one."""
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select("key", "doc.text"), doc_id="key")
    kept = staged(groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("key")), "kept-keys")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item."""
    keyed = _keyed(docs)
    found = shared_passages(keyed.select("key", "doc.text"), read_table(spark, root, "benchmark"), doc_id="key")
    leaks = staged(found.where("n_hit > 0").select(F.col("doc_id").alias("key")), "leaks")
    return keyed.join(leaks, "key", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    _, mixes = source_epochs(docs)
    rows = docs.select(F.struct("*").alias("doc")).join(mixes, F.col("doc.source").eqNullSafe(F.col("source")))
    taken = F.array_repeat(F.lit(0), copies(F.col("doc.doc_id"), F.col("mix")))
    return rows.select("doc", F.explode(taken)).select("doc.*")


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the shard that their id decides."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
