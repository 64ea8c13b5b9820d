"""Jobs over a folder of text tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgrade.llm.decontaminate import shared_passages
from tabgrade.llm.language import fit, language
from tabgrade.llm.licenses import license_spans
from tabgrade.llm.line_dedup import drop_site_boilerplate
from tabgrade.llm.mixing import copies, epochs, water_fill
from tabgrade.llm.nearest import top_k
from tabgrade.llm.scoring import score_texts
from tabgrade.llm.secrets import secret_spans
from tabgrade.llm.sharding import number_within_shards, shard_of
from tabgrade.llm.simhash import near_duplicates
from tabgrade.llm.staging import staged
from tabgrade.llm.token_files import read_token_ids, write_token_ids
from tabgrade.session import work_folder
from tabgrade.sources.tables import read_table

SHARDS = 8


def _fold(folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Web pages as text without the lines that their sites repeat."""
    return drop_site_boilerplate(read_table(spark, root, "pages"))


def source_epochs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as ``doc_id, source, size`` in words, and the mix in which sources weigh 1, 2, 3, 1, ... in order of their names."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = staged(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", (place % 3 + 1).cast("double")))
    filled = staged(water_fill(sources).drop("weight"), "source-targets")
    return sized, staged(epochs(sized, filled), "source-epochs")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    sized, mixes = source_epochs(read_table(spark, root, "documents"))
    return (sized.join(mixes, sized["source"].eqNullSafe(mixes["source"]))
            .select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * copies(F.col("doc_id"), F.col("mix"))).alias("taken")))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return license_spans(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in steps of 1/1024."""
    vectors = read_table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    whole = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_k(whole, whole.where("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    return score_texts(read_table(spark, root, "documents"), _fold(5) == 1)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts per kind, all spans, and a digest of those with a known form."""
    found = secret_spans(read_table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(text(F.filter("spans", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = _fold(3) == 1
    guess = language(F.col("text"), fit(docs.where(~held_out).select("text", "lang")), spark)
    return (docs.select("doc_id", held_out.alias("held_out"), guess.alias("g"))
            .select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), "g.score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words that documents share with benchmark items in passages of ten words."""
    found = shared_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, and its shard if there were one more."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    return number_within_shards(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"), shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    ).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the file they were written to."""
    path = work_folder(spark, "token-ids")
    write_token_ids(read_table(spark, root, "documents"), path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
