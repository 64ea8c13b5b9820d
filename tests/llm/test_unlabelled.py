"""Languages where labels are missing, rare, or swamped by copies."""

from __future__ import annotations

import corpus_pipeline
from tabgrade.llm import jobs
from tabgrade.llm.language import fit

SCHEMA = "doc_id long, text string, lang string, source string"
ENGLISH = "the house near the river was built by people whom nobody remembers"
FRENCH = "la maison près de la rivière est là depuis que les gens vivent ici"


def test_without_labels_nothing_is_known_and_nothing_lost(spark, tmp_path):
    docs = spark.createDataFrame([(1, ENGLISH, None, "a"), (2, FRENCH, None, "a"), (3, "12", None, None), (4, None, None, None)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {tuple(r)[2:] for r in jobs.document_languages(spark, str(tmp_path)).collect()} == {("und", 0.0)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == {1, 2}


def test_copies_do_not_displace_a_rare_language(spark):
    def texts(of: str, n: int) -> list[str]:
        return [" ".join(of.split()[i % 7:] * 3) + f" {i}" for i in range(n)]

    english, french = texts(ENGLISH, 20), texts(FRENCH, 19)
    rows = [(i, text, "en", "a") for i, text in enumerate(english[:1] * 10_000 + english)] + [(-i, text, "fr", "a") for i, text in enumerate(french, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels, weights, _ = fit(docs, sample=8)
    assert labels == ["en", "fr"] and abs(weights).sum() > 0
    kept = corpus_pipeline.keep_known_language(spark, docs, "", wanted=["fr"])
    assert {r.lang for r in kept.select("lang").distinct().collect()} == {"fr"} and kept.count() == 19
