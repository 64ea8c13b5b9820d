"""All text jobs and pipeline stages on made-up rows with nulls, repeats, very long texts and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tabgrade.llm import jobs

WORDS = "the old house stands near a quiet river and nobody knows who built it there".split()
PROSE = [" ".join(WORDS[(i * k) % 15] + "xyzuvw"[i % 6] * (k % 3) for i in range(60)) for k in range(1, 14)]
#: Columns named like those that the code makes on its way.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row long, key string, doc string, mix string, "
          "fp long, copies int, target double, size long")
EXTRA = (0, 7, "k", "d", "m", 3, 9, 0.5, 8)
ROWS = ([(i, text, "en", ["web", None][i % 2]) for i, text in enumerate(PROSE)]
        + [(20, None, "en", "web"), (21, "", None, None), (22, "12 34", "en", "web"), (None, PROSE[0] + " other", None, "web"),
           (0, PROSE[0], "en", "web"), (None, "quelque chose de tout autre que personne ne lit", "fr", "web"),
           (3, "a second text under an id that another document has", "en", "web"),
           (30, "x" * 3_000_000, "en", "web"), (31, "river stone " * 200_000, "en", None)])
JOBS = [jobs.source_mix, jobs.license_scan, jobs.near_duplicate_groups, jobs.language_model_scores, jobs.secret_scan,
        jobs.document_languages, jobs.benchmark_overlap, jobs.document_shards]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd-texts"))
    passage = " ".join(PROSE[4].split()[5:25])
    for name, rows in (("full", [(*row, *EXTRA) for row in ROWS]), ("empty", []), ("null", [(None,) * 13] * 3)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/{name}/documents.parquet")
        items = [(1, passage, 5), (1, passage, 5), (None, None, None)] if name == "full" else []
        spark.createDataFrame(items, "item_id long, text string, run long").write.parquet(f"{root}/{name}/benchmark.parquet")
        spark.createDataFrame([(None, None, None)] * (name == "null"), "page_id long, url string, html string").write.parquet(f"{root}/{name}/pages.parquet")
        spark.createDataFrame([(None, None)] * (name == "null"), "vec_id long, embedding array<float>").write.parquet(f"{root}/{name}/embeddings.parquet")
    return root


@pytest.mark.parametrize("job", JOBS)
def test_every_row_gets_one_result(spark, tables, job):
    found = Counter(r.doc_id for r in job(spark, f"{tables}/full").collect())
    assert found == Counter(row[0] for row in ROWS)
    assert job(spark, f"{tables}/null").count() == 3
    assert job(spark, f"{tables}/empty").count() == 0


def test_pages_and_vectors_without_content(spark, tables):
    assert jobs.site_boilerplate(spark, f"{tables}/null").count() == 1
    assert jobs.site_boilerplate(spark, f"{tables}/empty").count() == 0
    assert jobs.nearest_vectors(spark, f"{tables}/null").count() == 0
    assert jobs.nearest_vectors(spark, f"{tables}/empty").count() == 0


@pytest.mark.parametrize("name", ["empty", "null"])
def test_pipeline_of_nothing(spark, tables, name):
    assert corpus_pipeline.run(spark, f"{tables}/{name}").count() == 0


def test_stages_keep_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/full/documents.parquet")
    everything = Counter((r.doc_id, r.text) for r in docs.collect())

    def kept(stage):
        result = stage(spark, docs, f"{tables}/full")
        assert result.columns == docs.columns
        return Counter((r.doc_id, r.text) for r in result.collect())

    lost = everything - kept(corpus_pipeline.keep_known_language)
    assert lost == Counter({(20, None): 1, (21, ""): 1, (22, "12 34"): 1})
    single = kept(corpus_pipeline.keep_one_of_copies)
    assert set(single.values()) == {1} and not single - everything
    assert {(3, ROWS[3][1]), (3, ROWS[19][1]), (None, ROWS[18][1]), (0, PROSE[0])} <= set(single)
    assert everything - kept(corpus_pipeline.drop_benchmark_passages) == Counter({(4, PROSE[4]): 1})
    assert not set(kept(corpus_pipeline.mix_sources)) - set(everything)
