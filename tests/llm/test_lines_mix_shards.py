"""Site boilerplate, source mixes and shards against plain versions."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tabgrade.llm import jobs
from tabgrade.llm.line_dedup import drop_site_boilerplate


def test_boilerplate_matches_plain_counts(spark):
    pick = random.Random(5)
    pages = []
    for i in range(60):
        host = pick.choice(["a.example", "B.example", "c.example", None])
        lines = pick.choices(["menu", "0 0", "1 item 1", "11", "a\tb", "é", f"own {i}"], [9, 3, 3, 3, 2, 1, 5], k=pick.randrange(8))
        html = "".join(f"<p>{pick.choice(['', ' ', chr(9)])}{line} \r</p>\t\r\n" for line in lines)
        pages.append((i, host and f"https://{host}/{i}", html, lines, "clash", i))
    long = ["x" * 200_000, *[f"row {j}" for j in range(3000)]]
    pages += [(60, "http://long.example", "".join(f"<li>{x}</li>" for x in long), long, None, None), (61, "http://a.example", None, [], None, None)]
    pages += [pages[3]] * 4
    table = spark.createDataFrame([(*p[:3], *p[4:]) for p in pages], "page_id long, url string, html string, host string, common long")

    def host_of(url):
        return url.split("/")[2].lower() if url else ""

    totals, counts = Counter(host_of(p[1]) for p in pages), Counter((host_of(p[1]), x) for p in pages for x in set(p[3]))
    expected = []
    for page_id, url, _, lines, *_ in pages:
        host = host_of(url)
        kept = [x for x in lines if not host or counts[host, x] < 3 or counts[host, x] <= 0.3 * totals[host]]
        expected.append((page_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_site_boilerplate(table).select("page_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and any(dropped for *_, dropped in expected)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    pick = random.Random(8)
    rows = [(i, pick.choice([None, "", "é " * pick.randrange(40), "word " * pick.randrange(1, 60)]), pick.choice("aaaabbc")) for i in range(400)]
    root = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4).write.parquet(f"{root}/documents.parquet")
    return root, {i: text or "" for i, text, _ in rows}, {i: source for i, _, source in rows}


def test_every_source_comes_near_its_target(spark, documents):
    root, texts, sources = documents
    taken, largest, targets = Counter(), defaultdict(int), {}
    for r in jobs.source_mix(spark, root).collect():
        source = sources[r.doc_id]
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken <= 3 * r["size"]
        taken[source] += r.taken
        largest[source] = max(largest[source], r["size"])
        targets[source] = r.target
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)


def test_shards_hold_every_document(spark, documents):
    root, texts, _ = documents
    got = {r.doc_id: r for r in jobs.document_shards(spark, root).collect()}
    assert set(got) == set(texts)
    for i, r in got.items():
        data = texts[i].encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
    counts = Counter(r.shard for r in got.values())
    assert set(counts) == set(range(8)) and min(counts.values()) > 25 and 20 < sum(r.grown_shard == 8 for r in got.values()) < 75
