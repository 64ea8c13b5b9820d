"""Secrets in very long strings and in texts with very many of them."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabgrade.llm.secrets import WINDOW, highest_entropy, secret_spans


def _entropy(text: str) -> float:
    return max(-sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(text[i:i + WINDOW]).values()) for i in range(len(text) - WINDOW + 1))


def test_windows_match_plain_counts(spark):
    random.seed(2)
    texts = ["".join(random.choices(string.ascii_letters[:k] + "09+/_-", k=n)) for k in (1, 8, 52) for n in (20, 21, 40, 300)] + ["a" * 25]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", highest_entropy(F.col("text")).alias("e")).collect()
    assert [r.e for r in got] == pytest.approx([_entropy(r.text) for r in got])


def test_long_strings_and_many_hashes(spark):
    random.seed(1)
    # made-up keys
    image = "".join(random.choices(string.ascii_letters + string.digits, k=1_000_000))
    hashes = ["".join(random.choices("0123456789abcdef", k=40)) for _ in range(50_000)]
    docs = spark.createDataFrame([(1, "see " + image), (2, " ".join(hashes)), (3, None)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_spans(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in spans[1] if s.kind == "entropy"] == [("entropy", 4, 1_000_004)]
    assert [(s.kind, s.start, s.end) for s in spans[2]] == [("hex", i * 41, i * 41 + 40) for i in range(50_000)]
    assert spans[3] == []
