"""Near duplicates stay whole when fingerprints around crowded anchors are split."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabgrade.llm import simhash


def test_close_fingerprints_share_a_place_with_one_at_home():
    rng = np.random.default_rng(3)
    for bits in range(5):
        for _ in range(60):
            first = int(rng.integers(0, 1 << 63))
            second = first
            for bit in rng.choice(64, bits, False):
                second ^= 1 << int(bit)
            pair = np.array([first, second], np.uint64)
            anchors = np.unique(np.concatenate([x[1] for x in simhash._around(pair)]))
            places = pd.concat(simhash._meeting_places(anchors)(iter([pd.DataFrame({"fp": pair.view(np.int64)})])))
            together = places.groupby("place").agg(n=("fp", "size"), home=("home", "any"))
            assert ((together["n"] >= 2) & together["home"]).any()


@pytest.mark.parametrize("crowd", [0, 5])
def test_same_groups_with_and_without_a_split(spark, monkeypatch, crowd):
    # made-up texts: long runs of words of which copies change one or two
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(15):
        words = [f"w{x}" for x in rng.integers(0, 500, 200)]
        for changes in range(4):
            copy = list(words)
            for at in rng.integers(0, 200, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, "", None])), "doc_id long, text string")
    whole = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "CROWD", crowd)
    split = simhash.near_duplicates(docs)
    assert {tuple(r) for r in split.collect()} == whole
    assert split.where(F.col("doc_id") != F.col("component_id")).count() > 0
