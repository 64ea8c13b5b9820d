"""Near duplicates by SimHash, found around the anchors of a covering code.

The 64 bits of a fingerprint are cut into three blocks, each padded to the 23
bits of the binary Golay code.  That code is perfect: every block lies within
three bits of exactly one code word, its home anchor.  Two fingerprints that
differ in at most four bits differ in at most one bit of some block, so there
one's home anchor lies within four bits of the other.  Fingerprints are sent to
every anchor within that radius and compared there.

The number of anchors is fixed, so large inputs crowd them.  Around a crowded
anchor the bits outside its block are cut into five parts.  Fingerprints that
differ in at most four bits agree on one of these parts, so it is enough to
compare those that share a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.components import connected_components
from tabgrade.llm.staging import staged

#: First bit and number of bits of each block.
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
RADIUS = 3
#: Around anchors with more fingerprints than this, only those that share a part are compared.
CROWD = 20_000
#: First bit and number of bits of each part of the 42 or 43 bits outside a block.
PARTS = ((0, 9), (9, 9), (18, 9), (27, 8), (35, 8))


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of the ``shingle``-word runs of a text; zero without words."""

    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_simhash(x.as_py() or "", shingle) for x in batch], pa.int64())

    prints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(prints, "bigint")(text)


def _simhash(text: str, shingle: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, 1 << 15):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in range(at, min(runs, at + (1 << 15)))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > runs, bitorder="little").view(np.int64)[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
    return words


@lru_cache(maxsize=1)
def _errors() -> list[np.ndarray]:
    """For each remainder, the patterns of up to four bits that lead from a word to an anchor."""
    bits = 1 << np.arange(23)
    patterns = layer = np.zeros(1, np.int64)
    for _ in range(RADIUS + 1):
        layer = np.unique((layer[:, None] | bits).ravel())
        patterns = np.union1d(patterns, layer)
    left = _remainder(patterns)
    return [patterns[left == x] for x in range(1 << 11)]


def _around(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: the anchors near each fingerprint, the fingerprint, and whether it is at home there."""
    errors = _errors()
    for block, (first, width) in enumerate(BLOCKS):
        part = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near = [errors[x] for x in _remainder(part)]
        counts = [len(x) for x in near]
        pattern = np.concatenate(near) if near else np.empty(0, np.int64)
        yield block, (np.repeat(part, counts) ^ pattern) * 3 + block, np.repeat(prints, counts), np.bitwise_count(pattern) <= RADIUS


def _crowds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, anchor, _, _ in _around(batch["fp"].to_numpy().view(np.uint64)):
            anchors, n = np.unique(anchor, return_counts=True)
            yield pd.DataFrame({"anchor": anchors, "n": n})


def _outside(prints: np.ndarray, block: int) -> np.ndarray:
    """The bits of fingerprints without those of a block, moved together."""
    first, width = BLOCKS[block]
    above = prints >> np.uint64(first + width - 1) >> np.uint64(1)
    return above << np.uint64(first) | prints & np.uint64((1 << first) - 1)


def _meeting_places(crowded: np.ndarray):
    """Send each fingerprint to its anchors, and around ``crowded`` ones to a place for each of its parts."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, anchor, prints, home in _around(batch["fp"].to_numpy().view(np.uint64)):
                split = np.isin(anchor, crowded)
                yield pd.DataFrame({"place": anchor[~split] << 12, "fp": prints[~split].view(np.int64), "home": home[~split]})
                if split.any():
                    rest = _outside(prints[split], block)
                    for number, (first, width) in enumerate(PARTS, 1):
                        value = (rest >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
                        yield pd.DataFrame({"place": anchor[split] << 12 | number << 9 | value,
                                            "fp": prints[split].view(np.int64), "home": home[split]})

    return places


def _links(distance: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links that join what lies close together in one place: fewer than its fingerprints."""
        prints = group["fp"].to_numpy().view(np.uint64)
        label, links = np.arange(len(prints)), []
        for i in np.flatnonzero(group["home"].to_numpy()):
            near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= distance)
            for other in np.unique(label[near]):
                if other != label[i]:
                    j = near[label[near] == other][0]
                    links.append((prints[i], prints[j]))
                    label[label == other] = label[i]
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return compare


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Fingerprints link when at most ``distance`` (up to 4) bits differ.  Equal texts
    are one fingerprint before anything is compared.  Null and empty texts have
    fingerprint 0 and link like any other; a null id is never the smallest.
    """
    if distance > 4:
        raise ValueError("the three blocks guarantee links of up to four differing bits")
    prints = staged(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    groups = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    # the code has 4096 words, so there are at most 12,288 anchors
    crowded = (groups.select("fp").mapInPandas(_crowds, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
               .where(F.col("n") > CROWD).select("anchor").toPandas()["anchor"].to_numpy(np.int64))
    links = staged(groups.select("fp").mapInPandas(_meeting_places(crowded), "place long, fp long, home boolean")
                   .groupBy("place").applyInPandas(_links(distance), "a long, b long").distinct(), "links")
    joined = connected_components(links)
    linked = (groups.join(joined, groups.fp == joined.node, "left")
              .withColumn("root", F.coalesce("root", "fp")))
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(linked.select("fp", "root"), "fp").join(least, "root")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
