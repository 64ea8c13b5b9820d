"""Score texts with a two-word language model held in a log-frequency Bloom filter.

The filter stores each pair of words once for every doubling of its count, so
repeated membership probes give the count back up to a factor of two.  It holds
every pair and grows with the text; texts are rated against one part of it at a
time, so memory stays bounded.  Counts of single words are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged
from tabgrade.llm.words import UNSPACED, gram_hashes, mixed, slices, word_hashes

#: Words with this share of the tokens or more, at most a million, have their exact counts broadcast.
FREQUENT_SHARE = 1e-6
SEGMENT_BITS = 1 << 20
BITS_PER_ENTRY, PROBES = 8, 4
#: Bytes of text that are hashed or rated at a time, and whose n-grams are counted together; a longer text is taken alone.
SLICE_BYTES, COUNT_BYTES = 1 << 20, 16 << 20
#: Bytes of the filter that are held in memory at a time.
FILTER_BYTES = 64 << 20
#: Weight of the one-word model, in tokens, when a history's counts are smoothed.
PRIOR = 20.0
END = mixed(np.ones(1, np.uint64))[0]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text's words and then one end, and the bounds between texts."""
    words, bounds = word_hashes(texts, UNSPACED)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text begins after an end."""
    return gram_hashes(np.insert(tokens, 0, END), 2)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(0), COUNT_BYTES):
            parts = [_tokens(part)[0] for part in slices(texts, SLICE_BYTES)]
            for size, grams_of in ((1, np.asarray), (2, _pairs)):
                found, counts = np.unique(np.concatenate([grams_of(part) for part in parts]), return_counts=True)
                for at in range(0, len(found), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[part]), size, np.int32)),
                                                      pa.array(found[part].view(np.int64)), pa.array(counts[part])],
                                                     ["size", "gram", "n"])


def _bits(grams: np.ndarray, level: int) -> np.ndarray:
    """The bits of each n-gram in its segment for one level."""
    first = mixed(grams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    second = (first >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + second[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(SEGMENT_BITS)


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(SEGMENT_BITS, bool)
    grams = group["gram"].to_numpy().view(np.uint64)
    levels = np.frexp(group["n"].to_numpy().astype(float))[1]
    for level in range(1, levels.max() + 1):
        bits[_bits(grams[levels >= level], level).astype(np.int64)] = True
    return pd.DataFrame({"segment": [int(group["segment"].iloc[0])], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _probe(grams: np.ndarray, segment: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Counts of n-grams by membership probes, level by level; 0 for those never met."""
    found, open_, level = np.zeros(len(grams)), np.arange(len(grams)), 1
    while len(open_):
        bits = _bits(grams[open_], level)
        hit = ((table[segment[open_, None], (bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).all(1)
        open_ = open_[hit]
        found[open_] = 2.0 ** (level - 0.5) if level > 1 else 1.0
        level += 1
    return found


def _chances(both: np.ndarray, count: np.ndarray, before: np.ndarray, total: float) -> np.ndarray:
    """Log10 probabilities of words after their histories; a pair is not more frequent than its words."""
    both = np.minimum(both, np.minimum(count, before))
    return np.log10((both + PRIOR * (count + 0.5) / total) / (before + PRIOR))


def _lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """``values`` as one list for each text, given the text of each value in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), pa.array(values))


#: Sums over a text's words whose counts are at hand; ``rare`` are words to look up, and ``now``, ``before`` and ``both``
#: the counts of the pairs that wait for them, where -1 - i stands for the count of the rare word i.
RATED = "n_tokens long, known long, base double, score double, rare array<long>, now array<long>, before array<long>, both array<double>"
RATED_TYPE = pa.struct([("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64())),
                        ("now", pa.list_(pa.int64())), ("before", pa.list_(pa.int64())), ("both", pa.list_(pa.float64()))])


def _rater(frequent, part, first: int, segments: int, total: float) -> Column:
    """Rate the words of a text whose pairs lie in one part of the filter, which begins at segment ``first``."""
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (common, exact), table = frequent.value, part.value
        for batch in batches:
            for texts in slices(batch, SLICE_BYTES):
                ours, bounds = _tokens(texts)
                pairs = _pairs(ours)
                segment = ((pairs >> np.uint64(20)) % np.uint64(segments)).astype(np.int64) - first
                here = (segment >= 0) & (segment < len(table))
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                at = np.minimum(np.searchsorted(common, ours), len(common) - 1)
                count = np.where(common[at] == ours, exact[at], -1)
                # a rare word is looked up for its own pair and for the next one; texts end with a frequent word
                wanted = (count < 0) & (here | np.append(here[1:], False))
                rank = np.cumsum(wanted) - wanted
                count = np.where(wanted, rank[bounds[text]] - rank - 1, count)
                before = np.insert(count[:-1], 0, exact[np.searchsorted(common, END)])
                own, count, before = text[here], count[here], before[here]
                both = _probe(pairs[here], segment[here], table)
                known, closed = count >= 0, (count >= 0) & (before >= 0)

                def sums(values: np.ndarray, which: np.ndarray, own=own, n=len(texts)) -> np.ndarray:
                    return np.bincount(own[which], values, n)

                yield pa.StructArray.from_arrays(
                    [pa.array(np.bincount(own, minlength=len(texts))), pa.array(sums(count[known] > 0, known).astype(np.int64)),
                     pa.array(sums(np.log10((count[known] + 0.5) / total), known)),
                     pa.array(sums(_chances(both[closed], count[closed], before[closed], total), closed)),
                     _lists(ours[wanted].view(np.int64), text[wanted], len(texts)),
                     *(_lists(x[~closed], own[~closed], len(texts)) for x in (count, before, both))], fields=list(RATED_TYPE))

    rate.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(rate, f"struct<{RATED.replace(' ', ':').replace(',:', ',')}>").asNondeterministic()("text")


def _finisher(total: float):
    """Sums over the words that waited for counts of rare words."""
    def finish(now: pa.Array, before: pa.Array, both: pa.Array, counts: pa.Array) -> pa.Array:
        looked_up = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.cumsum(np.append(0, counts.value_lengths().to_numpy(zero_copy_only=False)))
        row = np.repeat(np.arange(len(now)), now.value_lengths().to_numpy(zero_copy_only=False))
        codes = [x.flatten().to_numpy(zero_copy_only=False) for x in (now, before)]
        n, history = (x.copy() for x in codes)
        for code, out in zip(codes, (n, history), strict=True):
            rare = code < 0
            out[rare] = looked_up[begins[row[rare]] - 1 - code[rare]]
        rare = codes[0] < 0
        return pa.StructArray.from_arrays(
            [pa.array(np.bincount(row[rare], n[rare] > 0, len(now)).astype(np.int64)),
             pa.array(np.bincount(row[rare], np.log10((n[rare] + 0.5) / total), len(now))),
             pa.array(np.bincount(row, _chances(both.flatten().to_numpy(zero_copy_only=False), n, history, total), len(now)))], ["known", "base", "score"])

    finish.__annotations__ = dict.fromkeys(("now", "before", "both", "counts", "return"), pa.Array)
    return F.arrow_udf(finish, "struct<known:bigint,base:double,score:double>")


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Log10 probabilities of all whole texts under counts of those that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens``, ``base_score``
    (exact smoothed one-word model) and ``score`` (the filter's two-word model).
    Tokens are blank-separated words with A-Z lower-cased, then one end.  A null
    text is empty: one end.  Repeated rows count each time.  Of a filter larger
    than ``filter_bytes``, so much is held at a time, and texts are read once for
    each part.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
    training = rows.where("not held_out").select("text")
    # counted per slice of text before the shuffle; repartitioned first, as few n-grams of a slice repeat in its task
    counts = staged(training.mapInArrow(_count, "size int, gram long, n long").repartition("gram")
                    .groupBy("size", "gram").agg(F.sum("n").alias("n")), "n-grams")
    words, pairs = (counts.where(F.col("size") == size).select("gram", "n") for size in (1, 2))
    vocabulary, tokens = words.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = tokens + 0.5 * (vocabulary + 1)
    end = int(np.array([END]).view(np.int64)[0])
    frequent = words.where((F.col("n") >= FREQUENT_SHARE * tokens) | (F.col("gram") == end)).toPandas()
    grams, exact = frequent["gram"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    if not len(grams):
        grams, exact = np.array([END]), np.zeros(1, np.int64)
    order = np.argsort(grams)
    common = spark.sparkContext.broadcast((grams[order], exact[order]))

    entries = pairs.agg(F.sum(F.floor(F.log2("n")) + 1)).first()[0] or 0
    segments = entries * BITS_PER_ENTRY // SEGMENT_BITS + 1
    filled = staged(pairs.withColumn("segment", F.pmod(F.shiftrightunsigned("gram", 20), F.lit(segments)))
                    .groupBy("segment").applyInPandas(_fill, "segment long, bits binary"), "filter")
    held = max(1, filter_bytes * 8 // SEGMENT_BITS)
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    if segments > held:
        rows = staged(rows, "texts")  # a row keeps its number from part to part
    parts = []
    for first in range(0, segments, held):
        table = np.zeros((min(held, segments - first), SEGMENT_BITS // 8), np.uint8)
        for segment, bits in filled.where(F.col("segment").between(first, first + held - 1)).toLocalIterator():
            table[segment - first] = np.frombuffer(bits, np.uint8)
        part = spark.sparkContext.broadcast(table)
        parts.append(staged(rows.select("doc_id", "held_out", "row", F.lit(first).alias("part"), _rater(common, part, first, segments, total).alias("r"))
                            .select("doc_id", "held_out", "row", "part", "r.*"), "rated"))
        part.unpersist()
    rated = reduce(DataFrame.unionByName, parts)
    looked_up = (rated.select("row", "part", F.posexplode("rare").alias("at", "gram")).join(words, "gram", "left").groupBy("row", "part")
                 .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"))))["n"].alias("counts")))
    rest = _finisher(total)("now", "before", "both", F.coalesce("counts", F.expr("cast(array() as array<bigint>)")))
    sums = (rated.drop("rare").join(looked_up, ["row", "part"], "left").withColumn("rest", rest)
            .select("row", "doc_id", "held_out", "n_tokens", *[(F.col(x) + F.col(f"rest.{x}")).alias(x) for x in ("known", "base", "score")]))
    if len(parts) > 1:
        sums = sums.groupBy("row", "doc_id", "held_out").agg(*[F.sum(x).alias(x) for x in ("n_tokens", "known", "base", "score")])
    return sums.select("doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score")
