"""Find passages that documents share with benchmark items, by winnowing.

A passage of ``span`` words holds ``span - gram + 1`` runs of ``gram`` words.
Of every such window of runs each text keeps the run with the smallest hash.
Equal passages keep equal runs, so a join on kept runs meets every shared
passage of ``span`` words or more.  Each meeting is then extended to the
windows of ``span`` words around it and kept only where these are equal.

An item of fewer than ``span`` words is sought whole: its runs are as long as
the item and every one is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged
from tabgrade.llm.words import ALPHANUMERIC, gram_hashes, slices, word_hashes

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Bits of the filter that drops most runs that no item holds: 16 MB, whatever the number of items.
FILTER_BITS = 1 << 27

_FOUND = pa.struct([("length", pa.int32()), ("run", pa.int64()), ("start", pa.int32()),
                    ("windows", pa.list_(pa.int64()))])
_RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_FOUND))])
_RESULT_SQL = ("struct<n_words:bigint,runs:array<struct<length:int,run:bigint,start:int,"
               "windows:array<bigint>>>>")


def kept_runs(words: np.ndarray, bounds: np.ndarray, length: int,
              gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnow: positions of the kept runs, their hashes, and which windows of ``length`` words fit."""
    window = length - gram + 1
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(0, bool)
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    fits = np.arange(count) + length <= text_end[:count]
    runs = gram_hashes(words, gram)
    least = runs[:count].copy()
    for i in range(1, window):
        np.minimum(least, runs[i:i + count], out=least)
    kept = np.zeros(len(runs), bool)
    for i in range(window):
        kept[i:i + count] |= fits & (runs[i:i + count] == least)
    kept = np.flatnonzero(kept)
    return kept, runs[kept], fits


def _found(words: np.ndarray, bounds: np.ndarray, length: int, gram: int,
           wanted: np.ndarray | None) -> tuple[np.ndarray, pa.StructArray]:
    """Kept runs that ``wanted`` may hold, with the windows around each: text numbers, and structs."""
    at, runs, fits = kept_runs(words, bounds, length, gram)
    if wanted is not None:
        bit = runs % np.uint64(FILTER_BITS)
        chosen = (wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
        at, runs = at[chosen], runs[chosen]
    text = np.searchsorted(bounds, at, side="right") - 1
    window = length - gram + 1
    starts = at[:, None] - np.arange(window)  # of the windows that hold the run
    inside = (starts >= bounds[text][:, None]) & (starts < len(fits))
    inside &= fits[np.where(inside, starts, 0)] if len(fits) else False
    safe = np.where(inside, starts, 0).ravel()
    hashes = np.zeros(len(safe), np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[safe + i]
    windows = pa.ListArray.from_arrays(
        np.arange(0, len(safe) + 1, window, dtype=np.int32),
        pa.array(hashes.view(np.int64), mask=~inside.ravel()))
    return text, pa.StructArray.from_arrays(
        [pa.array(np.full(len(at), length, np.int32)), pa.array(runs.view(np.int64)),
         pa.array((at - bounds[text]).astype(np.int32)), windows], fields=list(_FOUND))


def _runs_column(text: Column, lengths: list[int], span: int, gram: int, wanted=None) -> Column:
    """Words and kept runs of each text: struct ``n_words, runs``."""

    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = wanted.value if wanted is not None else None
        for batch in batches:
            parts = []
            for texts in slices(batch):
                words, bounds = word_hashes(texts, ALPHANUMERIC)
                found = [_found(words, bounds, n, gram if n == span else n, bits) for n in lengths]
                owner = np.concatenate([x[0] for x in found])
                order = np.argsort(owner, kind="stable")
                runs = pa.concat_arrays([x[1] for x in found]).take(pa.array(order))
                ends = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(ends, runs)],
                    fields=list(_RESULT)))
            yield pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    rows.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(rows, _RESULT_SQL).asNondeterministic()(text)


def _filter(spark, runs: DataFrame):
    """A broadcast bit map of ``FILTER_BITS`` bits with one set for each run of the items."""
    bit = F.pmod(F.col("run"), F.lit(FILTER_BITS)) + 1
    # pmod of a signed hash equals the unsigned remainder, as the size is a power of two
    parts = (runs.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in parts:
        at = (part - 1) * 4096
        bits[at:at + 4096] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(bits)


def shared_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", span: int = 10, gram: int = 6) -> DataFrame:
    """One row per row of ``docs``: the words it shares with ``items`` in passages of ``span`` words.

    Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z lower-cased.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    shared passage), ``items`` (their ids as strings, sorted) and ``passages``
    (merged word ranges, end exclusive).

    A null or empty text has no words and shares none.  Repeated documents each
    get their own row, repeated items count once, and an item without an id is
    sought but not listed.  Other columns are not read, so their names can't clash.
    """
    spark = docs.sparkSession
    size = F.least(F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)), F.lit(span))
    sizes = items.select(size.alias("n")).where("n > 0").distinct().collect()  # span rows at most
    lengths = sorted({span, *(x.n for x in sizes)})

    passages = staged(
        items.select(F.col(item_id).cast("string").alias("item"), _runs_column(F.col(text), lengths, span, gram).alias("r"))
        .select("item", F.least("r.n_words", F.lit(span)).alias("size"), F.explode("r.runs").alias("r"))
        .where("r.length = size").select("item", "r.length", "r.run", F.col("r.windows").alias("item_windows"))
        .distinct(), "benchmark-runs")
    wanted = _filter(spark, passages)

    found = staged(
        docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                    _runs_column(F.col(text), lengths, span, gram, wanted).alias("r"))
        .select("doc_id", "row", "r.*"), "document-runs")

    same = F.filter(F.sequence(F.lit(0), F.size("windows") - 1),
                    lambda i: F.get("windows", i) == F.get("item_windows", i))
    hits = (found.select("row", F.explode("runs").alias("r")).select("row", "r.*")
            .join(passages, ["run", "length"])
            .select("row", "item", "length", "start", F.explode(same).alias("back"))
            .select("row", "item", F.struct((F.col("start") - F.col("back")).alias("start"),
                                            (F.col("start") - F.col("back") + F.col("length")).alias("end")).alias("p")))
    merged = F.aggregate(
        F.array_sort(F.collect_set("p")), F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, p: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= p["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], p["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(p))))
    per_doc = hits.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"), merged.alias("passages"))
    covered = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return (found.select("doc_id", "row", "n_words").join(per_doc, "row", "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
                    F.coalesce("passages", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("passages")))
