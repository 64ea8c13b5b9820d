"""Find license texts by diagonal voting.

Each pair of neighbouring words of a document is joined with the places of that
pair in the license templates.  A document that quotes a template meets it again
and again at one offset, its diagonal.  Votes are counted per diagonal,
neighbouring diagonals (a word added or left out) are merged, and a span counts
as verified when enough of the template's pairs were met.  Full license texts
vote by runs of four words, as their pairs occur in any prose, and a passage from
any part of them is enough.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What lies between words of lower-cased text: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand together, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Openings of common license notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
} | {f"licensed under a creative commons attribution {terms}4 0 international license": f"cc-by-{kind}4.0"
     for terms, kind in (("", ""), ("sharealike ", "sa-"), ("noncommercial ", "nc-"), ("noderivatives ", "nd-"),
                         ("noncommercial sharealike ", "nc-sa-"), ("noncommercial noderivatives ", "nc-nd-"))}
#: Runs of four words that a passage of a full text has at least, before ``coverage``.
PASSAGE = 16


def full_texts() -> dict[str, str]:
    """The full texts of common licenses with the notices they recommend, and their labels."""
    return {path.read_text("utf-8"): path.stem for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def _words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]


def license_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  shift: int = 2, coverage: float = 0.75,
                  notices: Mapping[str, str] = NOTICES, texts: Mapping[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` with the license phrases and notices in its whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (their least and greatest start), ``base_labels``, ``labels``
    (phrases' and notices') and ``score`` (the best share of a template that was met).
    ``shift`` is how far merged diagonals may lie apart, ``coverage`` the share of a
    notice's word pairs that verifies it.  ``notices`` and ``texts`` (by default
    :func:`full_texts`) map templates to labels; of those that share a passage,
    the ones that agree with most of it count.  A null or empty text has no words; a
    repeated row gets its own result.
    """
    spark = docs.sparkSession
    known = [(words, label, kind) for kind, source in (("phrase", PHRASES), ("notice", notices), ("text", full_texts() if texts is None else texts))
             for words, label in ((_words(k), v) for k, v in source.items())]
    rows = []
    for n, (words, label, kind) in enumerate(known):
        length = 4 if kind == "text" else 2
        runs = [words[i:i + length] for i in range(len(words) - length + 1)]
        rows += [(n, label, kind, i, *run, *[None] * (4 - length), min(len(runs), PASSAGE) if kind == "text" else len(runs)) for i, run in enumerate(runs)]
    # the pair after a text's last word is empty; its place is the number of words
    rows.append((-1, None, "end", 0, None, None, None, None, 1))
    templates = spark.createDataFrame(
        rows, "template int, label string, kind string, place int, first string, second string, third string, fourth string, pairs int"
    ).withColumn("hash", F.when(F.col("kind") == "text", F.xxhash64("first", "second", "third", "fourth")).otherwise(F.xxhash64("first", "second")))

    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, BETWEEN_WORDS), "")
    worded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words.alias("w"))
    pairs = F.arrays_zip(F.concat("w", F.array(F.lit(None).cast("string"))).alias("a"), *[F.expr(f"slice(w, {i}, size(w))").alias(x) for i, x in ((2, "b"), (3, "c"), (4, "d"))])
    same = F.col("pair.a").eqNullSafe(F.col("first")) & F.col("pair.b").eqNullSafe(F.col("second"))
    same &= F.when(F.col("kind") == "text", (F.col("pair.c") == F.col("third")) & (F.col("pair.d") == F.col("fourth"))).otherwise(F.col("length") == 2)
    hashes = F.array(F.struct(F.lit(2).alias("length"), F.xxhash64("pair.a", "pair.b").alias("hash")),
                     F.struct(F.lit(4).alias("length"), F.xxhash64("pair.a", "pair.b", "pair.c", "pair.d").alias("hash")))
    # the templates are license texts, so they are small whatever the documents are
    votes = (worded.select("row", "doc_id", F.posexplode(pairs).alias("at", "pair"))
             .select("*", F.inline(hashes)).join(F.broadcast(templates), "hash").where(same)
             .groupBy("row", "doc_id", "template", "label", "kind", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("begin"), F.max("at").alias("end")))
    of_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of_template) > F.when(F.col("kind") == "phrase", 0).otherwise(shift)
    spans = (votes.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(of_template))
             .groupBy("row", "doc_id", "template", "label", "kind", "pairs", "span")
             .agg(F.min("diagonal").cast("long").alias("start"), F.min("begin").alias("begin"), F.max("end").alias("end"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("met"))
             .withColumn("share", F.least(F.col("met") / F.col("pairs"), F.lit(1.0)))
             .where(F.col("share") >= F.when(F.col("kind") == "phrase", 1.0).otherwise(coverage)))
    # templates of a kind that meet in the same part of a document compete for it
    rival = F.col("kind").isin("notice", "text")
    in_order = Window.partitionBy("row", "kind").orderBy("begin", "end", "template")
    behind = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (spans.withColumn("new", F.coalesce(F.col("begin") > behind, F.lit(True)).cast("int"))
             .withColumn("part", F.sum("new").over(in_order))
             .withColumn("most", F.max("met").over(Window.partitionBy("row", "kind", "part")))
             .where(~rival | (F.col("met") == F.col("most"))))
    base = F.col("kind") == "phrase"
    return spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template") < 0, F.col("start"))).alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
