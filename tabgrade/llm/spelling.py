"""Group spelling variants: words that differ by one letter, led by the most frequent one.

Every word walks down two tries, one over its letters and one over its letters
reversed.  A place in a word is then a pair of integers: the node of what stands
before it and the node of what stands after it.  Two words that share a pair once
a letter of each is skipped differ by that letter; if one skips and the other
does not, the first has one letter more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged
from tabgrade.llm.words import mixed

#: Runs of letters in texts of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of letters in whole texts, with only A-Z lower-cased; a null text has none."""
    runs = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return runs.select("doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)).alias("word"))


def _walk(letters: np.ndarray, begins: np.ndarray, sizes: np.ndarray, root: int) -> np.ndarray:
    """Numbers of the nodes that each word passes, root first: ``sizes + 1`` of them per word, one word after another."""
    nodes = np.full(len(letters) + len(sizes), root, np.uint64)
    first = begins + np.arange(len(sizes))
    longest = np.argsort(-sizes, kind="stable")
    reach = np.searchsorted(-sizes[longest], -np.arange(sizes.max(initial=0)), side="left")
    for depth, active in enumerate(reach):
        words = longest[:active]
        at = first[words] + depth
        nodes[at + 1] = mixed(nodes[at] * _STEP + letters[begins[words] + depth])
    return nodes


def _both_walks(batch: pa.RecordBatch, seed: int):
    """Letters, their words, and the nodes before and after each gap between letters."""
    words = batch.column("word").to_pylist()
    sizes = np.array([len(w) for w in words], np.int64)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    begins = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(letters)) - begins[word]
    ahead = _walk(letters, begins, sizes, 2 * seed)
    mirrored = begins[word] + sizes[word] - 1 - place
    back = _walk(letters[mirrored], begins, sizes, 2 * seed + 1)
    gap_word = np.repeat(np.arange(len(words)), sizes + 1)
    gap = np.arange(len(gap_word)) - (begins + np.arange(len(words)))[gap_word]
    behind = back[(begins + np.arange(len(words)) + sizes)[gap_word] - gap]
    return letters, word, place, ahead, behind, gap_word


def _nodes(seed: int):
    """Every node met, with its parent and the letter between them."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, word, place, ahead, behind, _ = _both_walks(batch, seed)
            gap = np.arange(len(letters)) + word  # the gap before each letter
            number = np.concatenate([ahead[gap + 1], behind[gap]])
            _, once = np.unique(number, return_index=True)
            parent, letter = np.concatenate([ahead[gap], behind[gap + 1]])[once], np.tile(letters, 2)[once]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (number[once], parent, letter)], ["node", "parent", "letter"])
    return emit


def _places(seed: int):
    """``before, after`` of each place in each word: letters skipped (``new`` unless the letter before is the same), and gaps."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, word, place, ahead, behind, gap_word = _both_walks(batch, seed)
            gap = np.arange(len(letters)) + word
            new = (place == 0) | (letters != np.roll(letters, 1))
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            columns = [np.concatenate([ahead[gap], ahead]).view(np.int64), np.concatenate([behind[gap + 1], behind]).view(np.int64),
                       ids[np.concatenate([word, gap_word])], np.repeat([True, False], [len(gap), len(gap_word)]),
                       np.concatenate([new, np.zeros(len(gap_word), bool)])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["before", "after", "id", "skips", "new"])
    return emit


def _node_seed(words: DataFrame) -> int:
    """A seed under which no two trie nodes share a number.

    Each number must have one parent and one letter; then, from the root down, it has one path.
    """
    for seed in count(1):
        links = words.mapInArrow(_nodes(seed), "node long, parent long, letter long").groupBy("node")
        parents = links.agg(*[f(x).alias(f"{f.__name__}_{x}") for x in ("parent", "letter") for f in (F.min, F.max)])
        if parents.where("min_parent != max_parent or min_letter != max_letter").isEmpty():
            return seed
    raise AssertionError("unreachable")


def _neighbours(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` of words with near words: how many, and the smallest id among them and the word itself.

    A place is shared by at most one word for each letter of the alphabet, so
    windows stay small, and no pairs of words are made.
    """
    places = words.mapInArrow(_places(_node_seed(words)), "before long, after long, id long, skips boolean, new boolean")
    shared = Window.partitionBy("before", "after")

    def of(rows: Column, value: Column) -> Column:
        return F.when(rows, value)

    skips, new, one = F.col("skips"), F.col("new"), F.lit(1)
    found = places.select(
        "id", "skips", "new", F.count(of(skips, one)).over(shared).alias("replaced"), F.count(of(new, one)).over(shared).alias("longer"),
        F.min(of(skips, F.col("id"))).over(shared).alias("best_replaced"), F.min(of(new, F.col("id"))).over(shared).alias("best_longer"),
        F.min(of(~skips, F.col("id"))).over(shared).alias("shorter"))
    near = (F.when(skips, F.col("replaced") - 1 + F.when(new & F.col("shorter").isNotNull(), 1).otherwise(0)).otherwise(F.col("longer")))
    best = F.when(skips, F.least("best_replaced", F.when(new, F.col("shorter")))).otherwise(F.col("best_longer"))
    return (found.select("id", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root`` at the end of each chain of ``id, form``; known stretches double each turn."""
    roots = staged(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        after = staged(roots.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"),
                                                                 F.col("onward").isNotNull().alias("moved")), "spelling-roots")
        roots = after.select("id", "root")
        if after.where("moved").isEmpty():
            return roots


def spelling_groups(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: float = 2.0) -> DataFrame:
    """Every distinct ``word`` of at least ``least_letters`` code points and ``least_count`` rows, with the form it is a variant of.

    Near words differ by exactly one inserted, deleted or replaced code point.  A
    word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that is at least ``times`` (above 1) as frequent.  ``root`` is the end of the
    chain of forms, or the word itself.  Returns ``word, form, root, n, n_near,
    form_n``.  Null words are left out; other columns are ignored.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counted = staged(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= least_count), "words")
    # smaller ids for more frequent words, then in code-point order
    ranked = staged(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()), "ranked-words")
    near = staged(_neighbours(ranked.select("id", "word")), "near-words")
    counts = ranked.select("id", "n")
    forms = staged(near.where("best < id").join(counts, "id").join(counts.select(F.col("id").alias("best"), F.col("n").alias("form_n")), "best")
                   .where(F.col("form_n") >= times * F.col("n")).select("id", F.col("best").alias("form"), "form_n"), "forms")
    names = ranked.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    led = (forms.join(_roots(forms), "id").join(names, "form")
           .join(names.select(F.col("form").alias("root"), F.col("form_word").alias("root_word")), "root").select("id", "form_word", "root_word", "form_n"))
    return (ranked.join(near.select("id", "n_near"), "id", "left").join(led, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
