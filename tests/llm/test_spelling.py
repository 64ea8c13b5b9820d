"""Spelling groups against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tabgrade.llm.spelling import spelling_groups, word_runs


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters", ["ab", "aàb𝔸"])
def test_groups_match_all_pairs(spark, letters):
    random.seed(3)
    words = ["".join(random.choices(letters, k=random.choice([4, 5, 5, 6, 7]))) for _ in range(60)]
    words = [w for w in words for _ in range(random.choice([1, 3, 3, 4, 6, 8, 13, 40]))]
    rows = [(w, 1) for w in words] + [(None, 1)]
    got = {r.word: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(rows, "word string, id int")).collect()}
    assert got == _expected(words)


def test_repeated_letters_count_once_and_ties_go_to_the_first(spark):
    words = ["aaaaa"] * 3 + ["aaaaaa"] * 6 + ["aaaab"] * 6
    got = {r.word: r for r in spelling_groups(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert (got["aaaaa"].n_near, got["aaaaa"].form) == (2, "aaaaaa")


def test_long_words_and_no_words(spark):
    long = "xyzzy" * 20_000
    words = [long] * 4 + [long[:500] + long[501:]] * 8 + ["short"] * 2
    got = {len(r.word): r for r in spelling_groups(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert set(got) == {100_000, 99_999} and len(got[100_000].form) == 99_999
    assert spelling_groups(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters_keep_the_case_of_accents(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ x-Ray 3rd"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in word_runs(docs).collect()] == [(1, w) for w in ("Été", "ÉtÉ", "x", "ray", "rd")]
