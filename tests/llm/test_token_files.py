"""Stored token ids against the tokenizer itself."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabgrade.llm.token_files import TOKENIZER, _encoder, from_planes, read_token_ids, to_planes, write_token_ids

#: Blanks of all kinds, since texts are cut at some of them before they are encoded.
TEXTS = ["It's  a\ttest \n of   blanks ,  isn't it ?", " leading", "trailing ", " ", "", None, "a b  c", "x\x1c y \x1c z", "日本語 の 文",
         "word " * 3_000, "z" * 50_000, "<|endoftext|> a", "it' s", "it 's 12 ab34"]


@pytest.mark.parametrize("unit", ["bit", "byte"])
def test_planes_round_trip(unit):
    for n in (1, 7, 8, 1000):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
        assert (from_planes(to_planes(ids, unit), n, unit) == ids).all()


@pytest.mark.parametrize("unit, block_ids", [("byte", 1 << 16), ("bit", 100)])
def test_ids_survive_the_file(spark, tmp_path, unit, block_ids):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rows = [(i * 5 % 14, text, i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    write_token_ids(docs, str(tmp_path / "ids"), unit=unit, block_ids=block_ids)
    found = {r.doc_id: r for r in read_token_ids(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for name, text, _ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(found[name].ids, "<u4").tolist() == ids, text and text[:30]
        assert (found[name].start, found[name].n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(found) == len(rows)


def test_repeated_and_missing_ids_and_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c"), (None, None)], "doc_id long, text string")
    write_token_ids(docs, str(tmp_path / "some"))
    got = sorted((r.start, r.n_tokens, r.doc_id) for r in read_token_ids(spark, str(tmp_path / "some")).collect())
    assert got == [(0, 1, None), (1, 2, None), (3, 3, 1), (6, 3, 1)]
    write_token_ids(docs.where("doc_id = 5"), str(tmp_path / "none"))
    assert read_token_ids(spark, str(tmp_path / "none")).count() == 0


def test_new_words_go_straight_to_the_model(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    text = "Zuversicht überwiegt meistens quxly"
    encode = _encoder(definition)
    monkeypatch.setattr(encode, "known", {})
    monkeypatch.setattr(encode, "ids", lambda texts: [pytest.fail(f"encoded as a text: {x!r}") for x in texts])
    assert np.frombuffer(encode([text])[0], "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_signs_and_breaks_surround_it(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    encode, seen = _encoder(definition), []
    monkeypatch.setattr(encode, "known", {})
    monkeypatch.setattr(encode, "_new", lambda pieces, new=encode._new: seen.extend(pieces) or new(pieces))
    text = "quxly\nquxly,quxly(quxly)7quxly-quxly"
    assert np.frombuffer(encode([text])[0], "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert sorted(seen) == ["\n", "(", ")", ",", "-", "7", "quxly"]


def test_random_texts_match_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    parts = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0\u200b'._-–“×÷éßñªabst12½日の\u0301😀", "  ", "\n\n", "'s", "'ll", "re", "<|endoftext|>"]
    random = np.random.default_rng(5)
    texts = ["".join(random.choice(parts, n)) for n in random.integers(0, 14, 20_000)]
    plain = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, _encoder(definition)(texts), plain, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text


def test_added_tokens_of_several_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.add_tokens(["new york"])
    tokenizer.save(str(tmp_path / "added.json"))
    text = "in new york, new yorkers"
    write_token_ids(spark.createDataFrame([(1, text)], "doc_id long, text string"), str(tmp_path / "ids"), str(tmp_path / "added.json"))
    ids = np.frombuffer(read_token_ids(spark, str(tmp_path / "ids")).first().ids, "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
