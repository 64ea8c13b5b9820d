"""Language of texts by a linear-chain conditional random field over words.

Each word has affix, character n-gram and whole-word features; learned
transitions say how often neighbours change language.  Forward-backward gives
each word's probabilities, and a text gets the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.words import ALPHABETIC, LOWER, hash_spans, slices, text_bytes, word_spans

BUCKETS = 1 << 16
#: Most bytes of a word in a chain.  Longer runs of letters, such as sentences of scripts without blanks, are cut into several.
WORD_BYTES = 16
#: Words in a chain; a text is cut into chains of this length.
CHAIN = 64
UNKNOWN = "und"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins, ends and bounds between texts of all words; long ones are cut between characters into words that follow each other."""
    begins, ends, bounds = word_spans(data, offsets, ALPHABETIC)
    step = WORD_BYTES - 3  # a cut moves back by up to three bytes to the start of its character
    sizes = ends - begins
    pieces = np.where(sizes > WORD_BYTES, -(-sizes // step), 1)
    firsts = np.concatenate([[0], np.cumsum(pieces)])
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], pieces)
    cuts = np.repeat(begins, pieces) + place * step
    for _ in range(3):
        cuts -= (place > 0) & (data[cuts] & 0xC0 == 0x80)
    stops = np.append(cuts[1:], 0)
    stops[firsts[1:] - 1] = ends
    return cuts, stops, firsts[bounds]


def _features(data, begins, ends, hashes) -> np.ndarray:
    """Bucket numbers of each word's features, one row per word."""
    places = np.arange(-1, WORD_BYTES + 1)
    at = begins[:, None] + places
    inside = (places >= 0) & (at < ends[:, None])
    letters = np.where(inside, LOWER[data[np.where(inside, at, 0)]], 1).astype(np.uint64)
    tail = ends[:, None] - np.arange(3, 0, -1)
    tail = np.where(tail >= begins[:, None], LOWER[data[np.maximum(tail, 0)]], 1).astype(np.uint64)

    def bucket(kind: int, *parts: np.ndarray) -> np.ndarray:
        value = np.full(parts[0].shape, kind, np.uint64)
        for part in parts:
            value = (value * np.uint64(1_000_003)) ^ part
        return (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    grams = bucket(1, letters[:, :-2], letters[:, 1:-1], letters[:, 2:])
    grams[:, 1:][~inside[:, 2:-1]] = 0  # beyond the word's end
    affixes = [bucket(2, letters[:, 1], letters[:, 2]), bucket(3, letters[:, 1], letters[:, 2], letters[:, 3]),
               bucket(4, tail[:, 1], tail[:, 2]), bucket(5, tail[:, 0], tail[:, 1], tail[:, 2]), hashes >> np.uint64(48)]
    return np.concatenate([grams, np.stack(affixes, 1)], 1).astype(np.int64)


def _marginals(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: word probabilities, and expected transitions."""
    steps, chains, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    jump = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0]
    for t in range(1, steps):
        ahead[t] = np.where(valid[t, :, None], (ahead[t - 1] @ jump) * local[t], ahead[t - 1])
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        behind[t] = np.where(valid[t + 1, :, None], (local[t + 1] * behind[t + 1]) @ jump.T, behind[t + 1])
        behind[t] /= behind[t].sum(1, keepdims=True)
    words = ahead * behind
    words /= words.sum(2, keepdims=True)
    pairs = ahead[:-1, :, :, None] * jump * (local[1:] * behind[1:])[:, :, None, :] if chains <= 256 else None
    if pairs is not None:
        pairs = pairs / pairs.sum((2, 3), keepdims=True) * valid[1:, :, None, None]
    return words, pairs


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4_000, turns: int = 6, seed: int = 5):
    """``labels, weights, moves`` fitted on about ``sample`` texts, as many of each language.

    The sample is the only bound here: predictions read whole texts of all rows.
    Chains are spliced from texts of different languages, so that transitions are
    learned from text that switches.  Rows without text or language are left out, and
    copies of a text count once.  Without any labelled row there are no labels.
    """
    known = docs.where(F.col(lang).isNotNull() & F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    sizes = {r[0]: r[1] for r in known.select(lang, F.xxhash64(text, F.lit(seed))).distinct().groupBy(lang).count().collect()}
    labels = sorted(sizes)
    if not labels:
        return [], np.zeros((BUCKETS, 0)), np.zeros((0, 0))
    rate = F.create_map(*[F.lit(x) for k in labels for x in (k, sample / len(labels) / sizes[k])])
    draw = F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    words = F.slice(F.split(text, r"\s+"), 1 + F.pmod(F.xxhash64(text), F.size(F.split(text, r"\s+"))).cast("int"), CHAIN)
    rows = (known.where(draw < rate[F.col(lang)]).select(F.col(lang).alias("l"), F.substring(F.array_join(words, " "), 1, CHAIN * WORD_BYTES).alias("t"), draw.alias("d"),
                                                         F.xxhash64(text, F.lit(seed)).alias("h")).dropDuplicates(["l", "h"]).drop("h")
            .orderBy("d", "l", "t").limit(2 * sample).toPandas())
    data, offsets = text_bytes(pa.array(rows["t"].astype(str), pa.string()))
    begins, ends, bounds = _words(data, offsets)
    # of each text as many words as one chain has, also where blanks are rare
    text = np.repeat(np.arange(len(rows)), np.diff(bounds))
    first = np.arange(len(begins)) - bounds[text] < CHAIN
    begins, ends, bounds = begins[first], ends[first], np.concatenate([[0], np.cumsum(np.minimum(np.diff(bounds), CHAIN))])
    features = _features(data, begins, ends, hash_spans(data, begins, ends))
    truth = np.repeat([labels.index(x) for x in rows["l"]], np.diff(bounds))
    random = np.random.default_rng(seed)
    weights, moves = np.zeros((BUCKETS, len(labels))), np.zeros((len(labels), len(labels)))
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    piece = 16
    starts = np.concatenate([np.arange(a, b - piece + 1, piece) for a, b in zip(bounds, bounds[1:], strict=False)] or [np.empty(0, int)]).astype(int)
    if not len(starts):
        starts, piece = np.arange(len(begins)), 1
    for _ in range(turns):
        random.shuffle(starts)
        for at in range(0, len(starts), 128):
            # two pieces in a row make one chain
            chosen = starts[at:at + 128]
            chosen = chosen[:len(chosen) // 2 * 2].reshape(-1, 2) if len(chosen) > 1 else chosen.reshape(-1, 1)
            words = (chosen[:, :, None] + np.arange(piece)).reshape(len(chosen), -1).T
            f, y = features[words], truth[words]
            right = np.eye(len(labels))[y]
            p, pairs = _marginals(weights[f].sum(2), np.ones(y.shape, bool), moves)
            slope = np.zeros_like(weights)
            np.add.at(slope, f.reshape(-1, f.shape[-1]), (right - p).reshape(-1, 1, len(labels)))
            squares += slope ** 2
            weights += 0.1 * slope / np.sqrt(squares)
            slope = (right[:-1, :, :, None] * right[1:, :, None, :]).sum((0, 1)) - pairs.sum((0, 1))
            move_squares += slope ** 2
            moves += 0.1 * slope / np.sqrt(move_squares)
    return labels, weights.astype(np.float32), moves


def _text_shares(texts: pa.Array, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    data, offsets = text_bytes(texts)
    begins, ends, bounds = _words(data, offsets)
    out = np.zeros((len(texts), weights.shape[1]))
    if not len(begins):
        return out
    hashes = hash_spans(data, begins, ends)
    _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
    scores = np.concatenate([weights[_features(data, begins[i], ends[i], hashes[i])].sum(1)
                             for i in np.array_split(first, -(-len(first) // 20_000))])[word]
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(begins)) - bounds[text]
    chains_before = np.concatenate([[0], np.cumsum(-(-sizes // CHAIN))])
    chain, step = chains_before[text] + place // CHAIN, place % CHAIN
    grid = np.zeros((CHAIN, chains_before[-1], weights.shape[1]), np.float32)
    valid = np.zeros(grid.shape[:2], bool)
    grid[step, chain], valid[step, chain] = scores, True
    p = np.concatenate([_marginals(grid[:, i:i + 4096], valid[:, i:i + 4096], moves.astype(np.float32))[0]
                        for i in range(0, grid.shape[1], 4096)], 1)[step, chain]
    for label in range(weights.shape[1]):
        out[:, label] = np.bincount(text, p[:, label], len(texts))
    return out / np.maximum(sizes, 1)[:, None]


def language(text: Column, model, spark) -> Column:
    """``lang`` and ``score`` (share of the text's words, long ones counted by their pieces, 0 to 1).

    ``und`` and 0 for a text that is null or has no letter, and for all texts if the model learned no language.
    """
    if not model[0]:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels, weights, moves = shared.value
        for batch in batches:
            shares = np.concatenate([_text_shares(x, weights, moves) for x in slices(batch)] or [np.zeros((0, len(labels)))])
            best = shares.argmax(1)
            score = shares.max(1)
            names = np.array([*labels, UNKNOWN], object)[np.where(score > 0, best, len(labels))]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0).astype(float))], ["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    guess = F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return guess(F.when(lettered, text))
