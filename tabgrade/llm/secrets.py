"""Find secrets in texts by patterns and by the entropy of sliding windows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a known form: pattern, and the least length of the whole match (of its value for ``assign``).
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Strings that may hide a secret of no known form.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Harmless candidates: UUIDs, dates, and strings that lack digits or letters, such as words and rulers.
ALLOWED = (r"^(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\d{4}-\d\d-\d\d.*|[^0-9]*|[^A-Za-z]*)$"
           r"|EXAMPLE|example")
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Matches whose lengths are added up together.
PIECE = 256
#: Bits per character from which a window looks random, for hexadecimal strings and for others.
HEX_ENTROPY, ENTROPY = 3.0, 3.6
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Each match of ``pattern`` as ``start, kind, end, found``, from the lengths between and in matches.

    Lengths are added up within pieces of the list and over the pieces, so that
    many matches in one text take no more time for each.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.expr("cast(array() as array<struct<start:int,kind:string,end:int,found:string>>)")
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("found")))

    def add(done: Column, pair: Column, before: Column) -> Column:
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], before) + pair["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                                              (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))))

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / PIECE).cast("int")), lambda i: F.slice(whole, i * PIECE + 1, F.lit(PIECE)))

    def begins(pieces: Column) -> Column:
        return F.aggregate(pieces, F.array(F.lit(0)), lambda done, piece: F.concat(done, F.array(
            F.aggregate(piece, F.get(done, F.size(done) - 1), lambda n, pair: n + pair["gap"] + F.length(pair["found"])))))

    def place(pieces: Column) -> Column:
        return F.flatten(F.zip_with(pieces, F.slice(begins(pieces), F.lit(1), F.size(pieces)),
                                    lambda piece, before: F.aggregate(piece, empty, lambda done, pair: add(done, pair, before))))

    return F.when(text.rlike(pattern), _let(_let(pairs, cut), place)).otherwise(empty)


def _bits(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def highest_entropy(found: Column) -> Column:
    """The highest Shannon entropy of any ``WINDOW`` characters of ``found``.

    Counts per character move with the window: one goes in, one goes out, and only
    their two terms of the sum change.
    """
    places = F.transform(F.split(found, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    state = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(99.0).alias("least"), F.lit(1).alias("at"))

    def step(s: Column, move: Column) -> Column:
        into, out = move["into"], move["out"]
        old, new = (F.coalesce(F.get(s["counts"], x - 1), F.lit(0)) for x in (out, into))
        change = F.when(into == out, 0.0).otherwise(_bits(old - 1) - _bits(old) + _bits(new + 1) - _bits(new))
        counts = F.transform(s["counts"], lambda c, k: c + (k + 1 == into).cast("int") - (k + 1 == out).cast("int"))
        total = s["sum"] + change
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(s["at"] >= WINDOW, F.least(s["least"], total)).otherwise(s["least"]).alias("least"),
                        (s["at"] + 1).alias("at"))

    moves = _let(places, lambda p: F.zip_with(p, F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), p), F.lit(1), F.size(p)),
                                              lambda into, out: F.struct(into.alias("into"), out.alias("out"))))
    return F.aggregate(moves, state, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``start, kind, end``; code points, end exclusive) of each row's whole text.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``.  Spans are sorted by
    start, then in that order of kinds.  An allow-list suppresses harmless strings
    of the last kind, and so does lying inside another span.  Time grows with a text's
    length, however long its strings are.  A null text has no spans; repeated rows
    each get theirs.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(
        F.filter(matches(whole, ASSIGN, "assign"), lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 1)) >= 6),
        matches(whole, ACCESS, "access"), matches(whole, HEX, "hex"))

    def inside(x: Column) -> Column:
        # runs of capitals and digits, or of hexadecimal digits, are candidates as a whole or not at all
        return x["found"].rlike(f"^(?:{ACCESS}|{HEX})$") | F.exists("assigned", lambda k: (k["start"] <= x["start"]) & (k["end"] >= x["end"]))

    def random(x: Column) -> Column:
        least = F.when(x["found"].rlike("^[0-9a-fA-F]*$"), HEX_ENTROPY).otherwise(ENTROPY)
        return F.when(~x["found"].rlike(ALLOWED), highest_entropy(x["found"]) >= least).otherwise(False)

    return (docs.select(F.col(doc_id).alias("doc_id"), known.alias("known"), matches(whole, CANDIDATE, "entropy").alias("c"))
            .withColumn("assigned", F.filter("known", lambda k: k["kind"] == "assign"))
            .withColumn("c", F.filter("c", lambda x: ~inside(x)))
            .withColumn("c", F.filter("c", random))
            .select("doc_id", F.transform(F.array_sort(F.transform(F.concat("known", "c"), lambda x: F.struct(
                x["start"].alias("start"),
                F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).alias("order"), x["kind"].alias("kind"), x["end"].alias("end")))),
                lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))).alias("spans")))
