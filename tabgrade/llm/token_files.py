"""Store token ids of texts as compressed planes, and read them back.

Ids are cut into blocks of a fixed size.  A block is turned on its side: first
the lowest bit (or byte) of all its ids, then the next, and so on.  High planes
are almost constant, so each plane shrinks well under zstandard.  A row of the
stored table is one block; besides its planes it names its place and size, where
each plane lies, and the documents in it, so readers can find any document
without touching other blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgrade.llm.words import slices

BLOCK_IDS = 1 << 16
#: Token that is stored after each document.
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"

BLOCKS = ("shard int, block long, first long, n int, unit string, plane_bytes array<int>, "
          "documents array<struct<doc_id:{id},first:bigint,n:bigint>>, planes binary")

#: Kinds of bytes, by which texts are cut into pieces where a byte-level tokenizer always begins a new word.
_UNKNOWN, _BREAK, _BLANK, _SOLID, _LETTER, _DIGIT, _SIGN, _QUOTE = range(8)
_KINDS = np.full(256, _SOLID, np.uint8)
_KINDS[:128] = [_BREAK if c in "\t\n\r" else _BLANK if c == " " else _UNKNOWN if not c.isprintable() else _LETTER if c.isalpha()
                else _DIGIT if c.isdigit() else _QUOTE if c == "'" else _SIGN for c in map(chr, range(128))]
#: White space beyond ASCII, as the numbers that its two or three bytes make.
_WIDE_BLANKS = [int.from_bytes(c.encode(), "big") for c in map(chr, range(128, 1 << 16)) if c.isspace()]
#: Whether a piece always ends between bytes of two kinds: before white space, after a line break, and between letters, digits
#: and signs, except that an apostrophe may belong to the letters after it.
_ENDS = np.zeros((8, 8), bool)
_ENDS[_SOLID:, [_BREAK, _BLANK]] = True
_ENDS[_BREAK, _SOLID:] = True
_ENDS[_LETTER, [_DIGIT, _SIGN, _QUOTE]] = _ENDS[_DIGIT, [_LETTER, _SIGN, _QUOTE]] = _ENDS[_SIGN, [_LETTER, _DIGIT]] = _ENDS[_QUOTE, _DIGIT] = True
_ENDS = _ENDS.reshape(-1)
#: Pieces that are one word to the tokenizer, too.
_WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")
#: Pieces that a worker keeps with their ids, and their longest length.
_KNOWN_PIECES, _KNOWN_BYTES = 1_000_000, 40
#: Bytes of text that are encoded at a time; a longer text is taken alone.
_SLICE_BYTES = 1 << 22


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """The planes of a block of 32-bit ids, lowest first, each compressed; ``unit`` is ``bit`` or ``byte``."""
    table = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        table = np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1).T
    elif unit != "byte":
        raise ValueError(f"planes of unit {unit!r}; use 'bit' or 'byte'")
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in table.T]


def from_planes(planes: list[bytes], n: int, unit: str) -> np.ndarray:
    """The ``n`` ids of a block."""
    opener = zstandard.ZstdDecompressor()
    table = np.stack([np.frombuffer(opener.decompress(plane), np.uint8) for plane in planes])
    if unit == "bit":
        table = np.packbits(np.unpackbits(table, axis=1)[:, :n].T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


@lru_cache(maxsize=1)
def _encoder(definition: str):
    """A function from texts to their ids as little-endian 32-bit integers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)

    def ids(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    before = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(before, pre_tokenizers.ByteLevel) or not before.use_regex or before.add_prefix_space:
        return ids
    letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {c: letters.pre_tokenize_str(chr(c))[0][0] for c in range(256) if _WORD.fullmatch(chr(c)) or c == ord(" ")}
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return _PieceEncoder(ids, tokenizer.model, spelled, added)


def _piece_ends(data: np.ndarray) -> np.ndarray:
    """Whether a piece of UTF-8 text begins at each byte but the first."""
    kinds = _KINDS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # À to ÿ without the signs × and ÷
    kinds[lead] = kinds[lead + 1] = _LETTER
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(lead):
        wide = np.append(data, [0, 0]).astype(np.uint32)
        two = wide[lead] << 8 | wide[lead + 1]
        lead = lead[np.isin(np.where(data[lead] == 0xC2, two, two << 8 | wide[lead + 2]), _WIDE_BLANKS)]
        kinds[lead] = kinds[lead + 1] = kinds[lead[data[lead] != 0xC2] + 2] = _UNKNOWN
    ends = _ENDS[kinds[:-1] << 3 | kinds[1:]]
    white = (kinds == _BREAK) | (kinds == _BLANK)
    ends[:-1] |= white[1:-1] & (kinds[2:] >= _SOLID)  # the last of several blanks
    return ends


class _PieceEncoder:
    """Encodes by pieces, each of them once while it is known."""

    def __init__(self, ids, model, letters, added):
        self.ids, self.model, self.letters, self.known = ids, model, letters, {}
        self.added = [token for token in added if token]

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = [any(token in text for token in self.added) for text in texts]  # added tokens may lie in several pieces
        if not any(whole):
            return self._by_pieces(texts)
        plain = iter(self.ids([text for text, one in zip(texts, whole, strict=True) if one]))
        rest = iter(self._by_pieces([text for text, one in zip(texts, whole, strict=True) if not one]))
        return [next(plain if one else rest) for one in whole]

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        raw = [text.encode() for text in texts]
        data = b"\0".join([*raw, b""])
        stops = np.cumsum([len(text) + 1 for text in raw]) - 1
        begins = np.append(True, np.append(_piece_ends(np.frombuffer(data, np.uint8)), True))
        begins[stops] = begins[stops + 1] = True
        offsets = np.flatnonzero(begins)
        stops = np.searchsorted(offsets, stops)
        given = np.ones(len(offsets) - 1, bool)
        given[stops] = False  # what parts the texts is no piece
        buffers = [np.packbits(given, bitorder="little"), offsets, data]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(given), list(map(pa.py_buffer, buffers))).dictionary_encode()
        found = self._known(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([*map(len, found), 0]) // 4
        kind = pieces.indices.fill_null(len(found)).to_numpy()
        firsts, n = (np.cumsum(sizes) - sizes)[kind], sizes[kind]
        ends = np.cumsum(n)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(firsts - ends + n, n) + np.arange(ends[-1])].tobytes()
        ends = (ends[stops] * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _known(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of different pieces."""
        known = self.known
        if len(known) > _KNOWN_PIECES:
            known.clear()
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._new([pieces[i].decode() for i in new]), strict=True):
            found[i] = ids
            if len(pieces[i]) <= _KNOWN_BYTES:
                known[pieces[i]] = ids
        return found

    def _new(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that are not known yet; words go straight to the model."""
        straight = [_WORD.fullmatch(piece) is not None for piece in pieces]
        words = iter(self._words([piece for piece, one in zip(pieces, straight, strict=True) if one]))
        rest = [piece for piece, one in zip(pieces, straight, strict=True) if not one]
        rest = iter(self.ids(rest) if rest else [])
        return [next(words if one else rest) for one in straight]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of single words, which need not be looked for in a text again."""
        if not words:
            return []
        tokenize, ids, ends = self.model.tokenize, [], []
        for word in "\n".join(words).translate(self.letters).split("\n"):
            for token in tokenize(word):
                ids.append(token.id)
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _writer(definition, end: int, unit: str, block_ids: int, schema: pa.Schema):
    """Encode sorted documents and yield full blocks; one block of ids waits at a time."""
    def row(block: int, ids: np.ndarray, documents: list) -> pa.RecordBatch:
        planes = to_planes(ids, unit)
        return pa.RecordBatch.from_pylist([{
            "shard": TaskContext.get().partitionId(), "block": block, "first": block * block_ids, "n": len(ids), "unit": unit,
            "plane_bytes": [len(p) for p in planes], "documents": documents, "planes": b"".join(planes)}], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stop = _encoder(definition.value), np.array([end], "<u4").tobytes()
        waiting, held, block, documents, at = [], 0, 0, [], 0
        for batch in batches:
            encoded = (ids for part in slices(batch.column(1), _SLICE_BYTES) for ids in encode([text or "" for text in part.to_pylist()]))
            for name, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids = np.frombuffer(ids + stop, "<u4")
                document = {"doc_id": name, "first": at, "n": len(ids)}
                at += len(ids)
                documents.append(document)
                waiting.append(ids)
                held += len(ids)
                if held >= block_ids:
                    whole = np.concatenate(waiting)
                    for begin in range(0, held - block_ids + 1, block_ids):
                        yield row(block, whole[begin:begin + block_ids], documents)
                        block += 1
                        documents = [document] if at > block * block_ids else []
                    held %= block_ids
                    waiting = [whole[len(whole) - held:]]
        if held:
            yield row(block, np.concatenate(waiting), documents)

    return write


def write_token_ids(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END_ID, unit: str = "byte",
                    block_ids: int = BLOCK_IDS, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write their ids, each document followed by ``end``, to a new table at ``path``.

    Documents are stored in ascending order of their ids (null first, then by
    text where ids repeat), in shards that follow each other.  A null text is
    empty: one end.  ``tokenizer`` is a definition file of the tokenizers library, by
    default the byte-level one in the folder that ``TOKENIZER_DIR`` names; it is
    read here and sent to the tasks, which need no file.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    blocks = BLOCKS.format(id=docs.schema[doc_id].dataType.simpleString())
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("first", pa.int64()), ("n", pa.int32()), ("unit", pa.string()),
                        ("plane_bytes", pa.list_(pa.int32())),
                        ("documents", pa.list_(pa.struct([("doc_id", _arrow_type(docs, doc_id)), ("first", pa.int64()), ("n", pa.int64())]))),
                        ("planes", pa.binary())])
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(_writer(definition, end, unit, block_ids, schema), blocks).write.option("compression", "none").parquet(path)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def _reader(schema: pa.Schema):
    """The ids of each document as far as they lie in a block."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                cuts = np.cumsum([0, *block["plane_bytes"]])
                planes = [block["planes"][a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
                ids = from_planes(planes, block["n"], block["unit"])
                rows = []
                for document in block["documents"]:
                    begin = max(document["first"] - block["first"], 0)
                    stop = min(document["first"] + document["n"] - block["first"], len(ids))
                    rows.append({"shard": block["shard"], **document, "at": block["first"] + begin, "ids": ids[begin:stop].tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own as
    little-endian unsigned 32-bit integers, its end included.  Only documents
    that cross from one block into the next are shuffled.
    """
    blocks = spark.read.parquet(path)
    name = blocks.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + F.col("n")).alias("ids_in_shard"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = shards.select("shard", F.coalesce(F.sum("ids_in_shard").over(before), F.lit(0)).alias("before"))
    schema = pa.schema([("shard", pa.int32()), ("doc_id", _arrow_type(blocks.select(F.explode("documents").alias("d")).select("d.*"), "doc_id")),
                        ("first", pa.int64()), ("n", pa.int64()), ("at", pa.int64()), ("ids", pa.binary())])
    pieces = blocks.mapInArrow(_reader(schema), f"shard int, doc_id {name}, first long, n long, at long, ids binary")
    complete = F.octet_length("ids") == 4 * F.col("n")
    joined = (pieces.where(~complete).groupBy("shard", "first", "doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("at", "ids")))["ids"].alias("ids"))
              .select("shard", "doc_id", "first", "n", F.aggregate("ids", F.lit(b""), lambda done, part: F.concat(done, part)).alias("ids")))
    whole = pieces.where(complete).select("shard", "doc_id", "first", "n", "ids").unionByName(joined)
    return whole.join(starts, "shard").select("doc_id", (F.col("before") + F.col("first")).alias("start"), F.col("n").alias("n_tokens"), "ids")
