"""Documents tokenised and packed into training sequences of a fixed length.

Packing follows the sum-of-squares rule (Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing", 2006). Open sequences are counted by the room they have left; a piece goes where
the sum of the squared counts becomes smallest. That keeps sequences with every size of room
at hand, so that later pieces find an exact fit.

Texts are tokenised where they are read. Only lengths are gathered for packing, in groups that
one task packs alone.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.staging import stage

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
VOCABULARY = "word_bpe_49k.json"

GROUP_PIECES = 50_000
"""Pieces packed by one task. A group leaves a few dozen sequences partly filled, whatever its
size, so large groups waste less."""

CACHED_WORDS = 1_000_000
"""Words whose ids a worker keeps, about 150 MB; beyond that it starts anew."""

_PLAIN = re.compile(r"[\t\n\r\x20-\x7E\u00C0-\u024F]*")
"""Texts of these characters are in normal form, so lower case is all that the vocabulary asks for."""

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_WORD_END = "</w>"
_END = b"\xff"
"""Stands for the end of a word; this byte is in no UTF-8 text."""


def _word_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a vocabulary file as bytes, with their ids, which tell which pair is joined first.
    The file writes bytes that are no visible Latin-1 character as those from number 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(map(byte.__getitem__, token.removesuffix(_WORD_END))) + _END * token.endswith(_WORD_END): number
            for token, number in vocabulary.items()}


class WordTokenizer:
    """Token ids of whole texts, for vocabularies whose tokens never span a space.

    The ids of a text are then those of its parts between spaces, one after the other. Each
    distinct part is tokenised once and its ids are kept.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # Joins the bytes of one word much faster; it knows neither normal forms nor where words end.
        self._joined = tiktoken.Encoding(os.path.basename(path), pat_str=".", mergeable_ranks=_word_ranks(path),
                                         special_tokens={})._core_bpe.encode_single_piece
        self._limit = cached_words
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        odd = []
        for word in words:
            if _PLAIN.fullmatch(word) and "<|" not in word:
                self._known[word] = array("I", [number for part in _PARTS.findall(word.lower())
                                                for number in self._joined(part.encode() + _END)]).tobytes()
            else:
                odd.append(word)
        for word, found in zip(odd, self._tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
            self._known[word] = array("I", found.ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = text.split(" ")
        new = set(words).difference(self._known)
        if new:
            if len(self._known) + len(new) > self._limit:
                self._known.clear()
                new = set(words)
            self._learn(list(new))
        return b"".join(map(self._known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def tokenize_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                       text_col: str = "text", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, closed by a separator and cut into pieces that fit.

    ``vocabulary`` is the path of a tokenizer file that every executor can open. Returns
    ``id_col, piece`` (from 0), ``start`` (ids before it), ``length`` and ``token_ids``, binary:
    little-endian unsigned 32-bit numbers. Only documents of more than ``tokens`` ids are cut.
    Null and empty texts consist of the separator alone.
    """
    end = np.array([SEPARATOR_ID], "<u4").tobytes()
    wide = 4 * tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(vocabulary).encode
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, pieces, data = [], [], []
                some = batch.slice(first, 256)
                for k, text in enumerate(some.column(1)):
                    ids = encode(text.as_py() or "") + end
                    cut = [ids[s:s + wide] for s in range(0, len(ids), wide)]
                    rows += [k] * len(cut)
                    pieces += range(len(cut))
                    data += cut
                number = np.array(pieces, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows, pa.int32())), pa.array(number),
                     pa.array(number.astype(np.int64) * tokens),
                     pa.array([len(x) // 4 for x in data], pa.int64()),
                     pa.array(data, pa.binary())],
                    [id_col, "piece", "start", "length", "token_ids"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, "
                                "token_ids binary")


def sum_of_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the order given: the sequence of each piece, from 0, and its offset.

    Putting a piece into a sequence with room ``g`` takes one from the count of ``g`` and adds one
    to the count of what is left, which changes the sum of squares by twice the difference of
    the counts, plus 2. Full sequences are not counted.
    """
    counts = np.zeros(room + 1, np.int64)
    open_: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, never = 0, np.iinfo(np.int64).max
    for k, length in enumerate(lengths.tolist()):
        had = counts[length:]
        change = np.where(had > 0, 2 * (counts[:room - length + 1] - had) + 2, never)
        if had[0]:
            change[0] = 1 - 2 * had[0]
        left = int(change.argmin())
        fresh = 2 * counts[room - length] + 1 if length < room else 0
        if change[left] <= fresh:
            gap = left + length
            at = open_[gap].pop()
            counts[gap] -= 1
        else:
            gap, left, at, made = room, room - length, made, made + 1
        sequence[k], offset[k] = at, room - gap
        if left:
            open_[left].append(at)
            counts[left] += 1
    return sequence, offset


def _order(lengths: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Long pieces first, from the longest; then the shorter half in random order, which keeps
    short ones for the last gaps."""
    short = lengths <= np.median(lengths)
    return np.lexsort((key, np.where(short, 0, -lengths), short))


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id", tokens: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece of ``tokenize_documents`` in a sequence of at most ``tokens`` tokens.

    Returns the rows of ``pieces``, all columns kept, with ``sequence_id`` and ``offset``, the
    piece's place in the sequence; the pieces of a sequence follow each other without gaps.
    Null and repeated ids do no harm. An empty table gives an empty table.
    """
    rows = stage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    groups = -(-rows.count() // group_pieces) or 1
    mixed = F.xxhash64(id_col, "piece")
    keys = rows.select("_row", F.col("length").cast("long").alias("length"), mixed.alias("mixed"),
                       F.pmod(mixed, F.lit(groups)).cast("long").alias("group"))

    def pack(some: pd.DataFrame) -> pd.DataFrame:
        some = some.iloc[_order(some["length"].to_numpy(), some["mixed"].to_numpy())]
        sequence, offset = sum_of_squares(some["length"].to_numpy(), tokens)
        return pd.DataFrame({"_row": some["_row"], "offset": offset,
                             "sequence_id": (some["group"].to_numpy() << 32) + sequence})

    placed = keys.groupBy("group").applyInPandas(
        pack, "_row long, sequence_id long, offset long")
    return rows.join(placed, "_row").drop("_row")


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all stored documents; each piece comes with a checksum in place of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = tokenize_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("token_ids").alias("ids_crc32")))
