"""Documents packed as they are read, into a fixed number of open sequences.

Each task keeps a bounded number of sequences open. What a document has beyond whole sequences
goes where it fits best. When it fits nowhere, the fullest sequence is closed: the beginning of
the document fills it up, and the rest is placed like a document of its own. So closed sequences
hold no padding, memory does not grow with the input, and no document is shuffled. Sequences
still open when a task ends are merged afterwards, those of many tasks at once.
"""

from __future__ import annotations

import base64
import functools
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.staging import stage

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where the vocabulary cuts a text before it joins bytes to tokens."""

OPEN_SEQUENCES = 64
"""Sequences that a task keeps open. More of them mean fewer cut documents, but more to merge."""

MERGED_PIECES = 100_000
"""About how many left-over pieces one task merges; each such group leaves one sequence unfilled."""

_COLUMNS = ["start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "open"]


@functools.lru_cache(maxsize=1)
def _encoding(path: str):
    """One tokenizer for all tasks that a worker process runs."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text under the rank file at ``path``."""
    return _encoding(path).encode_to_numpy(text, allowed_special="all")


class OpenSequences:
    """A fixed number of sequences that are being filled. A piece is held until its sequence is full."""

    def __init__(self, tokens: int, most: int):
        self._tokens, self._most = tokens, most
        self._made = 0
        self._gaps: list[tuple[int, int]] = []
        self._held: dict[int, list[tuple]] = {}

    def place(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces ``start, length, sequence, offset`` of a document with so many tokens."""
        start = 0
        while start < length:
            left = length - start
            at = bisect_left(self._gaps, (left, 0))
            if left < self._tokens and at < len(self._gaps):
                gap, sequence = self._gaps.pop(at)
            elif left >= self._tokens or len(self._gaps) < self._most:
                gap, sequence = self._tokens, self._made
                self._made += 1
            else:
                gap, sequence = self._gaps.pop(0)
            size = min(gap, left)
            yield start, size, sequence, self._tokens - gap
            if size < gap:
                insort(self._gaps, (gap - size, sequence))
            start += size

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; gives the rows of the sequences that it fills."""
        for start, size, sequence, offset in self.place(len(ids)):
            held = self._held.setdefault(sequence, [])
            held.append((key, start, size, ids[start:start + size].tobytes(), len(ids), sequence, offset))
            if offset + size == self._tokens:
                yield from self._held.pop(sequence)

    def rest(self) -> Iterator[tuple]:
        """Rows of the sequences that are not full."""
        for rows in self._held.values():
            yield from rows


def fill_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenise documents and pack them where they are read, see ``merge_open``.

    ``vocabulary`` is the path of a rank file that every executor can open. A document is its ids and
    a separator; null and empty texts are the separator alone. Returns a row per piece: ``id_col``,
    ``start`` (ids of the document before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` and ``open``, true if
    its sequence has room left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, task, kind, rows = OpenSequences(tokens, most_open), 0, None, []

        def written(some: list[tuple], still_open: bool) -> pa.RecordBatch:
            key, start, length, data, total, sequence, offset = zip(*some)
            numbers = [pa.array(x, pa.int64()) for x in (start, length, total, offset)]
            ids = pa.array(np.array(sequence, np.int64) + (task << 32))
            return pa.RecordBatch.from_arrays(
                [pa.array(key, kind), *numbers[:2], pa.array(data, pa.binary()), numbers[2], ids, numbers[3],
                 pa.array([still_open] * len(some))], [id_col, *_COLUMNS])

        for batch in batches:
            if batch.num_rows:
                task, kind = batch.column(2)[0].as_py(), batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(vocabulary, text.as_py() or ""), SEPARATOR_ID).astype("<u4")
                for row in sequences.add(key.as_py(), ids):
                    rows.append(row)
                    if len(rows) == 4096:
                        yield written(rows, False)
                        rows = []
        if rows:
            yield written(rows, False)
        if rest := list(sequences.rest()):
            yield written(rest, True)

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.spark_partition_id().alias("_task"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, start long, length long, token_ids binary, "
                                "doc_tokens long, sequence_id long, offset long, open boolean")


def merge_open(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS,
               group_pieces: int = MERGED_PIECES) -> DataFrame:
    """Merge the sequences of ``fill_sequences`` that have room left.

    Their pieces are laid end to end, the fullest sequences first, and cut where a sequence is full.
    Returns the rows of ``pieces`` without ``open``; full sequences stay as they are, and their
    ``token_ids`` may be null. Further columns are kept, also by both parts of a piece that is cut. An
    empty table gives an empty table.
    """
    pieces = stage(pieces)
    rest = pieces.filter("open")
    groups = -(-rest.count() // group_pieces) or 1
    sizes = rest.groupBy("sequence_id").agg(F.sum("length").alias("_filled"))
    group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
    line = Window.partitionBy("_group").orderBy(F.desc("_filled"), "sequence_id", "offset")
    laid = rest.join(sizes, "sequence_id").withColumn("_group", group).withColumn(
        "_end", F.sum("length").over(line)).withColumn("_begin", F.col("_end") - F.col("length"))
    first, last = (F.expr(f"{at} div {tokens}") for at in ("_begin", "(_end - 1)"))
    cut = laid.withColumn("_at", F.explode(F.sequence(first, last)))
    begin, end = F.greatest("_begin", F.col("_at") * tokens), F.least("_end", (F.col("_at") + 1) * tokens)
    skipped = begin - F.col("_begin")
    # Numbers below zero are free, as tasks count from zero.
    merged = cut.withColumns({
        "start": F.col("start") + skipped, "length": end - begin, "offset": begin - F.col("_at") * tokens,
        "token_ids": F.substring("token_ids", (4 * skipped + 1).cast("int"), (4 * (end - begin)).cast("int")),
        "sequence_id": -1 - (F.col("_at") * groups + F.col("_group"))})
    columns = [c for c in pieces.columns if c != "open"]
    return pieces.filter("not open").select(columns).union(merged.select(columns))


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   tokens: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack documents into sequences of ``tokens`` ids with hardly any padding.

    Returns the columns of ``fill_sequences`` but ``open``. The pieces of a sequence follow each other
    without gaps, and every id of a document lies in one piece. Null and repeated ids do no harm. An
    empty table gives an empty table, and further columns of ``docs`` are ignored.
    """
    return merge_open(fill_sequences(docs, vocabulary, id_col, text_col, tokens, most_open), tokens)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all stored documents; each piece comes with a checksum in place of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = fill_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    # Only sequences that are merged later need their ids again.
    slim = pieces.withColumns({"_crc32": F.crc32("token_ids"), "token_ids": F.when(F.col("open"), F.col("token_ids"))})
    return merge_open(slim).select(
        "doc_id", "start", "length", F.coalesce(F.crc32("token_ids"), "_crc32").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
