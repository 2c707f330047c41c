"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut in three at token boundaries and written with the middle last, behind marks. The
boundaries of a text are kept in a compressed set of positions, made like a roaring bitmap: one
container for every 65,536 characters, which holds its positions as a list, as bits or as runs,
whichever is smallest. Running totals tell which container holds the k-th boundary, and a search
within that container tells where. So a drawn token number turns into a text offset without a
list of all tokens, however long the text is.
"""

from __future__ import annotations

import hashlib
import struct
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")

REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
"""How many of 100 documents are rearranged, and how many of 100 of those begin with the suffix."""

CONTAINER = 1 << 16
_BITMAP_BYTES = CONTAINER // 8


class Positions:
    """Ascending positions, appended a container at a time and selected by their rank."""

    def __init__(self):
        self._containers: list[tuple] = []
        self._totals = [0]

    def __len__(self) -> int:
        return self._totals[-1]

    def append(self, marked: np.ndarray) -> None:
        """Add the next container: whether each of its positions is in the set. All containers but
        the last have ``CONTAINER`` positions."""
        count = int(np.count_nonzero(marked))
        first = np.flatnonzero(marked & ~np.concatenate([[False], marked[:-1]]))
        if 4 * len(first) < min(2 * count, _BITMAP_BYTES):
            last = np.flatnonzero(marked & ~np.concatenate([marked[1:], [False]]))
            ranks = np.cumsum(last - first + 1) - (last - first + 1)
            held = ("runs", first.astype(np.uint16), ranks.astype(np.uint16))
        elif 2 * count < _BITMAP_BYTES:
            held = ("array", np.flatnonzero(marked).astype(np.uint16))
        else:
            held = ("bitmap", np.packbits(marked, bitorder="little"))
        self._containers.append(held)
        self._totals.append(self._totals[-1] + count)

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones in the set."""
        at = bisect_right(self._totals, rank) - 1
        rank -= self._totals[at]
        kind, data, *ranks = self._containers[at]
        if kind == "array":
            place = int(data[rank])
        elif kind == "runs":
            run = int(np.searchsorted(ranks[0], rank, "right")) - 1
            place = int(data[run]) + rank - int(ranks[0][run])
        else:
            upto = np.cumsum(np.bitwise_count(data), dtype=np.int64)
            byte = int(np.searchsorted(upto, rank, "right"))
            rank -= int(upto[byte - 1]) if byte else 0
            place = 8 * byte + int(np.flatnonzero(
                np.unpackbits(data[byte:byte + 1], bitorder="little"))[rank])
        return at * CONTAINER + place


def token_ends(text: str) -> Positions:
    """Positions of the last character of every token. A token is a word of letters A-Z in either
    case, or any other single character."""
    ends = Positions()
    for start in range(0, len(text), CONTAINER):
        codes = np.frombuffer(text[start:start + CONTAINER + 1].encode("utf-32-le", "surrogatepass"), "<u4")
        letter = ((codes | 32) - np.uint32(97)) < 26
        joined = letter[:-1] & letter[1:]
        if len(codes) <= CONTAINER:  # the text ends here, and so does its last token
            joined = np.append(joined, False)
        ends.append(~joined)
    return ends


def draws(seed: int, key) -> tuple[int, int, int, int]:
    """Four numbers of 32 bits that depend on nothing but the seed and a document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return struct.unpack(">4I", digest[:16])


def rearrange(text: str, drawn: tuple[int, int, int, int]) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text, see ``fill_in_middle``."""
    ends = token_ends(text)
    n = len(ends)
    if not text or any(mark in text for mark in MARKS) or drawn[2] % 100 >= REARRANGED_PERCENT:
        return n, "plain", None, None, text
    first, second = (ends.select(k - 1) + 1 if k else 0
                     for k in sorted((drawn[0] % (n + 1), drawn[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if drawn[3] % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", first, second - first, "".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return n, "psm", first, second - first, "".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 1) -> DataFrame:
    """Rearrange documents for training on missing middles.

    Returns ``id_col, n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the text to
    train on. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``
    (the text as it is, lengths null). Texts that hold one of the marks stay plain, so the others can
    be restored exactly. The cuts depend on the seed and the id alone; rows without an id are all
    cut at the same draws. Null texts count as empty and give an empty output. Further columns are
    ignored, and an empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                found = [rearrange(text.as_py() or "", draws(seed, key.as_py()))
                         for key, text in zip(some.column(0), some.column(1))]
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *map(pa.array, zip(*found), kinds)],
                    [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n long, form string, prefix_chars long, "
                                "middle_chars long, output string")


def restored(form, output):
    """Column with the text that ``fill_in_middle`` was given, from its form and output."""
    parts = F.split(output, "|".join(MARKS))
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all stored documents; checksums stand for the output and the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
