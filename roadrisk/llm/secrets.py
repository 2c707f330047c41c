"""Credentials and random strings in texts.

Fixed forms are found by pattern. Random strings have no form, but a tokenizer gives them
away: its vocabulary holds the pieces that texts are made of, so ordinary words need few tokens
and random characters need many.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"

# The pattern by which the vocabulary's tokenizer cuts texts.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

KINDS = ("assign", "access", "hex", "random")

MAX_CHARS_PER_TOKEN = 2.2
"""Words and identifiers have three characters a token or more, random strings fewer than two."""
MIN_RANDOM_CHARS = 20
MAX_LETTERS_PER_TOKEN = 2.05
"""For letters of one case, which long words of languages rare in the vocabulary come close to."""

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_CHARS)

_PIECE = re.compile(r"[/=_-]+|[^/=_-]+")

# Digests (MD5, SHA-1 and SHA-2 in hex), UUIDs and plain numbers are random but no secrets.
_HARMLESS = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")


@functools.lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _random(value: str, encoding, max_ratio: float) -> bool:
    """Whether a string of letters, digits and ``+/_=-`` looks drawn at random."""
    if _HARMLESS.fullmatch(value):
        return False
    kinds = (any(c.islower() for c in value) + any(c.isupper() for c in value)
             + any(c.isdigit() for c in value))
    if kinds > 1:
        return len(value) / len(encoding.encode_ordinary(value)) < max_ratio
    # The vocabulary knows words by their lower-case spelling, and separators are tokens of their own.
    letters = max(_PIECE.findall(value), key=len).lower()
    return (letters.isalpha() and len(letters) >= MIN_RANDOM_CHARS
            and len(letters) / len(encoding.encode_ordinary(letters)) < min(MAX_LETTERS_PER_TOKEN, max_ratio))


def _random_parts(value: str, encoding, max_ratio: float) -> list[tuple[int, int]]:
    """Places of random strings in a run of letters, digits and ``+/_=-``.

    Words joined to a random string hide it, so runs of neighbouring parts between ``/``, ``=``, ``_``
    and ``-`` count on their own. Each part weighs as many characters as its tokens would allow, less
    those it has: the heaviest run of enough characters is taken, then those on either side of it.
    Numbers and separators are in all kinds of paths and dates and weigh nothing.
    """
    if _HARMLESS.fullmatch(value):
        return []
    starts, total, sums = [], 0.0, [0.0]
    for m in _PIECE.finditer(value):
        starts.append(m.start())
        if not m[0].isdigit() and m[0][0] not in "/=_-":
            total += max_ratio * len(encoding.encode_ordinary(m[0])) - len(m[0])
        sums.append(total)
    starts.append(len(value))
    found, todo = [], [(0, len(starts) - 1)]
    while todo:
        first, last = todo.pop()
        best, low, behind = (0.0, 0, 0), first, first
        for end in range(first + 1, last + 1):
            while behind < end and starts[end] - starts[behind] >= MIN_RANDOM_CHARS:
                # Of equal sums the later start is taken, which leaves separators out.
                low, behind = (behind if sums[behind] <= sums[low] else low), behind + 1
            if behind > first and sums[end] - sums[low] > best[0]:
                best = sums[end] - sums[low], low, end
        if best[0]:
            _, low, end = best
            if _random(value[starts[low]:starts[end]], encoding, max_ratio):
                found.append((starts[low], starts[end]))
            todo += [(first, low), (end, last)]
    if not found and _random(value, encoding, max_ratio):
        return [(0, len(value))]
    return sorted(found)


def find_secrets(text: str, encoding, max_ratio: float = MAX_CHARS_PER_TOKEN
                 ) -> list[tuple[int, int, int]]:
    """All spans of a text as ``(start, kind, end)`` in order, ``kind`` an index of ``KINDS``.

    Random strings count where no pattern has matched, also right beside a match.
    """
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    base, at, covered = len(found), 0, 0
    for m in _CANDIDATE.finditer(text):
        free = []
        while at < base and found[at][0] < m.end():
            free.append((max(covered, m.start()), found[at][0]))
            covered = max(covered, found[at][2])
            at += 1
        free.append((max(covered, m.start()), m.end()))
        found += [(low + start, 3, low + end) for low, high in free if high - low >= MIN_RANDOM_CHARS
                  for start, end in _random_parts(text[low:high], encoding, max_ratio)]
    return sorted(found)


def secret_spans(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """Find secrets in every whole text.

    ``vocabulary`` is the path of a tiktoken rank file that every executor can open. Returns
    ``id_col`` and ``secrets``, an array of ``kind, start, end`` by start and then by kind; places are
    counted in characters and ``end`` is the first after the match. Kinds: ``assign``, a value of
    12 characters or more given to a name like password or api_key; ``access``, a cloud access
    key; ``hex``, 16 hex digits or more; ``random``, other strings with few characters per token.
    Null and empty texts have none; every row of ``docs`` gives one row.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in
                      find_secrets(text.as_py() or "", encoding, max_ratio)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span)],
                                             [id_col, "secrets"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{id_col}` {kind}, secrets array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the secrets of all stored documents and list where they are."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), path)

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(of, KINDS[:3]), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
