"""Language identification by character models.

Each language has an interpolated Kneser-Ney model of character four-grams, learned from labelled
documents. A text is given the language whose model needs the fewest bits per character, and
rejected when even that needs more than texts of the language do.

Models read words one at a time, so that the bits of a word are the same in every text; a
worker keeps those it has met.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.llm.staging import stage

ORDER = 4
TRAINING_DOCUMENTS = 400
"""Most documents that a model learns from, drawn at random from those of its language."""
CALIBRATION_DOCUMENTS = 400
"""Most further documents that set the bits per character beyond which a text is rejected."""
LIMIT_QUANTILE = 0.99
SLACK_BITS = 0.5
"""A text is rejected when it needs this much more than nearly all calibration texts of its language."""
MIN_REJECTED_LETTERS = 100
"""Shorter texts vary too much to be rejected for their bits."""

CACHED_WORDS = 500_000
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the one- to four-grams that end at each character, and the word of each.

    ``grams[n, i]`` is the hash of the ``n`` characters up to the ``i``-th; ``grams[n, i - 1]`` is the
    context before it. Three marks stand before a word and one behind it, which counts as its
    last character. Only positions that are predicted have a word; others have -1.
    """
    text = "".join(["\x00\x00\x00" + w + "\x00" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    grams = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for n in range(1, ORDER + 1):
        grams[n, n - 1:] = codes[n - 1:]
        if n > 1:
            grams[n, n - 1:] += grams[n - 1, n - 2:-1] * _FACTOR
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 4
    word = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    for k in range(3):
        word[ends - lengths + k] = -1
    return grams, word


def _key(grams: np.ndarray, n: int) -> np.ndarray:
    """Hashes that also tell the order, so that one array holds all."""
    mixed = (grams + np.uint64(n)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(31)


@dataclass
class CharacterModel:
    """Sorted hashes of all n-grams with their log2 probability, and of all contexts with the
    log2 weight that shorter contexts get after them."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(cls, words: list[str]) -> CharacterModel:
        """Count n-grams and discount them (Kneser-Ney): below the highest order an n-gram counts
        once for each character seen before it."""
        grams, word = _grams(words)
        at = np.flatnonzero(word >= 0)
        orders = {}
        for n in range(ORDER, 0, -1):
            _, first, counts = np.unique(grams[n, at], return_index=True, return_counts=True)
            at = at[first]
            orders[n] = at, counts
        keys, logs, contexts, weights = [], [], [], []
        lower = np.array([1.0 / (len(orders[1][0]) + 1)])
        lower_keys = None
        for n in range(1, ORDER + 1):
            at, counts = orders[n]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, of = np.unique(grams[n - 1, at - 1], return_inverse=True)
            total = np.bincount(of, counts)
            weight = discount * np.bincount(of) / total
            if lower_keys is None:
                below = lower[0]
            else:
                below = lower[np.searchsorted(lower_keys, grams[n - 1, at])]
            chance = np.maximum(counts - discount, 0) / total[of] + weight[of] * below
            order = np.argsort(grams[n, at])
            lower_keys, lower = grams[n, at][order], chance[order]
            keys.append(_key(grams[n, at], n))
            logs.append(np.log2(chance))
            contexts.append(_key(context, n))
            weights.append(np.log2(weight))
        keys, logs, contexts, weights = map(np.concatenate, (keys, logs, contexts, weights))
        a, b = np.argsort(keys), np.argsort(contexts)
        return cls(keys[a], logs[a].astype(np.float32), contexts[b], weights[b].astype(np.float32))

    def bits(self, keys: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Bits that characters need, each after the three before it, given the keys of their
        n-grams and of the contexts of these, both from the longest."""
        count = len(keys[0])
        found, left, past = np.zeros(count), np.arange(count), np.zeros(count)
        for grams, before in zip(keys, contexts):
            place, known = _find(self.grams, grams[left])
            found[left[known]] = past[left[known]] + self.logs[place[known]]
            left = left[~known]
            place, known = _find(self.contexts, before[left])
            past[left[known]] += self.weights[place[known]]
        found[left] = past[left] - 16  # a character that the language never has
        return -found


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class Identifier:
    """Bits per character of texts under every language's model."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.languages = sorted(models)
        self._models = [models[x] for x in self.languages]
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._bits = np.zeros((1024, len(self._models) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        """Bits of new words under each model, and their number of letters."""
        runs = [(k, run.lower()) for k, w in enumerate(words) for run in _LETTERS.findall(w)]
        rows = np.zeros((len(words), self._bits.shape[1]))
        if runs:
            of = np.array([k for k, _ in runs])
            grams, word = _grams([run for _, run in runs])
            at = np.flatnonzero(word >= 0)
            of = of[word[at]]
            keys = [_key(grams[n, at], n) for n in range(ORDER, 0, -1)]
            before = [_key(grams[n - 1, at - 1], n) for n in range(ORDER, 0, -1)]
            for k, model in enumerate(self._models):
                rows[:, k] = np.bincount(of, model.bits(keys, before), len(words))
            rows[:, -1] = np.bincount(of, minlength=len(words))
        start = len(self._rows)
        while len(self._bits) < start + len(words):
            self._bits = np.concatenate([self._bits, np.zeros_like(self._bits)])
        self._bits[start:start + len(words)] = rows
        self._rows.update(zip(words, range(start, start + len(words))))

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character, texts x languages, and characters; no characters give 0 bits."""
        sums = np.zeros((len(texts), self._bits.shape[1]))
        for first in range(0, len(texts), 256):
            split = [(text or "").split() for text in texts[first:first + 256]]
            new = set().union(*split).difference(self._rows)
            if new and len(self._rows) + len(new) > CACHED_WORDS:
                self._clear()
                new = set().union(*split)
            if new:
                self._learn(list(new))
            for k, words in enumerate(split, first):
                rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
                for start in range(0, len(rows), 1 << 16):
                    sums[k] += self._bits[rows[start:start + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    key_col: str = "doc_id") -> tuple[dict[str, CharacterModel], dict[str, float]]:
    """Models of all languages that label a text with a letter, and each one's rejection limit.

    Up to ``TRAINING_DOCUMENTS`` and ``CALIBRATION_DOCUMENTS`` whole texts per language are drawn by a
    hash of ``key_col``. The limit is the ``LIMIT_QUANTILE`` of the bits per character that calibration
    texts need, plus ``SLACK_BITS``. Texts that another language's model fits better do not count, as
    their label is likely wrong. With nothing to calibrate on, nothing is rejected.
    """
    usable = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                         F.xxhash64(key_col).alias("draw")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    wanted = TRAINING_DOCUMENTS + CALIBRATION_DOCUMENTS
    # A hash threshold first, so that no task ranks all texts of a language.
    counts = usable.groupBy("lang").agg(F.count("*").alias("n"))
    likely = F.pmod("draw", F.lit(1_000_000)) < F.lit(2_000_000.0 * wanted) / F.col("n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # One row per language is small; a shuffle by language would move every text.
    drawn = stage(usable.join(F.broadcast(counts), "lang").filter(likely).withColumn("rank", rank)
                  .filter(F.col("rank") <= wanted).select("lang", "text", "rank"))

    every = wanted // CALIBRATION_DOCUMENTS

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        held = rows["rank"] % every == 0
        words = [run.lower() for text in rows["text"][~held] for run in _LETTERS.findall(text)]
        apart = bool(words)
        if not apart:
            words = [run.lower() for text in rows["text"] for run in _LETTERS.findall(text)]
        model = CharacterModel.learn(words)
        return pd.DataFrame([{
            "lang": rows["lang"].iloc[0], "apart": apart,
            "grams": model.grams.tobytes(), "logs": model.logs.tobytes(),
            "contexts": model.contexts.tobytes(), "weights": model.weights.tobytes()}])

    rows = drawn.groupBy("lang").applyInPandas(
        learn, "lang string, apart boolean, grams binary, logs binary, contexts binary, weights binary"
    ).collect()
    models = {r["lang"]: CharacterModel(
        np.frombuffer(r["grams"], np.uint64), np.frombuffer(r["logs"], np.float32),
        np.frombuffer(r["contexts"], np.uint64), np.frombuffer(r["weights"], np.float32)) for r in rows}
    limits = dict.fromkeys(models, np.inf)
    if models:
        held = drawn.filter(F.col("rank") % every == 0).select("lang", "text")
        limits |= _limits(held, Identifier(models))
    return models, {r["lang"]: limits[r["lang"]] if r["apart"] else np.inf for r in rows}


def _limits(held: DataFrame, identifier: Identifier) -> dict[str, float]:
    """Rejection limits by calibration texts that the model of their label fits best."""
    shared = held.sparkSession.sparkContext.broadcast(identifier)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            bits, letters = shared.value.measure(batch.column(1).to_pylist())
            own = [(lang, float(row.min())) for lang, row, n in zip(langs, bits, letters)
                   if n >= MIN_REJECTED_LETTERS and shared.value.languages[int(row.argmin())] == lang]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in own], pa.string()),
                                              pa.array([x for _, x in own], pa.float64())], ["lang", "bits"])

    rows = held.mapInArrow(measure, "lang string, bits double").groupBy("lang").agg(
        F.percentile("bits", F.lit(LIMIT_QUANTILE)).alias("bits")).collect()
    return {r["lang"]: r["bits"] + SLACK_BITS for r in rows}


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                       lang_col: str = "lang", key_col: str = "doc_id") -> DataFrame:
    """The language of every document, by models learned from ``labelled``.

    Returns the rows of ``docs`` with all columns and ``lang_pred``; ``score``, the share of that
    language if the others are weighed by their distance in bits, from 0 to 1; ``lang_bits``, its
    bits per character; and ``lang_rejected``, whether they exceed the language's limit. A text
    that is null or has no letter is ``und``, with score 0, and rejected. With nothing to learn
    from, all others are ``und`` too, but not rejected. New columns replace those of the same name in ``docs``.
    """
    models, limits = learn_languages(labelled, text_col, lang_col, key_col)
    # Workers keep a broadcast value, and with it the words met in earlier tasks.
    shared = docs.sparkSession.sparkContext.broadcast((Identifier(models), limits))
    docs = docs.drop("lang_pred", "score", "lang_bits", "lang_rejected")
    text_at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier, limits = shared.value
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            bits, letters = identifier.measure(texts)
            named, scores, least, rejected = [], [], [], []
            for row, n in zip(bits, letters):
                if not n or not len(row):
                    named.append(UNDETERMINED), scores.append(0.0), least.append(None), rejected.append(not n)
                    continue
                best = int(row.argmin())
                lang = identifier.languages[best]
                named.append(lang)
                scores.append(float(1 / np.exp2((row[best] - row) * min(n, 50)).sum()))
                least.append(float(row[best]))
                rejected.append(bool(n >= MIN_REJECTED_LETTERS and row[best] > limits[lang]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(least, pa.float64()), pa.array(rejected, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "lang_bits", "lang_rejected"])

    new = T.StructType().add("lang_pred", "string").add("score", "double").add(
        "lang_bits", "double").add("lang_rejected", "boolean")
    return docs.mapInArrow(run, T.StructType(docs.schema.fields + new.fields))


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, which models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all stored documents, three quarters of which teach the models."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_bits",
                        "lang_rejected")
