"""Documents that do not look like their language.

Two histograms describe a text: its characters by class, and its most common words. Both are
compared with the language's own by the Jensen-Shannon distance, which runs from 0 (equal) to
1 (nothing shared). Symbol noise, tables, shouting and word salad lie far from running text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.staging import stage

COMMON_WORDS = 20
"""Bins of a language's word histogram: its commonest words, besides one bin for all others."""

CLASS_LIMIT = (0.11, 0.8)
WORD_LIMIT = (0.05, 2.6)
"""Largest distances of a document that is kept: the first number, plus the second divided by the
root of its number of words, since short texts stray further from their language by chance."""

MIN_WORDS = 10
"""Texts with fewer words fail the base rules."""
MIN_JUDGED_WORDS = 50
"""Shorter texts are too short for a word histogram; only their characters are judged."""

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _left(text: str, pattern: str) -> Column:
    """Characters left in a column once those that match are gone."""
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _held(text: str, pattern: str) -> Column:
    """Characters of a column that match."""
    return F.char_length(text) - _left(text, pattern)


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 count: int = COMMON_WORDS) -> DataFrame:
    """The commonest words of every language, counted over all documents.

    Returns ``of`` (the language) and ``words``, at most ``count`` each; only words of letters alone
    count. Documents without a language share the row where ``of`` is null: it holds the words of
    all languages, or the commonest of these documents if no document has a language.
    """
    words = docs.select(F.col(lang_col).alias("of"), F.explode(F.split(text_col, f"[{SPACE}]+")).alias("word"))
    rank = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("count"), "word"))
    top = stage(words.groupBy("of", "word").count().filter(F.col("word").rlike(r"^\p{L}+$"))
                .withColumn("rank", rank).filter(F.col("rank") <= count).groupBy("of")
                .agg(F.array_sort(F.collect_list("word")).alias("words")))
    every = top.filter("of is not null")
    return every.unionByName(top.agg(
        F.lit(None).cast(top.schema["of"].dataType).alias("of"),
        F.coalesce(F.when(F.count("of") > 0, F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.when(F.col("of").isNotNull(), F.col("words"))))))), F.first("words"),
            F.array().cast("array<string>")).alias("words")))


def text_measures(docs: DataFrame, text_col: str = "text", common_col: str = "words") -> DataFrame:
    """Counts over each whole text, added to the other columns of ``docs``; texts are dropped.

    A word is a run of anything but ASCII white space. ``n_words``; ``word_chars``, characters in
    words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier line; ``n_repeat_words``, words inside any stretch of five words that the text
    holds more than once; ``classes``, characters by class (lower case, upper case, digits, white
    space, symbols, others); ``common``, how often the text has each word of the array ``common_col``,
    then all other words. A null text counts as an empty one.
    """
    step = docs.withColumn("_text", F.coalesce(text_col, F.lit(""))).drop(text_col)
    step = step.select(
        "*", F.array_remove(F.split("_text", f"[{SPACE}]+"), "").alias("_words"),
        # Lower-case letters and spaces make up most of a text; the rest is short.
        F.regexp_replace("_text", r"[\p{Ll}\x20]+", "").alias("_rest"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]")).alias("_lines"),
        F.array_max(F.transform(common_col, F.octet_length)).alias("_longest"))
    size = F.size("_words")
    step = step.select(
        "*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
        # Common words are short, so about half of all words need no comparison.
        F.filter("_words", lambda w: F.octet_length(w) <= F.col("_longest")).alias("_short"))
    step = step.withColumn("_windows", F.when(size < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), size - WINDOW),
                    lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))))
    # Only texts that repeat a window are sorted to find where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.filter("_sorted", lambda x, k: F.coalesce(
        (x["h"] == F.get("_sorted", k - 1)["h"]), F.lit(False)) | F.coalesce(
        (x["h"] == F.get("_sorted", k + 1)["h"]), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1))))
    step = step.select(
        "*", size.cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _held("_rest", f"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        _held("_rest", r"\p{Lu}+").alias("_upper"), _held("_rest", r"\p{Nd}+").alias("_digits"),
        _left("_rest", r"[\p{L}\p{Nd}" + SPACE + "]+").alias("_marks"),
        F.char_length("_text").alias("_length"),
        F.transform(common_col, lambda w: (F.size("_short") - F.size(F.array_remove("_short", w))).cast("double")
                    ).alias("_counts"))
    space = F.col("_length") - F.col("word_chars")
    marks = F.col("_marks") - F.col("n_symbols")
    lower = F.col("_length") - space - F.col("_upper") - F.col("_digits") - F.col("_marks")
    others = F.col("n_words") - F.aggregate("_counts", F.lit(0.0), lambda s, x: s + x)
    return step.select(
        *[c for c in step.columns if not c.startswith("_")],
        _numbers(lower, F.col("_upper"), F.col("_digits"), space, F.col("n_symbols"), marks)
        .alias("classes"),
        F.concat("_counts", _numbers(others)).alias("common"))


def _numbers(*counts: Column) -> Column:
    return F.array(*[c.cast("double") for c in counts])


def _shares(counts: Column) -> Column:
    """Counts as parts of their sum; all 0 where the sum is."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1; null if either is."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0),
                        lambda s, x: s + x)
    return F.sqrt(F.abs(total) / 2)  # rounding may leave a tiny negative sum


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  class_limit: tuple[float, float] = CLASS_LIMIT,
                  word_limit: tuple[float, float] = WORD_LIMIT,
                  count: int = COMMON_WORDS) -> DataFrame:
    """Measure every document and compare it with its language.

    Adds to the rows of ``docs`` (without the text) the measures of ``text_measures``,
    ``base_failed`` (under ten words, or over a fifth of the words in repeated stretches),
    ``class_distance``, ``word_distance`` and ``kept``. A language's histograms are the mean over all
    its documents that pass the base rules; that of words has a bin for each of its ``count``
    commonest words. Documents without a language are compared with every language and judged by
    the nearest; if no document has one, by the mean over all. A distance is null when there is
    nothing to compare with, or, for words, when the text has fewer than 50; such a distance never
    drops a document.
    An empty table gives an empty table. Columns of ``docs`` named like a new one are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common",
           "base_failed", "class_distance", "word_distance", "kept"]
    rows = docs.select("*", F.col(lang_col).alias("_lang"), F.col(text_col).alias("_source_text"))
    rows = rows.select(F.struct(*[c for c in docs.columns if c not in {*new, text_col}]).alias("row"),
                       F.col("_lang").alias("of"), F.col("_source_text").alias("text"))
    words = stage(common_words(rows, "text", "of", count))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))

    def with_words(table: DataFrame, of: str) -> DataFrame:
        own = words.select(F.col("of").alias("listed"), F.col("words").alias("found"))
        return table.join(own, F.col(of).eqNullSafe(F.col("listed")), "left").select(
            *table.columns, F.coalesce("found", F.array().cast("array<string>")).alias("words"))

    rows = stage(text_measures(with_words(rows, "of")).drop("words").select(
        "*", failed.alias("base_failed"), _shares(F.col("classes")).alias("class_shares"),
        _shares(F.col("common")).alias("word_shares")))

    def mean(name: str, bins: int) -> Column:
        return F.array(*[F.avg(F.get(name, F.lit(k))) for k in range(bins)])

    # One row with a few numbers for each language, or for all documents if none has a language.
    means = rows.filter("not base_failed").groupBy(F.col("of").alias("usual_of")).agg(
        mean("class_shares", 6).alias("usual_classes"), mean("word_shares", count + 1).alias("usual_words"))
    usual = stage(with_words(means, "usual_of").withColumn(
        "usual_words", F.slice("usual_words", 1, F.size("words") + 1)))
    every = usual.agg(
        F.collect_list(F.when(F.col("usual_of").isNotNull(), F.struct("words", "usual_classes", "usual_words"))
                       ).alias("every"),
        F.collect_list(F.struct("words", "usual_classes", "usual_words")).alias("overall")).select(
        F.when(F.size("every") > 0, F.col("every")).otherwise(F.col("overall")).alias("every")).crossJoin(
        words.filter("of is null").select("words"))

    def distances(word_shares: Column, usual_classes: Column, usual_words: Column) -> Column:
        classes = jensen_shannon(F.col("class_shares"), usual_classes).alias("classes")
        return F.struct(classes, F.when(F.col("n_words") >= MIN_JUDGED_WORDS, jensen_shannon(
            word_shares, usual_words)).alias("words"))

    def shares_of(own: Column) -> Column:
        """Shares of one language's words, out of those of all languages' words."""
        shares = F.transform(own, lambda w: F.get("word_shares", F.array_position("words", w).cast("int") - 1))
        return F.concat(shares, F.array(1 - F.aggregate(shares, F.lit(0.0), lambda s, x: s + x)))

    nearest = F.array_min(F.transform(
        F.transform("every", lambda u: distances(shares_of(u["words"]), u["usual_classes"], u["usual_words"])),
        lambda d: F.struct((d["classes"] + F.coalesce(d["words"], F.lit(0.0))).alias("sum"), d.alias("d"))))["d"]
    labelled = rows.filter("of is not null").join(usual, F.col("of") == F.col("usual_of"), "left").withColumn(
        "distances", distances(F.col("word_shares"), F.col("usual_classes"), F.col("usual_words")))
    others = rows.filter("of is null").crossJoin(F.broadcast(every)).withColumn("distances", nearest)
    judged = reduce(DataFrame.unionAll, [x.select(
        "row.*", *new[:8], F.col("distances.classes").alias("class_distance"),
        F.col("distances.words").alias("word_distance")) for x in (labelled, others)])

    def near(distance: str, limit: tuple[float, float]) -> Column:
        most = limit[0] + limit[1] / F.sqrt(F.greatest("n_words", F.lit(1)))
        return F.coalesce(F.col(distance) <= most, F.lit(True))

    return judged.withColumn("kept", ~F.col("base_failed") & near("class_distance", class_limit)
                             & near("word_distance", word_limit))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all stored documents against their languages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")
