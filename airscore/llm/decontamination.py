"""Find benchmark passages inside documents by winnowed fingerprints.

Of every ten consecutive words, the smallest seven-word hash is kept on both
sides. Two texts that share ten words in a row share that window and hence its
fingerprint, so no shared span of ten words is missed. Documents with a
fingerprint hit are then compared window by window, as text, so a chance hit
counts for nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airscore.llm.storage import saved
from airscore.llm.text import text_key

WINDOW_WORDS = 10
GRAM_WORDS = 7
# ASCII characters other than letters and digits separate words.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def _words(text: Column) -> Column:
    """Words in lower case (A-Z only); null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + SEPARATORS,
                        string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _first(values: Column, count: Column) -> Column:
    return F.slice(values, 1, F.greatest(count, F.lit(0)))


def _grams(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words."""
    return F.transform(_first(words, F.size(words) - (length - 1)), lambda w, i: F.xxhash64(
        w, *[F.get(words, i + j) for j in range(1, length)]))


def _winnowed(grams: Column) -> Column:
    """The smallest gram of each window of ten words, each value once."""
    span = WINDOW_WORDS - GRAM_WORDS + 1
    return F.array_distinct(F.transform(
        _first(grams, F.size(grams) - (span - 1)),
        lambda g, i: F.least(g, *[F.get(grams, i + j) for j in range(1, span)])))


def _with_marks(texts: DataFrame, short: list[int]) -> DataFrame:
    """Add ``marks``: the winnowed grams, and the hash of each run of the short lengths."""
    marked = texts.withColumn("grams", _grams(F.col("words"), GRAM_WORDS))
    runs = [F.array_distinct(_grams(F.col("words"), n)) for n in short]
    return marked.withColumn("marks", F.concat(_winnowed(F.col("grams")), *runs)).drop("grams")


def _windows(words: Column, span: Column) -> Column:
    """Every run of ``span`` words, with its start, as text."""
    return F.transform(_first(words, F.size(words) - span + 1), lambda _, i: F.struct(
        span.alias("span"), i.alias("start"),
        F.array_join(F.slice(words, i + 1, span), " ").alias("window")))


def contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every document with its words, hit words and the benchmark items it holds.

    A window is ten consecutive words of an item; a shorter item, if it has a
    word, is one window. Returned per document: ``doc_id``, ``text_key``,
    ``n_words``, ``n_hit`` (words inside an occurrence of any window),
    ``spans`` (start and words of every occurring window) and ``items`` (the
    sorted distinct ids, as text). Without a hit, n_hit is 0 and the lists are
    empty. A null text has no words; an item without an id counts under "".
    Documents that share an id are told apart by ``text_key``; fully repeated
    rows each come back. Other columns are left out; join on both keys for them.
    """
    items = saved(benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
        _words(F.col(text)).alias("words")).where(F.size("words") > 0)
        .withColumn("n", F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    # At most nine values, whatever the size of the benchmark.
    short = sorted(r["n"] for r in items.select("n").distinct().collect() if r["n"] < WINDOW_WORDS)
    windows = saved(items.select("item", F.explode(_windows(F.col("words"), F.col("n"))).alias("w"))
                    .groupBy("w.span", "w.window")
                    .agg(F.sort_array(F.collect_set("item")).alias("items")))
    wanted = saved(_with_marks(items, short).select(F.explode("marks").alias("mark")).distinct())

    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             text_key(F.col(text)).alias("text_key"))
    marked = saved(_with_marks(texts.withColumn("words", _words(F.col("text"))), short)
                   .select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                           "marks"))
    near = saved(marked.select("doc_id", "text_key", F.explode("marks").alias("mark"))
                 .join(wanted, "mark", "left_semi")
                 .select("doc_id", "text_key").distinct())

    def same(a: str, b: str) -> Column:
        return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
                & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key")))

    spans = F.flatten(F.array(*[_windows(F.col("words"), F.lit(n)) for n in [WINDOW_WORDS, *short]]))
    hits = (texts.alias("t").join(near.alias("n"), same("t", "n"), "left_semi")
            .withColumn("words", _words(F.col("text")))
            .select("doc_id", "text_key", F.inline(spans))
            .join(windows, ["span", "window"])
            .groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "span"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["span"] - 1))))
    return marked.alias("m").join(hits.alias("h"), same("m", "h"), "left").select(
        "m.doc_id", "m.text_key", "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,span:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
