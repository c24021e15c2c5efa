"""Quality rules for documents: plain counts, then how much the text reads like trusted ones.

The second part compares two multinomials over hashed n-grams (words and pairs of
words): one of trusted documents, one of the whole corpus.  A document's score is its
mean log-likelihood ratio per n-gram.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
BUCKETS = 1 << 16
REPEAT_WORDS = 8


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, also where lambdas in ``body`` use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def spans(hashes: Column, width: int) -> Column:
    """From hashes of runs of ``width`` words, those of runs twice as long; the last ones run over the end."""
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + width))))


def repeated_words(pairs: Column) -> Column:
    """Words inside a window of eight words that the text has twice or more, the first one included.

    ``pairs`` has the hash of each word and the next.
    """

    def covered(windows: Column) -> Column:
        # equal windows stand side by side once sorted
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            # get() takes no place below zero
            kept = F.filter(s, lambda x, k: same(x, k + 1) | ((k > 0) & same(x, F.greatest(k - 1, F.lit(0)))))
            return F.sort_array(F.transform(kept, lambda x: x["i"]))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        step = lambda acc, i: F.struct(
            (acc["n"] + REPEAT_WORDS - F.greatest(acc["end"] - i, F.lit(0))).alias("n"), (i + REPEAT_WORDS).alias("end")
        )
        return F.aggregate(let(ordered, repeats), start, step, lambda acc: acc["n"])

    repeats = lambda h: F.size(F.array_distinct(h)) < F.size(h)
    none = F.lit(0).cast("long")
    whole = lambda fours: F.slice(spans(fours, 4), 1, F.size(fours) - (REPEAT_WORDS - 1))
    eights = lambda fours: let(whole(fours), lambda w: F.when(repeats(w), covered(w)).otherwise(none))
    # most texts don't even repeat four words
    return let(spans(pairs, 2), lambda fours: F.when((F.size(fours) >= REPEAT_WORDS) & repeats(fours), eights(fours)).otherwise(none))


def bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> Column:
    """A constant array: the log-likelihood ratio of each bucket in thousandths, trusted documents against all.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` the ids of trusted documents, of
    which at most ``max_trusted`` are used, picked by a hash.  Counts are smoothed by
    one.  Without any trusted document all ratios are zero.
    """
    picked = trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.join(F.broadcast(picked.withColumn("trusted", F.lit(1))), "doc_id", "left")
    following = let(words(F.col("text")), lambda w: F.arrays_zip(w.alias("word"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("next")))
    each = (
        marked.select(F.explode_outer(following).alias("w"), "trusted")
        .where("w.word IS NOT NULL")
        .select(F.xxhash64("w.word").alias("h"), F.when(F.col("w.next").isNotNull(), F.xxhash64("w.next")).alias("next"), "trusted")
    )
    counts = (
        each.select(F.explode_outer(F.array(bucket(F.col("h")), bucket(F.xxhash64("h", "next")))).alias("bucket"), "trusted")
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("trusted").alias("t"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").select("bucket", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("t", F.lit(0)).alias("t"))
    # one row a bucket, so BUCKETS rows at any size of the corpus
    rows = full.agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "t"))).alias("b"), F.sum("n").alias("n"), F.sum("t").alias("t"))
    share = lambda seen, of: F.log((seen + 1) / (of + BUCKETS))
    ratio = lambda x: F.when(F.col("t") > 0, share(x["t"], F.col("t")) - share(x["n"], F.col("n"))).otherwise(0.0)
    thousandths = F.transform("b", lambda x: F.round(1000 * ratio(x)).cast("int").cast("string"))
    # one string, which the optimizer turns into one constant; lambdas take no subqueries
    return F.split(F.lit(rows.select(F.array_join(thousandths, ",")).first()[0]), ",").cast("array<int>")


def assess_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = -0.1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Counts, ``score`` and verdict for each document.

    A document fails the base rules with fewer than 20 words or with over 30% of its
    words in repeated windows.  The others are kept if ``score`` is ``min_score`` or more.
    Null and blank texts have no words, score zero and fail.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ratios = log_ratios(docs, trusted)
    split = docs.withColumn("words", words(F.col("text")))
    split = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    split = split.withColumn("pairs", spans(F.col("hashes"), 1))
    ratio = lambda h: F.get(ratios, bucket(h))
    add = lambda h: F.aggregate(h, F.lit(0).cast("long"), lambda acc, x: acc + ratio(x))
    total = add(F.col("hashes")) + add(F.col("pairs"))
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("pairs")).alias("n_repeat_words"),
        (total / (2000 * F.greatest(F.size("words"), F.lit(1)))).alias("score"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
