"""Quality rules: a few counts per text, then a hashed n-gram likelihood ratio.

Words (n-grams of the lengths in NGRAMS) are hashed into buckets. Bucket frequencies over trusted
documents and over the whole corpus give two multinomials; a document's score
is the mean log ratio of its n-grams under the two, so length does not matter.
A document is kept when it passes the base rules and its score is not below a
fixed threshold. Everything is built from DataFrame functions. The bucket
weights are a stored table that is broadcast to the tasks; its length follows
the number of distinct n-grams up to MOST_BUCKETS, so that good and bad words
seldom share a bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.sources.sinks import store

MOST_BUCKETS = 1 << 20   # weights that every executor can hold
NGRAMS = (1,)
THRESHOLD = -0.4
PLACE = (1 << 26) - 1    # bits for a word's place in its text
SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class BucketRatios:
    """``table`` has the columns b and ratio, one row for each of ``buckets`` buckets that some n-gram falls into."""
    table: DataFrame
    buckets: int


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def repeated_window_words(u: Column) -> Column:
    """Words in some window of three words found at least twice, given the hash of every word.

    The window hash and its place share one long, so that sorting makes equal
    windows neighbours; neighbours are compared word by word. Sorted places then
    say how far windows overlap. Only texts with a repeated window are sorted.
    """
    def window(x: Column, i: Column) -> Column:
        return F.xxhash64(x, F.get(u, i + 1), F.get(u, i + 2))

    def same(a: Column, b: Column) -> Column:
        i, j = (x.bitwiseAND(PLACE) for x in (a, b))
        return ((a.bitwiseOR(PLACE) == b.bitwiseOR(PLACE)) & (F.get(u, i.cast("int")) == F.get(u, j.cast("int")))
                & (F.get(u, i.cast("int") + 1) == F.get(u, j.cast("int") + 1))
                & (F.get(u, i.cast("int") + 2) == F.get(u, j.cast("int") + 2)))

    def covered(windows: Column) -> Column:
        packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(~PLACE).bitwiseOR(i.cast("long"))))
        places = let(packed, lambda s: F.array_sort(F.array_compact(F.transform(s, lambda x, k: F.when(
            F.coalesce(same(x, F.get(s, k - 1)), F.lit(False)) | F.coalesce(same(x, F.get(s, k + 1)), F.lit(False)),
            x.bitwiseAND(PLACE))))))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda t, x: t + x))

    windows = F.slice(F.transform(u, window), 1, F.greatest(F.size(u) - 2, F.lit(0)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def base_counts(text: Column, w: Column, u: Column) -> dict[str, Column]:
    """The counts behind the base rules, for a text, its words and their hashes."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.char_length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(u).cast("long"),
    }


def word_hashes(w: Column) -> Column:
    return F.transform(w, lambda x: F.xxhash64(x))


def ngram_hashes(u: Column, n: tuple[int, ...]) -> Column:
    """Hashes of the n-grams of each length in ``n``, given the hash of every word."""
    def grams(size: int) -> Column:
        return F.transform(u, lambda x, i: F.xxhash64(x, *[F.get(u, i + k) for k in range(1, size)]))
    return F.concat(*[grams(size) for size in n]) if len(n) > 1 else grams(n[0])


def bucket_of(ngram: Column, buckets: int) -> Column:
    """Bucket of an n-gram's hash; ``buckets`` is a power of two."""
    return ngram.bitwiseAND(buckets - 1).cast("int")


def bucket_count(distinct: int) -> int:
    """The smallest power of two that gives a bucket two distinct n-grams at most on average, up to MOST_BUCKETS."""
    return min(MOST_BUCKETS, 1 << max(0, (distinct - 1) // 2).bit_length())


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               n: tuple[int, ...] = NGRAMS, trusted_rows: int = 20_000) -> BucketRatios:
    """log(trusted count / count expected from the corpus) per bucket, from all documents.

    One is added to both counts, so a bucket with little evidence weighs little.
    Corpus counts cover every document; the trusted ones are those with the
    ``trusted_rows`` smallest hashed ids, few enough to send to all tasks.
    """
    trusted = F.broadcast(trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted_id")).distinct()
                          .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(trusted_rows))
    counts = store(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(trusted, F.col("id") == F.col("trusted_id"), "left")
                   .select(F.col("trusted_id").isNotNull().cast("long").alias("t"),
                           F.explode(let(word_hashes(words(F.col("text"))), lambda u: ngram_hashes(u, n))).alias("ngram"))
                   .groupBy("ngram").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("t")), "ngram_counts")
    buckets = bucket_count(counts.count())
    found = counts.groupBy(bucket_of(F.col("ngram"), buckets).alias("b")).agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    share = counts.agg(F.sum("t").alias("t"), F.sum("n").alias("n")).select(F.try_divide("t", "n")).scalar()
    ratio = F.log((F.col("t") + 1) / (F.col("n") * share + 1))
    return BucketRatios(store(found.select("b", ratio.alias("ratio")), "bucket_ratios"), buckets)


def judge(docs: DataFrame, ratios: BucketRatios, threshold: float = THRESHOLD, n: tuple[int, ...] = NGRAMS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, base_failed, llr (mean log ratio) and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated
    windows of three. A null or empty text has no words, llr 0 and fails.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), words(F.col(text_col)).alias("w"),
                       F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("u", word_hashes(F.col("w")))
    counts = base_counts(*map(F.col, ("text", "w", "u")))
    # All n-grams of a text are in one task, which adds them up before anything is shuffled.
    rows = (rows.select("row", "id", *[c.alias(k) for k, c in counts.items()],
                        ngram_hashes(F.col("u"), n).alias("ngrams"))
            .select("row", "id", *counts, F.explode_outer("ngrams").alias("ngram"))
            .withColumn("b", bucket_of(F.col("ngram"), ratios.buckets)).join(F.broadcast(ratios.table), "b", "left")
            .groupBy("row", "id").agg(*[F.first(k).alias(k) for k in counts], F.avg("ratio").alias("llr"))
            .select(F.col("id").alias(id_col), *counts, F.coalesce("llr", F.lit(0.0)).alias("llr")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold)))
