"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables and returns one row
per input row, with hashes in place of long texts so results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.llm import (byte_bpe, cross_parse, digest_index, hidden_markov, page_text, quality_rules, shingle_join,
                           source_divergence, source_mix, suffix_merge, toxic_lexicon, whitening)
from casematch.session import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(id_col: str, n: int) -> Column:
    """CRC-32 of the id's decimal digits modulo n: a fixed assignment of rows to n folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(n))


def trusted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of documents labelled good and not toxic: the target of the quality score."""
    return table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the likelihood-ratio verdict for every document."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted_rows(spark, folder)))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, adding all documents to a new digest index."""
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    rows = index.add(table(spark, folder, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur elsewhere."""
    return suffix_merge.remove_repeats(table(spark, folder, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    plan = source_mix.plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "shards")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return byte_bpe.encode_texts(table(spark, folder, "documents"), ranks_file()).select(
        "doc_id", F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 likelihood of every document under a model learned without a fifth of them."""
    return hidden_markov.score_texts(table(spark, folder, "documents").withColumn("held_out", remainder("doc_id", 5) == 1))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.linked_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = cross_parse.fit(docs.where(~held_out))
    return cross_parse.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of the whole table, scaled to unit variance.

    deviation is a long; a table so large that it does not fit fails instead of wrapping around.
    """
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows)
    shares = F.array(*[F.lit(float(s)) for s in (model.explained[:32] if model else [])]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    lexicon = toxic_lexicon.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxic_lexicon.score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each source apart."""
    return source_divergence.audit(table(spark, folder, "documents"))
