"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run(spark, folder)`` reads the table ``documents`` and applies STAGES in
order; each stage's result is written as Parquet and read back by the next.
Rows without a doc_id, and rows that share one, are judged one by one like all
others. Further columns are kept up to the last stage; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casematch.llm import byte_bpe, digest_index, quality_rules, queries, shingle_join, source_mix
from casematch.session import new_run_dir
from casematch.sources.sinks import store


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key for every row, and the name of that column.

    The key is the doc_id where it names one row only. Rows without an id, or whose id is repeated, get numbers below
    all ids; they are stored, so that every later plan reads the same ones.
    """
    key = "pipeline_row"
    while key in map(str.lower, docs.columns):
        key += "_"
    doc_id = F.col("doc_id").cast("long")
    ids = store(docs.groupBy(doc_id.alias("shared_id")).agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1 or shared_id is null").select("shared_id"), "shared_ids")
    if ids.isEmpty():
        return docs.withColumn(key, doc_id), key
    lowest = min(0, docs.agg(F.min(doc_id)).first()[0] or 0)
    rows = docs.join(ids.where("shared_id is not null"), doc_id == F.col("shared_id"), "left")
    own = F.lit(lowest - 1) - F.monotonically_increasing_id()
    number = F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), own).otherwise(doc_id)
    return store(rows.select(*[docs[c] for c in docs.columns], number.alias(key)), "numbered"), key


def _without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` without those whose key is in ``dropped``, and without the key; rows that stay are not moved."""
    kept = rows.select(F.col(key).alias("id"), F.struct(*[c for c in rows.columns if c != key]).alias("row"))
    return shingle_join.rows_without(kept, store(dropped.select(F.col(key).alias("id")), "dropped")).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows, key = _numbered(docs)
    ratios = quality_rules.log_ratios(docs, queries.trusted_rows(spark, sf_dir))
    # Stored before the filter: pushed below the verdict, it would compute each text's words again for every word.
    verdicts = store(quality_rules.judge(rows, ratios, id_col=key).select(key, "kept"), "verdicts")
    return _without(rows, verdicts.where("not kept"), key)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest key."""
    rows, key = _numbered(docs)
    index = digest_index.DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return _without(rows, index.add(rows, id_col=key).where("not kept"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group of near copies."""
    rows, key = _numbered(docs)
    return _without(rows, shingle_join.linked_groups(rows, id_col=key).where(F.col(key) != F.col("component_id")), key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; a document comes once per copy taken."""
    rows, key = _numbered(docs)
    return source_mix.mix(rows, source_mix.plan_mix(rows, id_col=key, carry=True), id_col=key).drop(key)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, tokens (little-endian unsigned 32-bit ids), n_tokens of every document of the mix."""
    rows = byte_bpe.encode_texts(docs, queries.ranks_file())
    return rows.select("doc_id", "tokens", F.expr("octet_length(tokens) div 4").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
