"""How far the sources of each language differ in their words.

Every (language, source) group has a smoothed distribution over the words its
language keeps, in whole billionths so that results are exact. Comparing all
groups of a language with each other over all words is a cube: group x group x
word. It is cut into cells (block of groups, block of groups, block of words),
each one task's work: the counts of a group block for a word block are sent to
every cell that needs them, a cell adds up the divergences of its pairs over its
words, and the parts are summed along the word axis. A cell's size is bounded
by the block sizes, so neither a frequent word, a large source nor a large
vocabulary ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casematch.llm.text_arrays import LOWER, find_words, small_batches, text_bytes
from casematch.session import ship_package
from casematch.sources.sinks import store

UNIT = 1_000_000_000
PIECE = 8 << 20                  # bytes of text whose terms are counted at once
INSIDE = np.ones(256, bool)      # bytes of terms: A-Z, a-z and those of all non-ASCII characters
INSIDE[:128] = [chr(c).isalpha() for c in range(128)]


def terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, A-Z lower-cased, and the row each one is from."""
    data, rows = text_bytes(column)
    inside = INSIDE[data]
    starts, ends, first = find_words(np.where(inside, data, 32), rows)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                   pa.py_buffer(LOWER[data[inside]])])
    return found, np.repeat(np.arange(len(rows) - 1), np.diff(first))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each distinct value of a column, and the values."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts per group and term; an empty term says that the group exists."""
    for batch in small_batches(batches, "text", PIECE):
        found, row = terms(batch.column("text"))
        term, words = _codes(found)
        (lang, langs), (source, sources) = _codes(batch.column("lang")), _codes(batch.column("source"))
        groups, group = np.unique(lang * len(sources) + source, return_inverse=True)
        # Sorted numbers of group, term and text: a run of equal ones is a term's occurrences in one text.
        keys = (group[row] * len(words) + term) * batch.num_rows + row
        del found, row, term
        keys.sort()
        runs = np.flatnonzero(np.diff(keys, prepend=-1))
        cells = keys[runs] // batch.num_rows
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        of_group, of_term = np.divmod(cells[first], max(1, len(words)))
        name, none = groups[np.concatenate([of_group, np.arange(len(groups))])], np.zeros(len(groups), np.int64)
        yield from pa.table({
            "lang": langs.take(pa.array(name // len(sources))), "source": sources.take(pa.array(name % len(sources))),
            "term": pa.concat_arrays([words.cast(pa.string()).take(pa.array(of_term)), pa.array([""] * len(groups))]),
            "n": np.concatenate([np.diff(runs[first], append=len(keys)), none]),
            "texts": np.concatenate([np.diff(first, append=len(cells)), none])}).to_batches(1 << 16)


def billionths(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10**9 (count + 1) / (total + kept)), exact for any counts; null when nothing is kept."""
    ratio = F.expr("cast(1000000000 as decimal(10,0))") * (count + 1).cast("decimal(20,0)")
    return F.when(kept > 0, 1 + F.call_function("div", ratio, (total + kept).cast("decimal(20,0)")))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def group_terms(docs: DataFrame, least_texts: int = 3, lang_col: str = "lang", source_col: str = "source",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The counts of kept terms, and the groups.

    Terms: lang, source, term, n, p and q (shares in the group and in the
    language), only where n > 0. Groups: lang, source, kept (terms the language
    keeps) and absent (the share of a term the group lacks).
    """
    ship_package(docs.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    counts = store(docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
                   .mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "term_counts")
    same = Window.partitionBy("lang", "term")
    kept = store(counts.where("term != ''").withColumn("all_texts", F.sum("texts").over(same))
                 .withColumn("all_n", F.sum("n").over(same)).withColumn("leads", F.min("source").over(same) == F.col("source"))
                 .where(F.col("all_texts") >= least_texts).drop("texts", "all_texts"), "kept_terms")
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("leading"))
    groups = counts.where("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").fillna(0)
    whole = Window.partitionBy("lang")
    groups = store(groups.withColumn("kept", F.sum("leading").over(whole)).withColumn("all_total", F.sum("total").over(whole))
                   .withColumn("absent", billionths(F.lit(0), F.col("total"), F.col("kept"))).drop("leading"), "term_groups")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", billionths(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        billionths(F.col("all_n"), F.col("all_total"), F.col("kept")).alias("q"))
    return shares, groups.select("lang", "source", "kept", "absent")


def _cell(rows: pa.Table) -> pa.Table:
    """Divergence of every pair of a cell's groups over the cell's terms.

    Rows without a term carry the groups: their share of absent terms and, as n, the
    number of terms in the cell's word block. Terms that neither side has differ
    equally, so they are counted instead of being listed.
    """
    term = rows.column("term").combine_chunks().dictionary_encode()
    header = pc.is_null(rows.column("term")).to_numpy()
    place = pc.fill_null(term.indices, 0).to_numpy(zero_copy_only=False)
    side, p, n = (rows.column(c).to_numpy() for c in ("side", "p", "n"))
    source = rows.column("source").combine_chunks().dictionary_encode()
    code = source.indices.to_numpy()

    def shares(which: int) -> tuple[np.ndarray, np.ndarray]:
        groups = code[header & (side == which)]
        absent = p[header & (side == which)]
        out = np.repeat(absent[:, None], len(term.dictionary) + 1, axis=1)     # the last column: a term neither has
        line = np.zeros(len(source.dictionary), np.int64)
        line[groups] = np.arange(len(groups))
        own = ~header & (side == which)
        out[line[code[own]], place[own]] = p[own]
        return groups, out

    left, a = shares(0)
    right, b = shares(1) if (side == 1).any() else (left, a)
    times = np.ones(a.shape[1], np.int64)
    times[-1] = n[header][0] - len(term.dictionary)
    pairs = [(g, h, int(((x - y) ** 2 // y * times).sum()) if n[header][0] else 0)
             for g, x in zip(left, a) for h, y in zip(right, b) if g != h]
    first = rows.slice(0, 1).column("lang")[0].as_py()
    return pa.table({"lang": pa.array([first] * len(pairs), pa.string()),
                     "source": source.dictionary.take(pa.array([g for g, _, _ in pairs], pa.int32())),
                     "item": source.dictionary.take(pa.array([h for _, h, _ in pairs], pa.int32())),
                     "value": pa.array([v for _, _, v in pairs], pa.int64())})


def pair_divergences(shares: DataFrame, groups: DataFrame, group_block: int = 32, term_block: int = 1 << 13) -> DataFrame:
    """lang, source, item (another source of the language), value: the sum over all kept terms."""
    blocks = F.greatest(F.ceil(F.col("kept") / term_block), F.lit(1))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = groups.withColumn("block", F.floor((F.row_number().over(by_name) - 1) / group_block)).withColumn(
        "group_blocks", F.max("block").over(Window.partitionBy("lang")) + 1).withColumn("term_blocks", blocks)
    groups = store(groups, "group_blocks")
    where = ["lang", "source", "block", "group_blocks", "term_blocks"]
    listed = shares.join(groups.select(*where), ["lang", "source"]).withColumn(
        "k", F.pmod(F.xxhash64("term"), F.col("term_blocks")))
    # How many terms each word block has, which every cell along it needs.
    sizes = (listed.select("lang", "k", "term").distinct().groupBy("lang", "k").agg(F.count(F.lit(1)).alias("n")))
    headers = (groups.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
               .join(sizes, ["lang", "k"], "left")
               .select(*where, "k", F.lit(None).cast("string").alias("term"), F.coalesce("n", F.lit(0)).alias("n"),
                       F.coalesce("absent", F.lit(1)).alias("p")))
    rows = headers.unionByName(listed.select(*where, "k", "term", F.lit(0).cast("long").alias("n"), "p"))
    # A slice of block i goes to the cells (i, j) as first side and to (j, i) as second; (i, i) needs it once.
    others = F.sequence(F.lit(0).cast("long"), F.col("group_blocks") - 1)
    cells = F.concat(F.transform(others, lambda j: F.struct(F.lit(0).alias("side"), F.col("block").alias("i"), j.alias("j"))),
                     F.transform(F.filter(others, lambda j: j != F.col("block")),
                                 lambda j: F.struct(F.lit(1).alias("side"), j.alias("i"), F.col("block").alias("j"))))
    placed = rows.select("lang", "k", "source", "term", "n", "p", F.inline(cells))
    return (placed.groupBy("lang", "i", "j", "k").applyInArrow(_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def telling_terms(shares: DataFrame) -> DataFrame:
    """lang, source, item (a term more frequent in the group than in its language), value."""
    return shares.where("n > 0 and p > q").select("lang", "source", F.col("term").alias("item"),
                                                  gap(F.col("p"), F.col("q")).alias("value"))


def audit(docs: DataFrame, top_terms: int = 200, least_texts: int = 3, group_block: int = 32, term_block: int = 1 << 13,
          **columns: str) -> DataFrame:
    """lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources of the language by divergence, part
    ``term`` the ``top_terms`` terms that set the group apart. Null texts,
    languages and sources count as ''; a group whose language keeps no term has
    pairs of value 0, and no documents give no rows.
    """
    shares, groups = group_terms(docs, least_texts, **columns)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    pairs = pair_divergences(shares, groups, group_block, term_block)
    return ranked(pairs, "pair").unionByName(ranked(telling_terms(shares), "term").where(F.col("rank") <= top_terms))
