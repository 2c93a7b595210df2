"""Mix sources to target weights with a hypergeometric splitting tree.

Three steps, all DataFrame expressions:

1. *Targets.* Sources share the corpus size by weight; no target exceeds
   ``max_repeat`` times its source, and the excess goes to the others by weight.
2. *Block quotas.* Rows fall into small blocks by a seeded hash, so a block is
   a random sample of its source. A source gives every block ``floor(target /
   size)`` times and then as many further blocks as reach the target; one last
   block is taken in part.
3. *Splitting tree.* The exact numbers of blocks per source are halved again and
   again by multivariate hypergeometric draws until each leaf is one output
   shard, which is what dealing shuffled blocks to shards would give. A shard
   takes its own range of every source's block order, so no block is used twice.

Draws depend only on the seed and the ids, so a run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casematch.sources.sinks import store

BLOCK_ROWS = 64        # rows aimed at in one block
SPAN = 1024            # blocks summed together when finding a source's last block


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """source, place, n_rows, source_size, target for rows (source, size).

    Weights repeat over the sources in code-point order, null last. With r =
    cap / weight ascending, a source is capped while r is below the level that
    the remaining size and weights would give. One row per source is ranked in
    a single task.
    """
    per = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("size").alias("source_size"))
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    per = per.withColumn("place", place).withColumn("weight", F.element_at(
        F.array(*[F.lit(w) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    by_ratio = every.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_repeat
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = (per.withColumn("level", left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
           .withColumn("ratio", cap / F.col("weight")))
    free = F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "source_size", "level"))
    level = F.coalesce(F.min(free).over(every)["level"], F.lit(0.0))
    return per.select("source", "place", "n_rows", "source_size",
                      F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def hypergeometric_sql(total: str, marked: str, drawn: str, uniform: str) -> str:
    """SQL for one hypergeometric draw by inversion: marked items among ``drawn`` of ``total``.

    Successive probabilities have a simple ratio, so weights are built up over
    the values within 12 standard deviations of the mean (all values where
    fewer); beyond them less than 1e-30 of the probability remains.
    """
    return f"""
    transform(array(named_struct('t', {total}, 'k', {marked}, 'd', {drawn})), h ->
      transform(array(named_struct(
          'mid', h.d * (h.k / greatest(h.t, 1D)),
          'dev', 12 + 12 * sqrt(h.d * (h.k / greatest(h.t, 1D)) * (1 - h.k / greatest(h.t, 1D))))), m ->
        transform(array(named_struct(
            'lo', greatest(0L, h.d - (h.t - h.k), cast(floor(m.mid - m.dev) as bigint)),
            'hi', least(h.k, h.d, cast(ceil(m.mid + m.dev) as bigint)))), r ->
          transform(array(aggregate(sequence(r.lo, r.hi), named_struct('w', 1D, 's', 0D), (a, x) -> named_struct(
              'w', a.w * (h.k - x) * (h.d - x) / ((x + 1D) * greatest(h.t - h.k - h.d + x + 1, 1L)),
              's', a.s + a.w)).s * {uniform}), goal ->
            aggregate(sequence(r.lo, r.hi), named_struct('w', 1D, 's', 0D, 'v', r.lo), (a, x) -> named_struct(
              'w', a.w * (h.k - x) * (h.d - x) / ((x + 1D) * greatest(h.t - h.k - h.d + x + 1, 1L)),
              's', a.s + a.w,
              'v', if(a.s <= goal, x, a.v))).v)[0])[0])[0])[0]"""


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split one row of block numbers (array ``quotas``) into 2**levels rows (shard, quotas).

    Each level halves a node's blocks: source by source, the left child's share
    is drawn from what is left of the node and of the left child.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for level in range(levels):
        draw = hypergeometric_sql(
            "a.t", "q", "a.d", f"((xxhash64({seed}, {level}, shard, size(a.o)) & 9007199254740991) / 9007199254740992D)")
        node_total = "aggregate(quotas, 0L, (s, q) -> s + q)"
        left = F.expr(f"""
            aggregate(quotas, named_struct('t', {node_total}, 'd', {node_total} div 2, 'o', cast(array() as array<bigint>)),
              (a, q) -> transform(array({draw}), v ->
                named_struct('t', a.t - q, 'd', a.d - v, 'o', concat(a.o, array(v))))[0]).o""")
        halves = F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
                         F.struct((F.col("shard") * 2 + 1).alias("shard"),
                                  F.zip_with("quotas", "left", lambda q, v: q - v).alias("quotas")))
        nodes = nodes.withColumn("left", left).select(F.explode(halves).alias("n")).select("n.*")
    return nodes


def _last_blocks(rows: DataFrame) -> DataFrame:
    """source, last, room: the block in which a source reaches its target, and the words still missing there.

    Sums run over spans of blocks first and then within a span, so a window
    holds one row per span of a source, or the SPAN blocks of one span.
    """
    def earlier(by: list[str], order: str):
        w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("words").over(w), F.lit(0))

    sums = (rows.groupBy("source", "rest", "block").agg(F.sum("size").alias("words"))
            .withColumn("span", F.floor(F.col("block") / SPAN)))
    spans = (sums.groupBy("source", "span").agg(F.sum("words").alias("words"))
             .select(F.col("source").alias("s"), F.col("span").alias("sp"), earlier(["source"], "span").alias("start")))
    placed = (sums.withColumn("within", earlier(["source", "span"], "block"))
              .join(spans, F.col("source").eqNullSafe(F.col("s")) & (F.col("span") == F.col("sp")))
              .withColumn("before", F.col("start") + F.col("within")))
    reached = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
    return placed.where(reached).select("source", F.col("block").alias("last"),
                                        (F.col("rest") - F.col("before")).alias("room"))


def _fill_last(rows: DataFrame, last: DataFrame) -> DataFrame:
    """source, last, chosen: ids that fill each source's last block, largest first while they fit."""
    return (rows.select(F.col("source").alias("s"), "block", "id", "size")
            .join(last, F.col("s").eqNullSafe(F.col("source")) & (F.col("block") == F.col("last")))
            .groupBy("source", "last", "room", "id").agg(F.sum("size").alias("size"))
            .groupBy("source", "last", "room")
            .agg(F.sort_array(F.collect_list(F.struct("size", "id")), asc=False).alias("docs"))
            .select("source", "last", F.expr("""
                aggregate(docs, named_struct('room', room, 'ids', cast(array() as array<bigint>)), (a, d) ->
                  if(d.size <= a.room, named_struct('room', a.room - d.size, 'ids', concat(a.ids, array(d.id))), a)
                ).ids""").alias("chosen")))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeat: int = 3, levels: int = 5,
             seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             carry: bool = False) -> DataFrame:
    """How often, and to which of 2**levels output shards, the mix takes each document.

    Returns one row per input row: ``id_col``, size (words), source_size,
    target (words the mix wants of the source), shards (array, one entry per
    copy taken), taken (words). A null source is a source of its own; a source
    without words has target 0 and is not taken. Rows that share an id are
    taken together. An empty table gives no rows. With ``carry`` the plan also
    holds each document itself, as the struct ``mix_doc``, for :func:`mix`.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
               word_count(F.col(text_col)).alias("size")]
    rows = store(docs.select(*columns), "sizes")
    goals = source_targets(rows, weights, max_repeat)
    passes = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    goals = store(goals.withColumn("blocks", F.ceil(F.col("n_rows") / BLOCK_ROWS)).withColumn("passes", passes)
                  .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    def with_goals(more: DataFrame, rows: DataFrame = rows) -> DataFrame:
        more = more.withColumnRenamed("source", "goal_source")
        return (rows.join(more, F.col("source").eqNullSafe(F.col("goal_source")))
                .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("blocks"))))

    blocked = with_goals(goals)
    ends = store(_fill_last(blocked, _last_blocks(blocked)), "last_blocks").withColumnRenamed("source", "end_source")
    units = F.col("passes") * F.col("blocks") + F.coalesce(F.col("last") + F.when(F.size("chosen") > 0, 1).otherwise(0),
                                                           F.lit(0))
    goals = (goals.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").drop("end_source")
             .withColumn("units", units.cast("long")))

    quotas = goals.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "units"))),
                                   lambda u: u["units"]).alias("quotas"))
    leaves = split_quotas(quotas, levels, seed).select("shard", F.posexplode("quotas").alias("nth", "quota"))
    ranges = (leaves.groupBy((F.col("nth") + 1).alias("at"))
              .agg(F.array_sort(F.collect_list(F.struct("shard", "quota"))).alias("q"))
              .select("at", F.expr("""aggregate(q, cast(array() as array<bigint>), (a, x) ->
                  concat(a, array(coalesce(try_element_at(a, -1), 0L) + x.quota)))""").alias("range_ends")))
    goals = store(goals.join(ranges, F.col("place") == F.col("at")), "quotas")

    own = F.expr("""concat(
        if(passes > 0, transform(sequence(0L, passes - 1), p -> p * blocks + block), cast(array() as array<bigint>)),
        if(block < last or (block = last and array_contains(chosen, id)), array(passes * blocks + block),
           cast(array() as array<bigint>)))""")
    planned = docs.select(*columns, F.struct(*[docs[c] for c in docs.columns]).alias("mix_doc")) if carry else rows
    return (with_goals(goals, planned).withColumn("drawn", own)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    F.expr("transform(drawn, u -> size(filter(range_ends, e -> e <= u)))").alias("shards"),
                    *["mix_doc"] * carry)
            .withColumn("taken", F.col("size") * F.size("shards")))


def mix(docs: DataFrame, plan: DataFrame, seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every copy taken, dealt to its shard and shuffled there.

    Returns the columns of ``docs``; rows of one shard lie together, in an order
    that depends on the seed only. ``plan`` comes from :func:`plan_mix` on the
    same rows. If it carries the documents, they move once, to their shard;
    otherwise they are joined to it by id, and the ids must be unique.
    """
    carried = "mix_doc" in plan.columns
    copies = plan.select(F.col(id_col).alias("mix_id"), F.posexplode("shards").alias("mix_copy", "mix_shard"),
                         *["mix_doc"] * carried)
    rows = copies if carried else docs.join(copies, F.col(id_col) == F.col("mix_id"))
    return (rows.repartition("mix_shard")
            .sortWithinPartitions("mix_shard", F.xxhash64("mix_id", "mix_copy", F.lit(seed)))
            .select(*["mix_doc.*"] if carried else [docs[c] for c in docs.columns]))
