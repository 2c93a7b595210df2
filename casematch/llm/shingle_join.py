"""Exact Jaccard join of documents on word shingles, returned as linked groups.

Texts with equal shingle sets are joined once, by a representative. The rest is
a search in rounds:

* *Tiles.* Two sets with Jaccard similarity t share one of their few smallest
  shingle hashes (see ``KEYS``), so documents meet in tiles keyed by those. A
  tile with many rows is cut into bands of similar size and parts of a band.
* *Bitmaps.* Each set is a bitmap of the parities of its hashed shingles. Bits
  that differ between two bitmaps are a lower bound on the difference of the
  sets, so they bound the overlap from above. In a tile, a breadth-first search
  over pairs that the bound allows gives one proposed link per document, never
  all pairs.
* *Exact check.* Proposed links are checked on the sorted shingle arrays of the
  whole texts. Links that hold merge groups; refuted ones are remembered.

Rounds go on until no tile proposes a link between two groups. A tile without a
proposal can't have one later, since groups only merge, so it is left out from then on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import BASE, mix, powers, small_batches, whole_groups, word_hashes
from casematch.operators.graph import connected_components
from casematch.session import ship_package
from casematch.sources.sinks import store

#: Each of the smallest hashes of a union lies in the intersection with probability t or more. With t = 0.75,
#: KEYS of them all miss it with probability 4e-15, and fewer than SHARED of SKETCH hit it with 1e-13:
#: rarer than an error of the hardware. Sets of up to SKETCH shingles are kept whole.
SKETCH, SHARED, KEYS = 64, 19, 24
TILE_ROWS = 4096
FILTER_WORDS = 1 << 19   # 64-bit words of the filter in :func:`likely_among`: at most some 20 MB on every executor


def shingle_sets(text: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each text; with fewer words, of all its words."""
    words, first = word_hashes(text)
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total += words[k:k + len(total)] * powers(n, BASE)[k]
    total = mix(total)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            out.append(np.unique(total[a:b - n + 1]))
        else:  # shorter sequences must differ from every longer one
            out.append(mix(np.array([(words[a:b] * powers(b - a, BASE)).sum() + np.uint64(b - a)], np.uint64))
                       if b > a else words[:0])
    return out


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """One bit per bucket, set when an odd number of hashes falls there; four times as many buckets as hashes at least."""
    bits = max(64, 1 << int(4 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    """Parities over fewer buckets: halves of the bitmap combined until it has ``words`` 64-bit words."""
    while len(bitmap) > words:
        half = len(bitmap) // 2
        bitmap = bitmap[:half] ^ bitmap[half:]
    return bitmap


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            sets = shingle_sets(b.column("text"), n)
            yield pa.RecordBatch.from_pydict({
                "id": b.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array([np.array([s.sum(), np.bitwise_xor.reduce(mix(s)) if len(s) else 0],
                                          np.uint64).tobytes() for s in sets], pa.binary()),
                "sketch": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                "bitmap": pa.array([parity_bitmap(s) if len(s) else b"" for s in sets], pa.binary())})
    return run


def _check(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text_a"):
            links = []
            for x, y in zip(shingle_sets(b.column("text_a"), n), shingle_sets(b.column("text_b"), n)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_pydict({"a": b.column("a"), "b": b.column("b"), "linked": pa.array(links)})
    return run


def _tile_links(ids: np.ndarray, size: np.ndarray, group: np.ndarray, bitmaps: list[bytes],
                refuted: list[list[int] | None], percent: int, tries: int) -> list[tuple[int, int]]:
    """Links between different groups of one tile that the bitmaps allow, found breadth first.

    At most ``tries`` links lead to a group, so their number follows the rows of the tile.
    """
    width = np.array([len(x) // 8 for x in bitmaps])
    folded = {}                           # by width: the bitmaps of all rows that have as many buckets or more
    for w in np.unique(width):
        folded[w] = np.zeros((len(bitmaps), w), np.uint64)
        for i in np.flatnonzero(width >= w):
            folded[w][i] = fold(np.frombuffer(bitmaps[i], np.uint64), w)
    group = np.unique(group, return_inverse=True)[1]
    rows_of = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
    room = np.full(len(rows_of), tries)   # links that may still be proposed to each group
    found = []
    for seed in range(len(rows_of)):
        if room[seed] < tries:
            continue
        room[seed] = 0
        queue = list(rows_of[seed])
        for i in queue:                   # grows meanwhile
            rest = np.flatnonzero((room[group] > 0) & (group != group[i]) & (100 * size >= percent * size[i])
                                  & (percent * size <= 100 * size[i]))
            if not len(rest):
                continue
            common, differ = np.minimum(width[rest], width[i]), np.zeros(len(rest), np.int64)
            for w in {common.min(), common.max()}:   # sizes this close are at most two widths
                at = common == w
                differ[at] = np.bitwise_count(folded[w][rest[at]] ^ folded[w][i]).sum(axis=1, dtype=np.int64)
            total = size[rest] + size[i]
            most = np.minimum((total - differ) // 2, np.minimum(size[rest], size[i]))   # overlap at most
            for j in rest[100 * most >= percent * (total - most)]:
                if room[group[j]] and not (refuted[i] and ids[j] in refuted[i]):
                    found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                    if room[group[j]] == tries:
                        queue.extend(rows_of[group[j]])
                    room[group[j]] -= 1
    return found


def _propose(percent: int, tries: int):
    """Proposed links of all tiles in a partition sorted by tile and id, each with the key of its tile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, "tile"):
            ids, size, group = (rows.column(c).to_numpy() for c in ("id", "n", "grp"))
            bitmaps, refuted = rows.column("bitmap").to_pylist(), rows.column("refuted").to_pylist()
            keys = rows.column("h").to_numpy()
            found = {(keys[a], *link) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1 for link in _tile_links(
                ids[a:b], size[a:b], group[a:b], bitmaps[a:b], refuted[a:b], percent, tries)}
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], ["h", "a", "b"])
    return run


def _tile_keys(across: bool) -> Column:
    """Tiles of a row: one for a small key; for a large one its own part or, ``across``, each pair of parts it is in."""
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3)))
    own = F.struct(band.alias("band"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    pairs = F.flatten(F.transform(F.sequence(band - 1, band + 1), lambda b: F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.array_sort(
            F.array(own, F.struct(b.alias("band"), p.alias("part")))))))
    return F.when(F.col("parts") == 1, F.array(F.array(F.struct(F.lit(0).cast("long").alias("band"),
                                                                F.lit(0).cast("long").alias("part"))))
                  ).otherwise(pairs if across else F.array(F.array(own)))


def _with_marks(rows: DataFrame, ids: DataFrame, how: str) -> tuple[DataFrame, Column]:
    """``rows`` joined with a filter of bounded size, and whether it lists their id: true for all ``ids`` and a few others."""
    word = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS)).alias("filter_word")
    bit = F.shiftrightunsigned(F.xxhash64("id"), 58).cast("int")
    marks = ids.select(word, bit.alias("bit")).groupBy("filter_word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return rows.select("*", word).join(F.broadcast(marks), "filter_word", how), F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose id is in ``ids``, and a few others: a filter of bounded size, so that ``rows`` need no shuffle.

    Both tables have the column id.
    """
    marked, listed = _with_marks(rows, ids, "inner")
    return marked.where(listed).select(*[rows[c] for c in rows.columns])


def rows_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose id is in ``ids``; few others are moved."""
    # An inner join: Spark would run a semi join before the filter and move all rows.
    return likely_among(rows, ids).join(ids.select("id").distinct(), "id").select(*rows.columns)


def rows_without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose id is not in ``ids``; only those in ``ids`` and a few others are moved."""
    marked, listed = _with_marks(rows, ids, "left")
    # An outer join: Spark would run an anti join before the filter and move all rows.
    known = ids.select("id", F.lit(True).alias("known")).distinct()
    others = likely_among(rows, ids).join(known, "id", "left").where("known is null")
    return marked.where(~listed).select(*rows.columns).unionByName(others.select(*rows.columns))


def linked_groups(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Groups of documents connected by Jaccard similarity of ``percent`` or more on n-word shingles.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the
    smallest id reachable by links, its own included). Words are compared with
    A-Z lower-cased. A null or empty text has no shingles and stays alone, and
    so does a row without an id. ``percent`` must be 75 or more.
    """
    if percent < 75:
        raise ValueError("the sketch sizes hold for 75 percent or more")
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = store(source.mapInArrow(_signatures(n), "id long, n long, key binary, sketch array<long>, bitmap binary"),
                 "signatures")
    full = rows.where((F.col("n") > 0) & F.col("id").isNotNull())
    reps = store(full.groupBy("key", "n").agg(F.min("id").alias("rep")), "representatives")
    copies = store(full.select("id").join(reps.select(F.col("rep").alias("id")), "id", "left_anti"), "copies")

    # Keep representatives enough of whose sketch occurs elsewhere; others can have no link.
    hashes = rows_without(full.select("id", "sketch"), copies).select("id", F.posexplode("sketch").alias("nth", "h")).select(
        "id", (F.col("nth") < KEYS).alias("key"), "h")
    shared = store(hashes.groupBy("h").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("h"), "shared")
    hashes = store(hashes.join(shared, "h"), "hashes")
    need = F.when(F.col("n") <= SKETCH, F.least(F.ceil(F.col("n") * percent / 100), F.lit(SHARED))).otherwise(SHARED)
    common = hashes.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    enough = store(full.select("id", "n").join(common, "id").where(F.col("c") >= need).select("id"), "enough")
    able = store(rows_among(full.select("id", "n", "bitmap"), enough), "able")
    keys = store(hashes.where("key").select("h", "id").join(able.select("id"), "id"), "keys")
    texts = store(likely_among(source, able), "texts")

    # Only tiles cut into parts need the later pass over pairs of parts.
    cut = not keys.groupBy("h").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > TILE_ROWS).isEmpty()
    groups, links, refuted, across = able.select("id", F.col("id").alias("grp")), None, None, False
    tries, live, members = 1, keys, able   # keys whose tiles may still propose links, and the documents in them
    while True:
        state = members.join(groups, "id")
        state = (state.join(refuted.groupBy(F.col("a").alias("id")).agg(F.collect_set("b").alias("refuted")), "id", "left")
                 if refuted is not None else state.withColumn("refuted", F.lit(None).cast("array<long>")))
        # Only keys shared by several groups matter, and of keys with the same documents one is enough.
        mixed = (live.join(groups, "id").groupBy("h")
                 .agg(F.count(F.lit(1)).alias("c"), F.min("grp").alias("g1"), F.max("grp").alias("g2"),
                      F.bit_xor(F.xxhash64("id")).alias("x"), F.sum(F.xxhash64("id", F.lit(1)) % (1 << 31)).alias("y"))
                 .where("g1 < g2").groupBy("c", "x", "y").agg(F.min("h").alias("h"))
                 .select("h", F.ceil(F.col("c") / TILE_ROWS).alias("parts")))
        tiles = (live.join(mixed, "h").join(state, "id").withColumn("tile", F.explode(_tile_keys(across)))
                 .select(F.xxhash64("h", "tile").alias("tile"), "h", "id", "n", "grp", "bitmap", "refuted"))
        proposed = store(tiles.repartition("tile").sortWithinPartitions("tile", "id")
                         .mapInArrow(_propose(percent, tries), "h long, a long, b long"), "proposed")
        if proposed.isEmpty():
            if across or not cut:
                break
            across, live, members = True, keys, able
            continue
        live = store(keys.join(proposed.select("h").distinct(), "h"), "live")
        members = likely_among(able, live)
        pairs = proposed.select("a", "b").distinct()
        text_a, text_b = (likely_among(texts, pairs.select(F.col(end).alias("id"))).select(
            F.col("id").alias(end), F.col("text").alias(f"text_{end}")) for end in ("a", "b"))
        checked = store(pairs.join(text_a, "a").join(text_b, "b").mapInArrow(
            _check(n, percent), "a long, b long, linked boolean"), "checked")
        tries *= 8   # after refuted links, propose more at once: few rounds even among many near misses
        both = checked.unionByName(checked.select(F.col("b").alias("a"), F.col("a").alias("b"), "linked"))
        wrong, right = both.where("not linked").select("a", "b"), both.where("linked").select("a", "b")
        refuted = wrong if refuted is None else refuted.unionByName(wrong)
        if right.isEmpty():
            continue
        links = right if links is None else links.unionByName(right)
        labels = connected_components(spark, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        groups = store(able.select("id").join(labels.withColumnRenamed("node", "id"), "id", "left")
                       .select("id", F.coalesce("label", "id").alias("grp")), "groups")

    ends = reps.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    ends = store(ends.select("key", "n", F.coalesce("grp", "rep").alias("component_id")), "components")
    return (rows.select("id", "key", "n").join(ends, ["key", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
