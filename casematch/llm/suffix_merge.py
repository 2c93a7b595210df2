"""Remove byte strings that occur more than once in a corpus, with merged Burrows-Wheeler transforms.

1. *Anchors.* Of all 100-byte grams in a window of ``length`` bytes the one with
   the smallest hash is its anchor. Equal windows have equal anchors, so windows
   whose anchor is unique cannot be repeated. All windows with one anchor form a
   segment of text. Segments that occur twice as a whole are repeats.
2. *Transforms.* The other segments of shared anchors meet by anchor (with half
   of the rest of the window). In a task they form shards with a transform each.
3. *Merge.* The shards' transforms are merged by refining their interleave: one
   stable pass over the merged symbols sorts the suffixes by two more bytes, and
   never sorts a shard again. Borders between blocks of equal prefixes are carried
   along, and a block of one suffix is settled and left out of later passes. The
   blocks left after ``length`` passes are the repeats.

A passage that very many texts share puts a segment of each under one key. Keys
with more than ``KEY_BYTES`` are not merged in one task: the hashes of their
windows are counted, which spreads them and finds the same repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import mix, prefix_hash, small_batches, span_hash, text_bytes, whole_groups
from casematch.session import ship_package
from casematch.sources.sinks import store

PIECE = 1 << 18        # bytes of text searched for segments at once
SHARD = 1 << 15        # bytes of text in one transform
MERGED = 1 << 17       # bytes of text merged at once; segments that can match are never parted
PACKED = 7             # symbols of 9 bits that fit a signed 64-bit number
KEY_BYTES = 1 << 20    # bytes of the segments of one key that a task merges at most


def find_segments(data: np.ndarray, rows: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Segments of a batch of texts: row, start and end of the bytes, anchor place, anchor hash, hash of the whole."""
    gram = length // 2
    span = length - gram + 1                       # grams in a window
    n = len(data) - gram + 1
    if n < span:
        return {c: np.empty(0, np.int64) for c in ("row", "start", "end", "at", "anchor", "whole")}
    prefix = prefix_hash(data)
    place = np.arange(n)
    hashes = span_hash(prefix, place, place + gram)
    # Smallest hash in every run of grams, by running minima within blocks from both sides; ties go left.
    value = np.full(-(-n // span) * span, ~np.uint64(0))
    value[:n] = (hashes & ~np.uint64(0xFFFFFFFF)) | place.astype(np.uint64)
    blocks = value.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - span + 1)
    row = np.searchsorted(rows, starts, "right") - 1
    inside = starts + length <= rows[row + 1]
    starts, row = starts[inside], row[inside]
    anchor = (np.minimum(back[starts], ahead[starts + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(row) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    start, end, at = starts[first], starts[last] + length, anchor[first]
    whole = mix(span_hash(prefix, start, end) ^ (at - start).astype(np.uint64))
    return {"row": row[first], "start": start - rows[row[first]], "end": end - rows[row[first]],
            "at": at - rows[row[first]], "anchor": hashes[at].view(np.int64), "whole": whole.view(np.int64)}


def _segments(length: int, full: bool):
    """Segments of every text; a text longer than PIECE is read in pieces that share ``length`` - 1 bytes.

    A border between pieces parts a segment, but every window still lies in exactly one segment.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text", PIECE):
            data, rows = text_bytes(b.column("text"))
            for a in range(0, len(data) if b.num_rows == 1 else 1, PIECE):
                piece = data[a:a + PIECE + length - 1] if b.num_rows == 1 else data
                s = find_segments(piece, np.minimum(rows, len(piece)), length)
                row = s.pop("row")
                yield pa.RecordBatch.from_pydict({"anchor": s["anchor"]} if not full else {
                    "id": b.column("id").take(pa.array(row)), **s, **{c: s[c] + a for c in ("start", "end", "at")}})
    return run


def transform(texts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and Burrows-Wheeler transform of all rotations of the texts, each closed by a byte 0.

    ``texts`` holds bytes plus 1 (UTF-8 has no byte 255) and the closing 0s, ``ends`` the place after each 0.
    """
    n = len(texts)
    begins = np.concatenate([[0], ends[:-1]])
    after_one = np.arange(1, n + 1)
    after_one[ends - 1] = begins
    after = after_one
    before = np.arange(-1, n - 1)
    before[begins] = ends - 1
    pair, size, longest = texts.astype(np.int64), 1, int((ends - begins).max())
    for _ in range(PACKED - 1):                    # the first symbols of a rotation in one number
        pair, size = (pair << 9) | texts[after], size + 1
        after = after_one[after]
    while True:                                    # each pass doubles the length that ranks compare
        order = np.argsort(pair)
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        if size >= longest or rank[order[-1]] == n - 1:
            break
        pair = rank * n + rank[after]
        after, size = after[after], 2 * size
    order = np.argsort(rank, kind="stable")
    return order, texts[before[order]]


def merge_transforms(shards: list[np.ndarray], depth: int) -> np.ndarray:
    """Suffixes of the shards whose first ``depth`` symbols begin another suffix too, in merged order.

    A suffix is named by its place in the shards' orders, one shard after the other. A block of equal prefixes with one
    suffix is settled: no longer prefix that ends in it can repeat, so later passes leave it out. So are prefixes that
    run over the end of a text.
    """
    symbols = np.concatenate(shards)
    longer = np.empty(len(symbols), np.int32)      # the suffix that begins one symbol earlier
    begin = 0
    for shard in shards:
        longer[begin + np.argsort(shard, kind="stable")] = np.arange(begin, begin + len(shard), dtype=np.int32)
        begin += len(shard)
    single = symbols.astype(np.uint16)
    double = np.where((symbols > 0) & (symbols[longer] > 0), single[longer] << 8 | single, 0).astype(np.uint16)
    merged = np.arange(len(symbols), dtype=np.int32)
    border = merged == 0
    for before, longer in [(double, longer[longer])] * (depth // 2) + [(single, longer)] * (depth % 2):
        symbol = before[merged]
        order = np.argsort(symbol, kind="stable")[np.count_nonzero(symbol == 0):]
        block = np.cumsum(border, dtype=np.int32)[order]
        symbol = symbol[order]
        border = np.ones(len(order), bool)
        border[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        open_ = ~border
        open_[:-1] |= ~border[1:]
        merged, border = longer[merged[order[open_]]], border[open_]
    return merged


def repeated_starts(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start) of every string of ``length`` bytes that starts at two places of the segments."""
    sizes = np.array([len(s) for s in segments])
    shard_of = np.cumsum(sizes) // SHARD
    orders, shards, owner, offset = [], [], [], []
    for shard in np.unique(shard_of):
        members = np.flatnonzero(shard_of == shard)
        ends = np.cumsum(sizes[members] + 1)
        text = np.zeros(ends[-1], np.uint8)
        inner = np.ones(len(text), bool)
        inner[ends - 1] = False
        text[inner] = np.frombuffer(b"".join(segments[i] for i in members), np.uint8) + 1
        order, bwt = transform(text, ends)
        orders.append(order)
        shards.append(bwt)
        owner.append(np.repeat(members, sizes[members] + 1)[order])
        offset.append((np.arange(len(text)) - np.repeat(ends - sizes[members] - 1, sizes[members] + 1))[order])
    twice = merge_transforms(shards, length)
    return np.concatenate(owner)[twice], np.concatenate(offset)[twice]


def _cut(length: int):
    """Bytes of the wanted segments of each text, once per side on which a window can reach beyond the anchor.

    Each side gets only the windows that hold its core.
    """
    gram, half = length // 2, length // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            out = []
            for doc, text, wanted in zip(*(b.column(c).to_pylist() for c in ("id", "text", "wanted"))):
                data = text.encode()
                for s in wanted:
                    a, z, at = s["start"], s["end"], s["at"]
                    if at - a >= half:
                        out.append((0, data[at - half:at + gram], doc, a, data[a:min(z, at - half + length)]))
                    if z - at >= gram + half:
                        first = max(a, at + gram + half - length)
                        out.append((1, data[at:at + gram + half], doc, first, data[first:z]))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.binary()))], ["side", "core", "id", "start", "bytes"])
    return run


def _ranges(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Ranges of texts covered by repeated strings of some segments of one side."""
    start, ids = (rows.column(c).to_numpy() for c in ("start", "id"))
    who, where = repeated_starts(rows.column("bytes").to_pylist(), length)
    order = np.lexsort((where, who))
    who, where = who[order], where[order]
    new = np.append(True, (np.diff(who) != 0) | (np.diff(where) > length))[:len(who)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(who))[:len(first)] - 1
    begin = start[who[first]]
    return pa.RecordBatch.from_pydict({"id": ids[who[first]], "a": begin + where[first],
                                       "b": begin + where[last] + length})


def _repeats(length: int):
    """Repeated ranges of texts, from segments sorted by side and key; a merge takes whole keys of one side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges in whole_groups(batches, "key"):
            size = np.append(0, np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy()))
            side = rows.column("side").to_numpy()
            start = 0
            for a, b in zip(edges[:-1], edges[1:]):
                if a > start and (size[b] - size[start] > MERGED or side[a] != side[start]):
                    yield _ranges(rows.slice(start, a - start), length)
                    start = a
            if start < len(side):
                yield _ranges(rows.slice(start), length)
    return run


def _windows(length: int):
    """Hash and start of every window of the segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "bytes", 1 << 18):
            size = pc.binary_length(b.column("bytes")).to_numpy()
            prefix = prefix_hash(np.frombuffer(b"".join(b.column("bytes").to_pylist()), np.uint8))
            n = size - length + 1
            row = np.repeat(np.arange(len(n)), n)
            where = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = (np.cumsum(size) - size)[row] + where
            yield pa.RecordBatch.from_pydict({
                "side": b.column("side").take(pa.array(row)), "window": span_hash(prefix, at, at + length).view(np.int64),
                "id": b.column("id").take(pa.array(row)), "a": b.column("start").to_numpy()[row] + where})
    return run


def split_keys(cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Segments whose key occurs again: those of keys that one task can merge, and those of larger keys."""
    meeting = store(cuts.groupBy("side", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("bytes")).alias("size")).where("n > 1"), "meeting")
    large = F.col("size") > KEY_BYTES
    return (cuts.join(meeting.where(~large).select("side", "key"), ["side", "key"]),
            cuts.join(F.broadcast(meeting.where(large).select("side", "key")), ["side", "key"]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in small_batches(batches, "text"):
        kept, removed, spans = [], [], []
        for text, found in zip(b.column("text").to_pylist(), b.column("ranges").to_pylist()):
            data, parts, at, runs = (text or "").encode(), [], 0, 0
            for r in sorted(found or [], key=lambda r: r["a"]):
                if r["a"] > at or not runs:
                    parts.append(data[at:r["a"]])
                    runs += 1
                at = max(at, r["b"])
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(runs)
        yield pa.RecordBatch.from_pydict({
            "id": b.column("id"), "n_bytes": pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            "kept_bytes": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns one row per input row: ``id_col``, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept_bytes. Strings never cross texts, may overlap
    and are judged on the input. A null text is empty. Ids must be unique; rows
    without an id stay whole and are not compared.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = rows.where("id is not null and octet_length(text) >= " + str(length))
    shared = store(known.mapInArrow(_segments(length, False), "anchor long").groupBy("anchor")
                   .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared_anchors")
    segments = store(known.mapInArrow(_segments(length, True),
                                      "id long, start long, end long, at long, anchor long, whole long")
                     .join(shared, "anchor"), "segments")
    kinds = store(segments.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "end", "at")).alias("one")), "segment_kinds")
    copied = segments.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "id", F.col("start").alias("a"), F.col("end").alias("b"))

    # Segments that occur once are compared with all other kinds of their anchor.
    open_anchors = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where(
        "kinds > 1 and least = 1").select("anchor")
    wanted = kinds.join(open_anchors, "anchor").groupBy("one.id").agg(
        F.collect_list(F.struct("one.start", "one.end", "one.at")).alias("wanted"))
    cuts = store(known.join(wanted, "id").mapInArrow(
        _cut(length), "side int, core binary, id long, start long, bytes binary")
        .select("side", F.xxhash64("side", "core").alias("key"), "id", "start", "bytes"), "cuts")
    merged, spread = split_keys(cuts)
    partly = (merged.repartition("side", "key").sortWithinPartitions("side", "key")
              .select("side", "key", "id", "start", "bytes").mapInArrow(_repeats(length), "id long, a long, b long"))
    windows = spread.select("side", "id", "start", "bytes").mapInArrow(
        _windows(length), "side int, window long, id long, a long")
    again = windows.groupBy("side", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("side", "window")
    common = windows.join(again, ["side", "window"]).select("id", "a", (F.col("a") + length).alias("b"))
    ranges = (copied.unionByName(partly).unionByName(common).groupBy("id")
              .agg(F.collect_list(F.struct("a", "b")).alias("ranges")))
    return (rows.join(store(ranges, "ranges"), "id", "left")
            .mapInArrow(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
            .withColumnRenamed("id", id_col))
