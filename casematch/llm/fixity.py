"""Fixity audit of archive replicas with hash trees.

A replica is a table of archive records (archive, offset, content). Records are
hashed, and hashes of neighbouring records in offset order are hashed together,
``fan_out`` at a time, up to one root per archive. Two replicas are compared from
the roots down: only children of nodes that differ are looked at, so intact
archives cost one comparison each and damage is traced to its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.sources.sinks import store


def warc_record(uri: Column, date: Column, body: Column) -> Column:
    """A WARC/1.0 resource record as bytes: header lines, an empty line, the body, two line ends."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
                    F.lit("\r\nWARC-Date: "), date, F.lit("\r\nWARC-Record-ID: <urn:sha1:"), F.sha1(body),
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def hash_tree(records: DataFrame, range_bytes: int = 1 << 20, fan_out: int = 16) -> DataFrame:
    """archive, level, node, hash for all levels of every archive's tree.

    Level 0 has one node per record, numbered by offset; level 1 one per range
    of ``range_bytes`` offsets; each further level joins ``fan_out`` nodes until
    node 0 covers everything. Hashes cover the places of their parts, so a moved
    or missing record changes them. Null content counts as empty. Records that
    share an archive and offset are hashed together.
    """
    leaf = F.unhex(F.sha2(F.coalesce("content", F.lit(b"")), 256))
    leaves = (records.groupBy("archive", F.col("offset").alias("node"))
              .agg(F.array_sort(F.collect_list(leaf)).alias("parts"))
              .select("archive", F.lit(0).alias("level"), "node",
                      F.unhex(F.sha2(F.array_join(F.transform("parts", F.hex), ""), 256)).alias("hash")))
    levels, below = [store(leaves, "record_hashes")], None
    width = range_bytes
    while below is None or not below.where("node > 0").isEmpty():
        below = levels[-1]
        part = F.concat_ws(":", F.col("node").cast("string"), F.hex("hash"))
        above = (below.groupBy("archive", F.floor(F.col("node") / width).alias("up"))
                 .agg(F.array_join(F.array_sort(F.collect_list(part)), " ").alias("parts"))
                 .select("archive", F.lit(len(levels)).alias("level"), F.col("up").alias("node"),
                         F.unhex(F.sha2("parts", 256)).alias("hash")))
        levels.append(store(above, f"level_{len(levels)}"))
        below, width = levels[-1], fan_out
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return tree


def differing_records(ours: DataFrame, theirs: DataFrame, range_bytes: int = 1 << 20, fan_out: int = 16) -> DataFrame:
    """archive, offset, state of every record in which two replicas' trees differ.

    state is ``changed``, ``missing`` (only in ``ours``) or ``extra`` (only in
    ``theirs``). Trees of equal replicas give no rows after one comparison of
    roots. Both trees must have been made with the same widths.
    """
    top = max(t.agg(F.max("level")).first()[0] or 0 for t in (ours, theirs))
    suspects = None
    for level in range(top, -1, -1):
        a, b = (t.where(F.col("level") == level).select(
            F.col("archive"), "node", F.col("hash").alias(name)) for t, name in ((ours, "a"), (theirs, "b")))
        if suspects is not None:
            up = F.floor(F.col("node") / (range_bytes if level == 0 else fan_out))
            a, b = (t.join(suspects, (t["archive"].eqNullSafe(suspects["up_archive"])) & (up == suspects["up"]),
                           "left_semi") for t in (a, b))
        b = b.select(F.col("archive").alias("b_archive"), F.col("node").alias("b_node"), "b")
        found = (a.join(b, F.col("archive").eqNullSafe(F.col("b_archive")) & (F.col("node") == F.col("b_node")), "full")
                 .where(~F.col("a").eqNullSafe(F.col("b")))
                 .select(F.when(F.col("a").isNull(), F.col("b_archive")).otherwise(F.col("archive")).alias("archive"),
                         F.coalesce("node", "b_node").alias("node"),
                         F.when(F.col("a").isNull(), "extra").when(F.col("b").isNull(), "missing")
                         .otherwise("changed").alias("state")))
        found = store(found, "differing")
        suspects = found.select(F.col("archive").alias("up_archive"), F.col("node").alias("up"))
    return found.select("archive", F.col("node").alias("offset"), "state")
