"""Raw response pages of the SQL-over-HTTP source, kept as fetched.

A fetch reads pages at offsets 0, limit, 2*limit, ... and ends with a page
whose ``rows`` array is empty. Failed attempts are retried, so one offset may
have several attempts. Unpacking uses, per offset, the highest attempt that
answered 200, stops at the first empty page and fails when a page before it
has no good attempt, so a gap never loads as a silent loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REQUEST_ROW = "service_request_id: string, status: string, address: string, requested_datetime: string"
VIOLATION_ROW = "cartodb_id: bigint, opa_account_num: string, casecreateddate: string"

SOURCE_ROWS = {"public_cases_fc": REQUEST_ROW, "violations": VIOLATION_ROW}
SOURCE_KEYS = {"public_cases_fc": "service_request_id", "violations": "cartodb_id"}


class IncompleteFetch(RuntimeError):
    """A page before the end of a fetch has no successful attempt, or one that cannot be read."""


def _rows_schema(row_ddl: str) -> StructType:
    return StructType.fromDDL(f"rows array<struct<{row_ddl}>>")


def best_attempts(pages: DataFrame) -> DataFrame:
    """Per (fetch_id, page_offset): the highest attempt that answered 200."""
    ok = pages.where(F.col("http_status") == 200)
    return (ok.groupBy("fetch_id", "page_offset")
            .agg(F.max_by(F.struct("attempt", "page_limit", "source", "body"), "attempt").alias("p"))
            .select("fetch_id", "page_offset", "p.*"))


def unpack_pages(pages: DataFrame, source: str) -> DataFrame:
    """Every row of every good page of ``source``, with page bookkeeping.

    Columns: fetch_id, page_offset, page_limit, n_rows, pos (null for an empty
    page) and the row fields.
    """
    return parsed_pages(pages, source).select("fetch_id", "page_offset", "page_limit", "n_rows",
                                              F.posexplode_outer("rows")).select(
        "fetch_id", "page_offset", "page_limit", "n_rows", "pos", "col.*")


def parsed_pages(pages: DataFrame, source: str) -> DataFrame:
    """One row per good page of ``source`` with its array ``rows``.

    n_rows is -1 for a page that cannot be loaded: its body does not parse, or
    a row has no readable key.
    """
    schema = _rows_schema(SOURCE_ROWS[source])
    good = best_attempts(pages.where(F.col("source") == source))
    parsed = good.select("fetch_id", "page_offset", "page_limit",
                         F.from_json("body", schema, {"mode": "PERMISSIVE"})["rows"].alias("rows"))
    readable = F.forall("rows", lambda r: r[SOURCE_KEYS[source]].isNotNull())
    return parsed.withColumn("n_rows", F.when(readable, F.size("rows")).otherwise(F.lit(-1)))


def checked_fetches(pages: DataFrame, source: str) -> DataFrame:
    """fetch_id, end_offset and first_read (the time of its first page) of every fetch of ``source``.

    Raises :class:`IncompleteFetch` when one of them cannot be loaded whole, so
    that a caller which writes afterwards writes nothing of a broken feed. One
    row per fetch run comes to the Spark driver, never page contents.
    """
    first_read = pages.where(F.col("source") == source).groupBy("fetch_id").agg(F.min("fetched_at").alias("first_read"))
    fetches = fetch_bounds(parsed_pages(pages, source), pages, source).join(first_read, "fetch_id").select(
        "fetch_id", "end_offset", "first_read", "loadable")
    found = fetches.toArrow()
    for fetch_id, loadable in zip(found.column("fetch_id").to_pylist(), found.column("loadable").to_pylist()):
        if not loadable:
            raise IncompleteFetch(f"fetch {fetch_id} of {source} has a missing or unreadable page")
    return pages.sparkSession.createDataFrame(found, fetches.schema)


def fetch_bounds(unpacked: DataFrame, pages: DataFrame, source: str) -> DataFrame:
    """Per fetch: the offset of the first empty page and whether the fetch is usable.

    ``end_offset`` is null when no empty page exists; then every good page is
    used. ``complete``: an end page exists and every offset below it has a
    200 attempt. ``loadable``: complete, and every one of those bodies parses;
    a fetch cut short is not loadable.
    """
    per_page = unpacked.select("fetch_id", "page_offset", "n_rows").distinct()
    ends = (per_page.where(F.col("n_rows") == 0).groupBy("fetch_id")
            .agg(F.min("page_offset").alias("end_offset")))
    limits = (pages.where(F.col("source") == source)
              .groupBy("fetch_id").agg(F.min("page_limit").alias("limit")))
    j = per_page.join(ends, "fetch_id", "left")
    below = j.where(F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset")))
    counted = below.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("good_pages"),
        F.max("page_offset").alias("last_offset"),
        F.count_if(F.col("n_rows") < 0).alias("bad_pages"))
    b = limits.join(ends, "fetch_id", "left").join(counted, "fetch_id", "left")
    span = F.coalesce(F.col("end_offset"), F.col("last_offset") + F.col("limit"), F.lit(0))
    no_gap = F.coalesce(F.col("good_pages"), F.lit(0)) * F.col("limit") == span
    return b.select("fetch_id", "end_offset",
                    (no_gap & F.col("end_offset").isNotNull()).alias("complete"),
                    (no_gap & F.col("end_offset").isNotNull() & (F.coalesce(F.col("bad_pages"), F.lit(0)) == 0)).alias("loadable"))


def used_rows(unpacked: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of the pages before each fetch's first empty page."""
    return (unpacked.join(bounds, "fetch_id")
            .where(F.col("pos").isNotNull()
                   & (F.col("end_offset").isNull() | (F.col("page_offset") < F.col("end_offset")))))


def feed_page_audit(pages: DataFrame) -> DataFrame:
    """Per fetch: pages, failed attempts, rows used, distinct keys, completeness."""
    out = []
    for source, key in SOURCE_KEYS.items():
        src = pages.where(F.col("source") == source)
        unpacked = unpack_pages(pages, source)
        bounds = fetch_bounds(unpacked, pages, source)
        rows = used_rows(unpacked, bounds).groupBy("fetch_id").agg(
            F.count(F.lit(1)).alias("row_total"), F.count_distinct(key).alias("distinct_keys"))
        meta = src.groupBy("fetch_id").agg(
            F.first("source").alias("source"),
            F.count_distinct("page_offset").alias("pages"),
            F.count_if(F.col("http_status").isNull() | (F.col("http_status") != 200)).alias("failed_attempts"))
        out.append(meta.join(rows, "fetch_id", "left").join(bounds, "fetch_id", "left").select(
            "fetch_id", "source", F.col("pages").cast("long"), F.col("failed_attempts").cast("long"),
            F.coalesce("row_total", F.lit(0)).cast("long").alias("row_total"),
            F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
            F.coalesce("complete", F.lit(False)).alias("complete")))
    return out[0].unionByName(out[1])
