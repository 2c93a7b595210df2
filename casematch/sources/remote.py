"""Paged reads from a SQL-over-HTTP service as a Spark data source.

The service answers ``GET <url>?q=<SQL>`` with ``{"rows": [...]}``. The
reader asks once for the row count (unless ``total_rows`` is given), plans
one partition per page of ``page_size`` rows in key order, and fetches the
pages on the executors. Ordering by the key makes the pages disjoint and
complete. A short answer is followed up until its part is full or an answer is
empty, and the last partition reads on to the end, so neither a service that
answers with fewer rows than asked for nor rows added since the count are
missed. Simple comparisons on the read columns are pushed into the remote
WHERE clause; any other filter stays in Spark. A page that does not answer
200 fails its task, so Spark's task retries re-fetch it.

Usage::

    register(spark)
    df = (spark.read.format("casematch_sqlhttp").schema(schema)
          .option("url", "https://host/api/v2/sql").option("table", "violations")
          .option("key", "cartodb_id").load())

Option ``fetcher`` names a ``module:function`` taking (url, timeout, options)
and returning (status, body); the default uses ``urllib``.
"""

from __future__ import annotations

import importlib
import json
import math
from datetime import datetime
from urllib.parse import quote

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, IsNotNull, IsNull,
                                    LessThan, LessThanOrEqual)
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructType, TimestampType)

FORMAT_NAME = "casematch_sqlhttp"
DEFAULT_PAGE_SIZE = 10000


class RemoteError(RuntimeError):
    """The service did not answer a page or count request with 200."""


def sql_string(value: str) -> str:
    """A SQL string literal; quotes doubled and '&' written as chr(38), so no
    raw ampersand reaches a URL even if a layer forgets to encode it."""
    parts = [f"'{p.replace(chr(39), chr(39) * 2)}'" for p in value.split("&")]
    return " || chr(38) || ".join(parts)


def sql_value(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, datetime):
        return sql_string(value.strftime("%Y-%m-%dT%H:%M:%SZ"))
    return sql_string(str(value))


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain column name: {name!r}")
    return name


def filter_to_sql(f, columns: set[str]) -> str | None:
    """SQL text for a pushed filter, or None when it cannot be sent."""
    col = f.attribute[0] if len(f.attribute) == 1 else None
    if col not in columns:
        return None
    ops = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
    for cls, op in ops.items():
        if isinstance(f, cls):
            if getattr(f.value, "microsecond", 0):
                return None   # the service compares whole seconds; Spark filters these rows itself
            return f"{_ident(col)} {op} {sql_value(f.value)}"
    if isinstance(f, In):
        return f"{_ident(col)} IN ({', '.join(sql_value(v) for v in f.value)})"
    if isinstance(f, IsNotNull):
        return f"{_ident(col)} IS NOT NULL"
    if isinstance(f, IsNull):
        return f"{_ident(col)} IS NULL"
    return None


def urllib_fetch(url: str, timeout: float, options: dict) -> tuple[int, str]:
    """GET a URL; returns (status, body). Network errors raise."""
    from urllib.error import HTTPError
    from urllib.request import urlopen
    try:
        with urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def load_fetcher(spec: str | None):
    if not spec:
        return urllib_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        return value if isinstance(value, str) else json.dumps(value)
    if isinstance(dtype, (LongType, IntegerType)):
        return int(value)
    if isinstance(dtype, DoubleType):
        return float(value)
    if isinstance(dtype, BooleanType):
        return bool(value)
    if isinstance(dtype, TimestampType):
        return datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return value


class PagePartition(InputPartition):
    """Rows from ``offset`` up to ``end``, or all that follow when it is None."""

    def __init__(self, offset: int, end: int | None):
        super().__init__(offset)
        self.offset = offset
        self.end = end


class SqlHttpReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.options = dict(options)
        self.url = options["url"]
        self.table = _ident(options["table"])
        self.key = _ident(options.get("key", schema.fieldNames()[0]))
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.timeout = float(options.get("timeout", 60))
        self.conditions = [options["where"]] if options.get("where") else []

    def pushFilters(self, filters):
        cols = set(self.schema.fieldNames())
        for f in filters:
            text = filter_to_sql(f, cols)
            if text is None:
                yield f
            else:
                self.conditions.append(text)

    def _where(self) -> str:
        return (" WHERE " + " AND ".join(f"({c})" for c in self.conditions)) if self.conditions else ""

    def page_sql(self, offset: int, limit: int) -> str:
        cols = ", ".join(_ident(c) for c in self.schema.fieldNames())
        return (f"SELECT {cols} FROM {self.table}{self._where()} "
                f"ORDER BY {self.key} LIMIT {limit} OFFSET {offset}")

    def _get(self, sql: str) -> dict:
        fetch = load_fetcher(self.options.get("fetcher"))
        status, body = fetch(f"{self.url}?q={quote(sql, safe='')}", self.timeout, self.options)
        if status != 200:
            raise RemoteError(f"HTTP {status} for {sql[:200]}")
        return json.loads(body)

    def partitions(self):
        total = self.options.get("total_rows")
        if total is None:
            rows = self._get(f"SELECT count(*) AS n FROM {self.table}{self._where()}")["rows"]
            total = rows[0]["n"] if rows else 0
        pages = max(1, math.ceil(int(total) / self.page_size))
        starts = [i * self.page_size for i in range(pages)]
        return [PagePartition(start, end) for start, end in zip(starts, [*starts[1:], None])]

    def read(self, partition: PagePartition):
        fields = self.schema.fields
        at = partition.offset
        while partition.end is None or at < partition.end:
            limit = self.page_size if partition.end is None else partition.end - at
            rows = self._get(self.page_sql(at, limit)).get("rows")
            if rows is None:
                raise RemoteError(f"page at offset {at} has no rows array")
            if not rows:
                return
            for r in rows:
                yield tuple(_convert(r.get(f.name), f.dataType) for f in fields)
            at += len(rows)


class SqlHttpDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        raise ValueError("give the read a schema: spark.read.format(...).schema(...)")

    def reader(self, schema: StructType) -> SqlHttpReader:
        return SqlHttpReader(schema, self.options)


def register(spark) -> None:
    """Register the data source and ship this package to the Python workers."""
    from casematch.session import ship_package
    ship_package(spark)
    # Python data sources only receive filters when this is on.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqlHttpDataSource)


def read_remote(spark, url: str, table: str, schema: StructType, key: str, **options):
    """Paged read of ``table``; extra options as for the data source."""
    register(spark)
    r = spark.read.format(FORMAT_NAME).schema(schema).option("url", url).option("table", table).option("key", key)
    for k, v in options.items():
        if v is not None:
            r = r.option(k, str(v))
    return r.load()
