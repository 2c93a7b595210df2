"""casematch: what happened after a service request was filed, as Spark jobs.

The package loads raw request and code-violation records idempotently by key,
resolves request addresses to property parcels through an incremental cache,
counts the violations that follow each request on the same parcel and
summarises the outcome as counts, shares and a text report.

Layout:
  functions/  column expressions (time parsing, lookup bodies, URLs, report text)
  sources/    readers and writers (raw tables, page bodies, HTTP pages, table sinks)
  operators/  DataFrame -> DataFrame operators (loads, enrichment, temporal joins,
              summaries, audits, sketches, graph grouping)
  plans/      composed jobs and named queries over a folder of input tables
  streaming/  Structured Streaming versions of the loads and counts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
