"""The standard inputs of the jobs, read from one folder.

``JobInputs`` reads each raw table with its declared schema and derives the
loaded tables from them. The derived tables that several plans reuse (the
loaded requests and violations and the enriched cache) are stored in the
shared folder the first time they are used, so each raw table is scanned
and deduplicated once per query, and the lineage of later steps starts at a
stored table rather than at the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casematch.operators import enrich, loads, temporal
from casematch.sources.sinks import store
from casematch.sources.tables import read_table

# Default clock of the reference run: the moment the published report was made.
DEFAULT_AS_OF = datetime(2026, 1, 14, 1, 56, 7)


@dataclass
class JobInputs:
    spark: SparkSession
    folder: str
    start: datetime = loads.DEFAULT_START
    end: datetime = loads.DEFAULT_END
    agency: str = loads.DEFAULT_AGENCY
    as_of: datetime = DEFAULT_AS_OF
    bucket_seconds: int = temporal.DEFAULT_BUCKET_SECONDS
    materialize: bool = True
    _extra: dict = field(default_factory=dict)

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once to the shared folder and read it from there."""
        if not self.materialize:
            return df
        return store(df, name)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw_requests(self) -> DataFrame:
        return self.raw("service_requests")

    @cached_property
    def raw_violations(self) -> DataFrame:
        return self.raw("code_violations")

    @cached_property
    def lookups(self) -> DataFrame:
        return self.raw("address_lookups")

    @cached_property
    def cache(self) -> DataFrame:
        return self.raw("address_cache")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.raw("counts_snapshot")

    @cached_property
    def pages(self) -> DataFrame:
        return self.raw("feed_pages")

    @cached_property
    def requests(self) -> DataFrame:
        """First-wins request table."""
        return self._stored(loads.load_requests(self.raw_requests, self.start, self.end, self.agency), "requests")

    @cached_property
    def violations(self) -> DataFrame:
        """First-wins violation table."""
        return self._stored(loads.load_violations(self.raw_violations, self.start, self.end), "violations")

    @cached_property
    def enriched_cache(self) -> DataFrame:
        """The cache after resolving every pending address from the call log."""
        return self._stored(enrich.enrich_cache(self.requests, self.cache, self.lookups, self.as_of), "cache")

    @cached_property
    def with_parcel(self) -> DataFrame:
        return enrich.attach_parcel(self.requests, self.enriched_cache)

    @cached_property
    def counts(self) -> DataFrame:
        """Fresh later-violation counts per resolved request."""
        return temporal.count_later_violations(self.with_parcel, self.violations, self.bucket_seconds)
