"""Column expressions: event-time parsing, lookup bodies, URLs and report text."""

from casematch.functions.lookup import (candidate_parcels, lookup_parcel,
                                        lookup_status, parsed_lookup)
from casematch.functions.text import (fold_address, format_count, format_share,
                                      safe_percent, strip_remark, strip_unit)
from casematch.functions.times import (is_valid_event_time, parse_event_time,
                                       utc_date, utc_month)
from casematch.functions.urls import lookup_url, percent_encode

__all__ = [
    "candidate_parcels", "lookup_parcel", "lookup_status", "parsed_lookup",
    "fold_address", "format_count", "format_share", "safe_percent", "strip_remark", "strip_unit",
    "is_valid_event_time", "parse_event_time", "utc_date", "utc_month",
    "lookup_url", "percent_encode",
]
