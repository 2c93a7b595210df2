"""Made-up stand-ins for the remote services, used only by tests.

They answer through the ``fetcher`` hook, so no server, socket or network is
involved. All rows are invented.
"""

import json
import re
from urllib.parse import parse_qs, urlparse

N_ROWS = 23


def _rows():
    return [{"cartodb_id": i, "opa_account_num": f"{i % 7:09d}", "casecreateddate": f"2025-01-{1 + i % 28:02d}T00:00:00Z"}
            for i in range(N_ROWS, 0, -1)]


def sql_service(url, timeout, options):
    """Answers count and LIMIT/OFFSET page queries over N_ROWS rows in key order."""
    sql = parse_qs(urlparse(url).query)["q"][0]
    if "count(*)" in sql:
        return 200, json.dumps({"rows": [{"n": int(options.get("counted", N_ROWS))}]})
    limit, offset = map(int, re.search(r"LIMIT (\d+) OFFSET (\d+)", sql).groups())
    if options.get("fail_offset") and int(options["fail_offset"]) == offset:
        return 503, "<html>busy</html>"
    rows = sorted(_rows(), key=lambda r: r["cartodb_id"])[offset:offset + min(limit, int(options.get("most", limit)))]
    return 200, json.dumps({"rows": rows, "time": 0.01, "fields": {}, "total_rows": len(rows)})


def address_service(url, timeout, options):
    """Known addresses answer with a parcel; 'BAD' raises; others 404."""
    address = url.rsplit("/", 1)[-1]
    if "BAD" in address:
        raise TimeoutError("made-up timeout")
    if address.startswith("1%20"):
        return 200, json.dumps({"features": [{"properties": {"opa_account_num": "000000001"}}]})
    return 404, json.dumps({"status": 404, "error": "Not Found"})
