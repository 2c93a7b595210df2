"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one self-contained query over the input tables registered
as views under their names. The tests run them in DuckDB and compare the
results with the Spark queries. Times are compared as epoch seconds, so the
DuckDB session time zone plays no part.
"""

# A time text is valid only as YYYY-MM-DDTHH:MM:SSZ naming a real UTC instant.
_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
         "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END")

LOADED_REQUESTS_CTE = f"""
req_kept AS (
  SELECT *, {_TIME.format(c='requested_datetime')} AS ts FROM service_requests),
req AS (
  SELECT service_request_id, status, address, ts AS requested_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY fetched_at) AS rn
    FROM req_kept
    WHERE agency_responsible = 'License & Inspections'
      AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01')
  WHERE rn = 1)"""

LOADED_VIOLATIONS_CTE = f"""
vio_kept AS (
  SELECT *, {_TIME.format(c='casecreateddate')} AS ts FROM code_violations),
vio AS (
  SELECT cartodb_id, opa_account_num, ts AS casecreateddate FROM (
    SELECT *, row_number() OVER (PARTITION BY cartodb_id ORDER BY fetched_at) AS rn
    FROM vio_kept WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01')
  WHERE rn = 1)"""

PARSED_LOOKUPS_CTE = """
lk AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM address_lookups),
parsed AS (
  SELECT lookup_id, address, fetched_at,
    CASE
      WHEN http_status IS NULL THEN ['', 'error']
      WHEN http_status = 404 THEN ['', 'not_found']
      WHEN http_status <> 200 THEN ['', 'error']
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN ['', 'error']
      WHEN json_extract(j, '$.features') IS NULL THEN ['', 'not_found']
      WHEN json_type(json_extract(j, '$.features')) <> 'ARRAY' THEN ['', 'error']
      WHEN json_array_length(json_extract(j, '$.features')) = 0 THEN ['', 'not_found']
      WHEN json_type(json_extract(j, '$.features[0]')) <> 'OBJECT' THEN ['', 'not_found']
      WHEN json_extract(j, '$.features[0].properties') IS NULL THEN ['', 'not_found']
      WHEN json_type(json_extract(j, '$.features[0].properties')) = 'NULL' THEN ['', 'error']
      WHEN json_extract(j, '$.features[0].properties.opa_account_num') IS NULL THEN ['', 'not_found']
      WHEN json_type(json_extract(j, '$.features[0].properties.opa_account_num')) = 'NULL' THEN [NULL, 'not_found']
      ELSE [json_extract_string(j, '$.features[0].properties.opa_account_num'), 'ok']
    END AS r
  FROM lk)"""

ENRICHED_CACHE_CTE = LOADED_REQUESTS_CTE + "," + PARSED_LOOKUPS_CTE + """,
pending AS (
  SELECT DISTINCT address FROM req
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)),
latest AS (
  SELECT address, r FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM parsed) WHERE rn = 1),
cache AS (
  SELECT address, opa_account_num FROM address_cache
  UNION ALL
  SELECT p.address, CASE WHEN l.r IS NULL THEN '' ELSE l.r[1] END FROM pending p LEFT JOIN latest l USING (address))"""

COUNTS_CTE = ENRICHED_CACHE_CTE + "," + LOADED_VIOLATIONS_CTE + """,
counts AS (
  SELECT r.service_request_id, c.opa_account_num, COUNT(v.cartodb_id) AS violation_count
  FROM req r JOIN cache c ON r.address = c.address
  LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''
  GROUP BY r.service_request_id, c.opa_account_num)"""

INGEST_REQUESTS_SQL = "WITH " + LOADED_REQUESTS_CTE + "\nSELECT * FROM req"

INGEST_VIOLATIONS_SQL = "WITH " + LOADED_VIOLATIONS_CTE + "\nSELECT * FROM vio"

PARSE_LOOKUP_RESPONSES_SQL = "WITH " + PARSED_LOOKUPS_CTE + """
SELECT lookup_id, address, r[1] AS opa_account_num, r[2] AS lookup_status FROM parsed"""

PENDING_ADDRESSES_SQL = "WITH " + LOADED_REQUESTS_CTE + """
SELECT DISTINCT address FROM req
WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)"""

ENRICH_ADDRESSES_SQL = "WITH " + ENRICHED_CACHE_CTE + """
SELECT address, opa_account_num, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at FROM address_cache
UNION ALL
SELECT c.address, c.opa_account_num, TIMESTAMP '2026-01-14 01:56:07', TIMESTAMP '2026-01-14 01:56:07'
FROM cache c WHERE c.address NOT IN (SELECT address FROM address_cache)"""

MATCH_VIOLATIONS_SQL = "WITH " + COUNTS_CTE + "\nSELECT * FROM counts"

MATERIALIZE_COUNTS_SQL = "WITH " + COUNTS_CTE + """
SELECT s.service_request_id, s.opa_account_num, s.violation_count,
       timezone('UTC', s.created_at) AS created_at, timezone('UTC', s.updated_at) AS updated_at
FROM counts_snapshot s WHERE s.service_request_id NOT IN (SELECT service_request_id FROM counts)
UNION ALL
SELECT service_request_id, opa_account_num, violation_count,
       TIMESTAMP '2026-01-14 01:56:07', TIMESTAMP '2026-01-14 01:56:07' FROM counts"""

OUTCOME_SUMMARY_SQL = "WITH " + COUNTS_CTE + """,
stored AS (
  SELECT service_request_id, violation_count FROM counts_snapshot
  WHERE service_request_id NOT IN (SELECT service_request_id FROM counts)
  UNION ALL SELECT service_request_id, violation_count FROM counts),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status IN ('Open', 'open')) AS o FROM req),
m AS (SELECT COUNT(*) AS n FROM stored WHERE violation_count > 0)
SELECT t.n AS total_requests, m.n AS matched_requests, t.o AS open_requests,
       CASE WHEN t.n > 0 THEN m.n / t.n * 100 ELSE 0.0 END AS pct_matched,
       CASE WHEN t.n > 0 THEN t.o / t.n * 100 ELSE 0.0 END AS pct_open
FROM t, m"""

FIRST_VIOLATION_AFTER_SQL = "WITH " + COUNTS_CTE + """,
resolved AS (
  SELECT r.service_request_id, c.opa_account_num, r.requested_datetime
  FROM req r JOIN cache c ON r.address = c.address
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''),
firsts AS (
  SELECT q.service_request_id, q.opa_account_num, q.requested_datetime,
         arg_min(v.cartodb_id, (v.casecreateddate, v.cartodb_id)) AS first_cartodb_id,
         min(v.casecreateddate) AS first_violation_at
  FROM resolved q LEFT JOIN vio v
    ON v.opa_account_num = q.opa_account_num AND v.casecreateddate > q.requested_datetime
  GROUP BY ALL)
SELECT service_request_id, opa_account_num, first_cartodb_id, first_violation_at,
       CAST(epoch(first_violation_at) - epoch(requested_datetime) AS BIGINT) AS lag_seconds
FROM firsts"""

FOLLOWUPS_WITHIN_DAYS_SQL = "WITH " + COUNTS_CTE + """
SELECT r.service_request_id, c.opa_account_num,
       COUNT(v.cartodb_id) AS followups
FROM req r JOIN cache c ON r.address = c.address
LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
     AND v.casecreateddate <= r.requested_datetime + INTERVAL 30 DAY
WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''
GROUP BY ALL"""

PRIOR_VIOLATIONS_SQL = "WITH " + COUNTS_CTE + """
SELECT r.service_request_id, c.opa_account_num, COUNT(v.cartodb_id) AS prior_count
FROM req r JOIN cache c ON r.address = c.address
LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate <= r.requested_datetime
WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''
GROUP BY ALL"""

REQUESTS_WITH_PARCEL_SQL = "WITH " + ENRICHED_CACHE_CTE + """
SELECT r.service_request_id, r.address, r.requested_datetime, c.opa_account_num
FROM req r JOIN cache c ON r.address = c.address"""

VIOLATIONS_FOR_PARCELS_SQL = "WITH " + COUNTS_CTE + """
SELECT * FROM vio WHERE opa_account_num IN (
  SELECT c.opa_account_num FROM req r JOIN cache c ON r.address = c.address
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> '')"""

REQUEST_OUTCOMES_SQL = "WITH " + COUNTS_CTE + """
SELECT r.service_request_id, r.requested_datetime, r.status, c.opa_account_num, c.violation_count,
       c.violation_count IS NOT NULL AS resolved,
       coalesce(c.violation_count > 0, false) AS matched,
       coalesce(r.status IN ('Open', 'open'), false) AS is_open
FROM req r LEFT JOIN counts c USING (service_request_id)"""

OUTCOME_BY_MONTH_SQL = "WITH " + COUNTS_CTE + """
SELECT CAST(date_trunc('month', r.requested_datetime) AS DATE) AS request_month,
       COUNT(*) AS total_requests,
       COUNT(*) FILTER (WHERE c.violation_count > 0) AS matched_requests,
       COUNT(*) FILTER (WHERE r.status IN ('Open', 'open')) AS open_requests,
       COUNT(*) FILTER (WHERE c.violation_count > 0) / COUNT(*) * 100 AS pct_matched,
       COUNT(*) FILTER (WHERE r.status IN ('Open', 'open')) / COUNT(*) * 100 AS pct_open
FROM req r LEFT JOIN counts c USING (service_request_id)
GROUP BY 1"""

TOP_PARCELS_BY_REQUESTS_SQL = "WITH " + COUNTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, opa_account_num) AS INTEGER) AS position, *
FROM (SELECT opa_account_num, COUNT(*) AS request_count,
             COUNT(*) FILTER (WHERE violation_count > 0) AS matched_requests
      FROM counts GROUP BY 1)
ORDER BY position LIMIT 20"""

PARCEL_HOTSPOTS_SQL = "WITH " + LOADED_VIOLATIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY violation_count DESC, opa_account_num) AS INTEGER) AS position, *
FROM (SELECT opa_account_num, COUNT(*) AS violation_count FROM vio
      WHERE opa_account_num IS NOT NULL AND opa_account_num <> '' GROUP BY 1)
ORDER BY position LIMIT 20"""

CACHE_COVERAGE_SQL = "WITH " + LOADED_REQUESTS_CTE + """,
classes(address_class) AS (VALUES ('resolved'), ('unresolved'), ('pending'), ('no_address')),
j AS (
  SELECT r.address,
    CASE WHEN r.address IS NULL THEN 'no_address'
         WHEN c.address IS NULL THEN 'pending'
         WHEN c.opa_account_num IS NULL OR c.opa_account_num = '' THEN 'unresolved'
         ELSE 'resolved' END AS address_class
  FROM req r LEFT JOIN address_cache c ON r.address = c.address)
SELECT k.address_class, COUNT(j.address_class) AS requests, COUNT(DISTINCT j.address) AS addresses
FROM classes k LEFT JOIN j USING (address_class) GROUP BY 1"""

ADDRESS_PROFILE_SQL = "WITH " + LOADED_REQUESTS_CTE + """
SELECT address, COUNT(*) AS request_count FROM req
WHERE address IS NOT NULL
  AND requested_datetime BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1"""

OPEN_BACKLOG_AGE_SQL = "WITH " + LOADED_REQUESTS_CTE + """,
b(bucket, lo, hi) AS (VALUES ('0-29', 0, 29), ('30-89', 30, 89), ('90-179', 90, 179), ('180+', 180, 1000000000)),
d AS (SELECT floor((epoch(TIMESTAMP '2026-01-14 01:56:07') - epoch(requested_datetime)) / 86400) AS days
      FROM req WHERE status IN ('Open', 'open'))
SELECT b.bucket, COUNT(d.days) AS open_requests FROM b LEFT JOIN d ON d.days BETWEEN b.lo AND b.hi GROUP BY 1"""

LAG_HISTOGRAM_SQL = FIRST_VIOLATION_AFTER_SQL.replace(
    "SELECT service_request_id, opa_account_num, first_cartodb_id, first_violation_at,\n"
    "       CAST(epoch(first_violation_at) - epoch(requested_datetime) AS BIGINT) AS lag_seconds\n"
    "FROM firsts",
    """, lags AS (SELECT CAST(epoch(first_violation_at) - epoch(requested_datetime) AS BIGINT) AS lag_seconds FROM firsts),
b(bucket, lo, hi) AS (VALUES ('0-6', 0, 6), ('7-29', 7, 29), ('30-89', 30, 89), ('90-179', 90, 179), ('180+', 180, 1000000000))
SELECT b.bucket, COUNT(l.lag_seconds) AS requests FROM b LEFT JOIN lags l
  ON floor(l.lag_seconds / 86400) BETWEEN b.lo AND b.hi GROUP BY 1
UNION ALL
SELECT 'none', COUNT(*) FROM lags WHERE lag_seconds IS NULL""").replace("firsts AS (", "firsts AS (", 1)

UNRESOLVED_ADDRESSES_SQL = "WITH " + ENRICHED_CACHE_CTE + """
SELECT c.address, c.opa_account_num AS cached_parcel, COUNT(*) AS request_count
FROM cache c JOIN req r ON r.address = c.address
WHERE c.opa_account_num IS NULL OR c.opa_account_num = ''
GROUP BY 1, 2"""

STATUS_TRANSITIONS_SQL = "WITH " + LOADED_REQUESTS_CTE.replace("WHERE rn = 1)", "WHERE rn >= 1)") + """,
kept AS (
  SELECT DISTINCT service_request_id, fetched_at, status FROM req_kept
  WHERE agency_responsible = 'License & Inspections'
    AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01'),
seq AS (
  SELECT *, lag(status) OVER w AS prev, lag(fetched_at) OVER w AS prev_t
  FROM kept WINDOW w AS (PARTITION BY service_request_id ORDER BY fetched_at))
SELECT service_request_id,
       arg_min_null(status, fetched_at) AS first_status, arg_max_null(status, fetched_at) AS last_status,
       CAST(COUNT(*) FILTER (WHERE prev_t IS NOT NULL AND status IS DISTINCT FROM prev) AS INTEGER) AS changes,
       timezone('UTC', min(fetched_at)) AS first_fetched_at, timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM seq GROUP BY 1 HAVING changes > 0"""

LATE_ARRIVALS_SQL = f"""
WITH firsts AS (
  SELECT service_request_id, arg_min_null(requested_datetime, fetched_at) AS txt, min(fetched_at) AS first_fetched_at
  FROM service_requests GROUP BY 1),
p AS (SELECT *, {_TIME.format(c='txt')} AS ts FROM firsts)
SELECT service_request_id, ts AS requested_datetime, timezone('UTC', first_fetched_at) AS first_fetched_at,
       CAST(floor((epoch(first_fetched_at) - epoch(ts)) / 86400) AS BIGINT) AS delay_days
FROM p WHERE ts IS NOT NULL AND epoch(first_fetched_at) - epoch(ts) > 30 * 86400"""

DUPLICATE_REQUEST_AUDIT_SQL = """
SELECT service_request_id, COUNT(*) AS row_count, COUNT(DISTINCT fetched_at) AS versions,
       COUNT(DISTINCT (status, address, requested_datetime, agency_responsible, service_name, description)) > 1
         AS differing
FROM service_requests GROUP BY 1 HAVING COUNT(*) > 1"""

VIOLATION_CORRECTIONS_SQL = """
SELECT cartodb_id, COUNT(DISTINCT fetched_at) AS versions,
       arg_min_null(opa_account_num, fetched_at) AS first_opa_account_num,
       arg_max_null(opa_account_num, fetched_at) AS last_opa_account_num,
       arg_min_null(casecreateddate, fetched_at) AS first_casecreateddate,
       arg_max_null(casecreateddate, fetched_at) AS last_casecreateddate,
       arg_min_null(violation_code, fetched_at) AS first_violation_code,
       arg_max_null(violation_code, fetched_at) AS last_violation_code
FROM code_violations GROUP BY 1
HAVING COUNT(DISTINCT (opa_account_num, casecreateddate, violation_code)) > 1"""

QUARANTINE_REQUESTS_SQL = f"""
SELECT service_request_id, status, address, requested_datetime, agency_responsible, service_name,
       description, timezone('UTC', fetched_at) AS fetched_at
FROM service_requests WHERE ({_TIME.format(c='requested_datetime')}) IS NULL"""

QUARANTINE_VIOLATIONS_SQL = f"""
SELECT cartodb_id, opa_account_num, casecreateddate, violation_code, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN ({_TIME.format(c='casecreateddate')}) IS NULL THEN 'bad_time'
               ELSE 'bad_parcel' END AS reason
FROM code_violations
WHERE ({_TIME.format(c='casecreateddate')}) IS NULL
   OR opa_account_num IS NULL OR NOT regexp_full_match(opa_account_num, '[0-9]{{9}}')"""

LOOKUP_OUTCOME_SUMMARY_SQL = "WITH " + PARSED_LOOKUPS_CTE + """
SELECT DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS fetch_day,
       r[2] AS lookup_status, COUNT(*) AS calls, COUNT(DISTINCT address) AS addresses
FROM parsed GROUP BY 1, 2"""

REQUESTS_BY_AGENCY_MONTH_SQL = "WITH " + LOADED_REQUESTS_CTE + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY fetched_at) AS rn2
    FROM req_kept WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01') WHERE rn2 = 1)
SELECT agency_responsible, CAST(date_trunc('month', ts) AS DATE) AS request_month, COUNT(*) AS requests
FROM firsts GROUP BY 1, 2"""

VIOLATION_CODE_MIX_SQL = f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cartodb_id ORDER BY fetched_at) AS rn
    FROM (SELECT *, {_TIME.format(c='casecreateddate')} AS ts FROM code_violations)
    WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01') WHERE rn = 1)
SELECT violation_code, COUNT(*) AS violations,
       COUNT(DISTINCT CASE WHEN opa_account_num <> '' THEN opa_account_num END) AS parcels
FROM kept GROUP BY 1"""

OUTCOME_BY_SERVICE_SQL = "WITH " + COUNTS_CTE + """,
svc AS (
  SELECT service_request_id, service_name FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY fetched_at) AS rn2
    FROM req_kept WHERE agency_responsible = 'License & Inspections'
      AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01') WHERE rn2 = 1)
SELECT s.service_name, COUNT(*) AS total_requests,
       COUNT(*) FILTER (WHERE c.violation_count > 0) AS matched_requests,
       COUNT(*) FILTER (WHERE c.violation_count > 0) / COUNT(*) * 100 AS pct_matched
FROM svc s LEFT JOIN counts c USING (service_request_id) GROUP BY 1"""

SNAPSHOT_CHANGES_SQL = "WITH " + COUNTS_CTE + """
SELECT coalesce(o.service_request_id, n.service_request_id) AS service_request_id,
       CASE WHEN o.service_request_id IS NULL THEN 'added'
            WHEN n.service_request_id IS NULL THEN 'kept' ELSE 'changed' END AS change_kind,
       o.opa_account_num AS old_parcel, n.opa_account_num AS new_parcel,
       o.violation_count AS old_count, n.violation_count AS new_count
FROM counts_snapshot o FULL JOIN counts n ON o.service_request_id = n.service_request_id
WHERE o.service_request_id IS NULL OR n.service_request_id IS NULL
   OR o.opa_account_num IS DISTINCT FROM n.opa_account_num
   OR o.violation_count IS DISTINCT FROM n.violation_count"""

RETRY_FAILED_LOOKUPS_SQL = "WITH " + PARSED_LOOKUPS_CTE + """,
newer AS (
  SELECT c.address, p.r, p.fetched_at, p.lookup_id FROM address_cache c
  JOIN parsed p ON p.address = c.address AND epoch(p.fetched_at) > epoch(c.updated_at)
  WHERE c.opa_account_num = ''),
latest AS (
  SELECT address, r FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM newer) WHERE rn = 1 AND r[2] = 'ok')
SELECT c.address,
       CASE WHEN l.address IS NULL THEN c.opa_account_num ELSE l.r[1] END AS opa_account_num,
       CASE WHEN l.address IS NULL THEN timezone('UTC', c.created_at) ELSE TIMESTAMP '2026-01-14 01:56:07' END
         AS created_at,
       CASE WHEN l.address IS NULL THEN timezone('UTC', c.updated_at) ELSE TIMESTAMP '2026-01-14 01:56:07' END
         AS updated_at
FROM address_cache c LEFT JOIN latest l USING (address)"""

CACHE_STALENESS_SQL = "WITH " + PARSED_LOOKUPS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM parsed) WHERE rn = 1)
SELECT c.address, c.opa_account_num AS cached_parcel, l.r[1] AS current_parcel,
       timezone('UTC', c.updated_at) AS cached_at, timezone('UTC', l.fetched_at) AS checked_at
FROM address_cache c JOIN latest l USING (address)
WHERE l.r[2] = 'ok' AND c.opa_account_num IS DISTINCT FROM l.r[1]"""

ADDRESSES_TO_RETRY_SQL = "WITH " + LOADED_REQUESTS_CTE + "," + PARSED_LOOKUPS_CTE + """,
pending AS (
  SELECT DISTINCT address FROM req
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)),
stats AS (
  SELECT address, COUNT(*) AS calls, max(fetched_at) AS last_called_at,
         arg_max_null(r[2], (fetched_at, lookup_id)) AS st FROM parsed GROUP BY 1)
SELECT p.address, CASE WHEN s.address IS NULL THEN 'never_called' ELSE 'error' END AS reason,
       coalesce(s.calls, 0) AS calls, timezone('UTC', s.last_called_at) AS last_called_at
FROM pending p LEFT JOIN stats s USING (address)
WHERE s.address IS NULL OR s.st = 'error'"""

GET_REQUESTS_BY_KEY_SQL = "WITH " + LOADED_REQUESTS_CTE + """
SELECT * FROM req WHERE service_request_id IN (
  SELECT service_request_id FROM key_list WHERE service_request_id IS NOT NULL)"""

DELETE_REQUESTS_BY_KEY_SQL = "WITH " + LOADED_REQUESTS_CTE + """
SELECT * FROM req WHERE service_request_id NOT IN (
  SELECT service_request_id FROM key_list WHERE service_request_id IS NOT NULL)"""

REQUEST_PAGE_SQL = "WITH " + LOADED_REQUESTS_CTE + """
SELECT * FROM req ORDER BY service_request_id LIMIT 10000 OFFSET 10000"""

VIOLATION_PAGE_SQL = "WITH " + LOADED_VIOLATIONS_CTE + """
SELECT * FROM vio ORDER BY cartodb_id LIMIT 10000 OFFSET 10000"""

REQUESTS_AS_OF_FETCH_SQL = "WITH " + LOADED_REQUESTS_CTE.replace(
    "FROM service_requests)", "FROM service_requests WHERE epoch(fetched_at) <= epoch(TIMESTAMP '2025-07-01'))") + """
SELECT * FROM req"""

UPSERT_REQUESTS_LATEST_SQL = "WITH " + LOADED_REQUESTS_CTE.replace("ORDER BY fetched_at)", "ORDER BY fetched_at DESC)") + """
SELECT * FROM req"""

UPSERT_VIOLATIONS_LATEST_SQL = "WITH " + LOADED_VIOLATIONS_CTE.replace("ORDER BY fetched_at)", "ORDER BY fetched_at DESC)") + """
SELECT * FROM vio"""

ADDRESS_VARIANTS_SQL = "WITH " + LOADED_REQUESTS_CTE + """,
per_text AS (SELECT address, COUNT(*) AS n FROM req WHERE address IS NOT NULL GROUP BY 1),
folded AS (
  SELECT upper(trim(regexp_replace(replace(address, chr(160), ' '), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))) AS f, n
  FROM per_text)
SELECT f AS folded_address, COUNT(*) AS spellings, SUM(n) AS requests FROM folded GROUP BY 1 HAVING COUNT(*) >= 2"""

PARCELS_WITH_MANY_ADDRESSES_SQL = "WITH " + ENRICHED_CACHE_CTE + """
SELECT opa_account_num, COUNT(DISTINCT address) AS address_count, list_sort(list(DISTINCT address)) AS addresses
FROM cache WHERE opa_account_num IS NOT NULL AND opa_account_num <> ''
GROUP BY 1 HAVING COUNT(DISTINCT address) >= 2"""

AMBIGUOUS_LOOKUPS_SQL = "WITH " + PARSED_LOOKUPS_CTE + """,
cands AS (
  SELECT lookup_id, address, r[1] AS chosen,
         list_filter([json_extract_string(x, '$.properties.opa_account_num')
                      FOR x IN CAST(json_extract(j, '$.features') AS JSON[])], lambda y: y IS NOT NULL) AS candidates
  FROM lk JOIN parsed USING (lookup_id, address)
  WHERE http_status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(json_extract(j, '$.features')) = 'ARRAY')
SELECT lookup_id, address, candidates, chosen FROM cands WHERE len(list_distinct(candidates)) >= 2"""

FULL_REFRESH_SQL = "WITH " + LOADED_REQUESTS_CTE + "," + PARSED_LOOKUPS_CTE + "," + LOADED_VIOLATIONS_CTE + """,
latest AS (
  SELECT address, r FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM parsed) WHERE rn = 1),
cache AS (
  SELECT p.address, CASE WHEN l.r IS NULL THEN '' ELSE l.r[1] END AS opa_account_num
  FROM (SELECT DISTINCT address FROM req WHERE address IS NOT NULL) p LEFT JOIN latest l USING (address)),
counts AS (
  SELECT r.service_request_id, COUNT(v.cartodb_id) AS violation_count
  FROM req r JOIN cache c ON r.address = c.address
  LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''
  GROUP BY 1),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE status IN ('Open', 'open')) AS o FROM req),
m AS (SELECT COUNT(*) AS n FROM counts WHERE violation_count > 0)
SELECT t.n AS total_requests, m.n AS matched_requests, t.o AS open_requests,
       CASE WHEN t.n > 0 THEN m.n / t.n * 100 ELSE 0.0 END AS pct_matched,
       CASE WHEN t.n > 0 THEN t.o / t.n * 100 ELSE 0.0 END AS pct_open
FROM t, m"""

REQUEST_OUTCOME_REPORT_SQL = OUTCOME_SUMMARY_SQL

STAGE_ROW_COUNTS_SQL = "WITH " + COUNTS_CTE + """,
pend AS (SELECT DISTINCT address FROM req
         WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache))
SELECT 'requests_read' AS stage, COUNT(*) AS row_count FROM service_requests
UNION ALL SELECT 'requests_loaded', COUNT(*) FROM req
UNION ALL SELECT 'violations_read', COUNT(*) FROM code_violations
UNION ALL SELECT 'violations_loaded', COUNT(*) FROM vio
UNION ALL SELECT 'addresses_looked_up', COUNT(*) FROM pend
UNION ALL SELECT 'counts_written', COUNT(*) FROM counts"""

RENDER_REPORT_SQL = "WITH " + COUNTS_CTE + """,
stored AS (
  SELECT service_request_id, violation_count FROM counts_snapshot
  WHERE service_request_id NOT IN (SELECT service_request_id FROM counts)
  UNION ALL SELECT service_request_id, violation_count FROM counts),
s AS (
  SELECT (SELECT COUNT(*) FROM req) AS n,
         (SELECT COUNT(*) FROM stored WHERE violation_count > 0) AS m,
         (SELECT COUNT(*) FROM req WHERE status IN ('Open', 'open')) AS o),
p AS (SELECT n, m, o, CASE WHEN n > 0 THEN m / n * 100 ELSE 0.0 END AS pm,
                      CASE WHEN n > 0 THEN o / n * 100 ELSE 0.0 END AS po FROM s)
SELECT line_no, line FROM p, (VALUES
  (1, '311 Service Requests Report'), (2, 'Generated: 2026-01-14 01:56:07'),
  (3, repeat('=', 50)), (4, ''), (5, NULL), (6, ''), (7, NULL), (8, ''), (9, NULL)) AS v(line_no, fixed)
CROSS JOIN LATERAL (SELECT CASE line_no
    WHEN 5 THEN 'Total Service Requests: ' || format('{:,}', n)
    WHEN 7 THEN 'Service Requests with Code Violations: ' || format('{:,}', m) || ' (' || printf('%.1f', pm) || '%)'
    WHEN 9 THEN 'Service Requests with Status ''Open'': ' || format('{:,}', o) || ' (' || printf('%.1f', po) || '%)'
    ELSE fixed END AS line) y"""


VIOLATIONS_PRECEDED_BY_REQUEST_SQL = "WITH " + COUNTS_CTE + """,
resolved AS (
  SELECT c.opa_account_num, r.requested_datetime FROM req r JOIN cache c ON r.address = c.address
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''),
flags AS (
  SELECT v.cartodb_id, v.casecreateddate,
         EXISTS (SELECT 1 FROM resolved q WHERE q.opa_account_num = v.opa_account_num
                 AND q.requested_datetime < v.casecreateddate) AS preceded
  FROM vio v)
SELECT CAST(date_trunc('month', casecreateddate) AS DATE) AS violation_month, COUNT(*) AS violations,
       COUNT(*) FILTER (WHERE preceded) AS preceded,
       COUNT(*) FILTER (WHERE preceded) / COUNT(*) * 100 AS pct_preceded
FROM flags GROUP BY 1"""


def _page_rows_cte(source: str, p: str) -> str:
    """Rows of the used pages of each fetch of ``source``; CTE names start with ``p``."""
    return f"""
{p}pg AS (
  SELECT fetch_id, page_offset, arg_max(body, attempt) AS body, min(page_limit) AS page_limit
  FROM feed_pages WHERE source = '{source}' AND http_status = 200 GROUP BY 1, 2),
{p}parsed AS (
  SELECT fetch_id, page_offset, page_limit,
         CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.rows') AS JSON[]) END AS rws FROM {p}pg),
{p}ends AS (SELECT fetch_id, min(page_offset) AS end_offset FROM {p}parsed WHERE len(rws) = 0 GROUP BY 1),
{p}used AS (
  SELECT x.* FROM {p}parsed x LEFT JOIN {p}ends e USING (fetch_id)
  WHERE e.end_offset IS NULL OR x.page_offset < e.end_offset),
{p}items AS (
  SELECT fetch_id, page_offset, unnest(rws) AS r, generate_subscripts(rws, 1) AS pos FROM {p}used)"""


_PAGE_REQUESTS = _page_rows_cte("public_cases_fc", "rp_") + f""",
page_req AS (
  SELECT json_extract_string(r, '$.service_request_id') AS service_request_id,
         json_extract_string(r, '$.status') AS status,
         json_extract_string(r, '$.address') AS address,
         {_TIME.format(c="json_extract_string(r, '$.requested_datetime')")} AS requested_datetime,
         fetch_id, page_offset, pos
  FROM rp_items),
new_req AS (
  SELECT service_request_id, status, address, requested_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY fetch_id, page_offset, pos) AS rn3
    FROM page_req WHERE service_request_id IS NOT NULL)
  WHERE rn3 = 1 AND service_request_id NOT IN (SELECT service_request_id FROM req)),
req_all AS (SELECT * FROM req UNION ALL SELECT * FROM new_req)"""

LOAD_REQUEST_PAGES_SQL = "WITH " + LOADED_REQUESTS_CTE + "," + _PAGE_REQUESTS + "\nSELECT * FROM req_all"

_PAGE_VIOLATIONS = _page_rows_cte("violations", "vp_") + f""",
page_vio AS (
  SELECT CAST(json_extract(r, '$.cartodb_id') AS BIGINT) AS cartodb_id,
         json_extract_string(r, '$.opa_account_num') AS opa_account_num,
         {_TIME.format(c="json_extract_string(r, '$.casecreateddate')")} AS casecreateddate,
         fetch_id, page_offset, pos
  FROM vp_items),
new_vio AS (
  SELECT cartodb_id, opa_account_num, casecreateddate FROM (
    SELECT *, row_number() OVER (PARTITION BY cartodb_id ORDER BY fetch_id, page_offset, pos) AS rn3
    FROM page_vio WHERE cartodb_id IS NOT NULL)
  WHERE rn3 = 1 AND cartodb_id NOT IN (SELECT cartodb_id FROM vio)),
vio_all AS (SELECT * FROM vio UNION ALL SELECT * FROM new_vio)"""

LOAD_VIOLATION_PAGES_SQL = "WITH " + LOADED_VIOLATIONS_CTE + "," + _PAGE_VIOLATIONS + "\nSELECT * FROM vio_all"


def _audit_one(source: str, key_expr: str) -> str:
    return "(WITH " + _page_rows_cte(source, "") + f""",
meta AS (
  SELECT fetch_id, COUNT(DISTINCT page_offset) AS pages,
         COUNT(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts,
         min(page_limit) AS lim
  FROM feed_pages WHERE source = '{source}' GROUP BY 1),
rowsum AS (SELECT fetch_id, COUNT(*) AS row_total, COUNT(DISTINCT {key_expr}) AS distinct_keys FROM items GROUP BY 1),
good AS (
  SELECT p.fetch_id, COUNT(*) AS good_pages FROM parsed p JOIN ends e USING (fetch_id)
  WHERE p.page_offset < e.end_offset GROUP BY 1)
SELECT m.fetch_id, '{source}' AS source, m.pages, m.failed_attempts,
       coalesce(r.row_total, 0) AS row_total, coalesce(r.distinct_keys, 0) AS distinct_keys,
       e.end_offset IS NOT NULL AND coalesce(g.good_pages, 0) * m.lim = e.end_offset AS complete
FROM meta m LEFT JOIN rowsum r USING (fetch_id) LEFT JOIN ends e USING (fetch_id) LEFT JOIN good g USING (fetch_id))"""


FEED_PAGE_AUDIT_SQL = (_audit_one("public_cases_fc", "json_extract_string(r, '$.service_request_id')")
                       + "\nUNION ALL\n"
                       + _audit_one("violations", "CAST(json_extract(r, '$.cartodb_id') AS BIGINT)"))

RECOUNT_AFTER_LOAD_SQL = ("WITH " + LOADED_REQUESTS_CTE + "," + _PAGE_REQUESTS + "," + LOADED_VIOLATIONS_CTE + ","
                          + _PAGE_VIOLATIONS + "," + PARSED_LOOKUPS_CTE + """,
pending AS (
  SELECT DISTINCT address FROM req_all
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache)),
latest AS (
  SELECT address, r FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM parsed) WHERE rn = 1),
cache AS (
  SELECT address, opa_account_num FROM address_cache
  UNION ALL
  SELECT p.address, CASE WHEN l.r IS NULL THEN '' ELSE l.r[1] END FROM pending p LEFT JOIN latest l USING (address)),
counts AS (
  SELECT r.service_request_id, c.opa_account_num, COUNT(v.cartodb_id) AS violation_count
  FROM req_all r JOIN cache c ON r.address = c.address
  LEFT JOIN vio_all v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''
  GROUP BY r.service_request_id, c.opa_account_num)
SELECT s.service_request_id, s.opa_account_num, s.violation_count,
       timezone('UTC', s.created_at) AS created_at, timezone('UTC', s.updated_at) AS updated_at
FROM counts_snapshot s WHERE s.service_request_id NOT IN (SELECT service_request_id FROM counts)
UNION ALL
SELECT service_request_id, opa_account_num, violation_count,
       TIMESTAMP '2026-01-14 01:56:07', TIMESTAMP '2026-01-14 01:56:07' FROM counts""")

PENDING_ADDRESS_BATCH_SQL = PENDING_ADDRESSES_SQL + "\nORDER BY address LIMIT 1000"

LOOKUP_URLS_SQL = "WITH " + LOADED_REQUESTS_CTE + """,
pending AS (
  SELECT DISTINCT address FROM req
  WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM address_cache))
SELECT address, 'https://address-service.example/search/' || replace(url_encode(address), '%2F', '/') AS url
FROM pending"""

LINKED_PARCEL_GROUPS_SQL = """
WITH RECURSIVE cands AS (
  SELECT list_distinct(list_filter(
           [json_extract_string(x, '$.properties.opa_account_num') FOR x IN CAST(json_extract(body, '$.features') AS JSON[])],
           lambda y: y IS NOT NULL)) AS c
  FROM address_lookups
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
    AND json_type(json_extract(body, '$.features')) = 'ARRAY'),
links AS (
  SELECT DISTINCT a.p AS src, b.p AS dst
  FROM (SELECT row_number() OVER () AS id, c FROM cands WHERE len(c) >= 2) g,
       LATERAL (SELECT unnest(g.c) AS p) a, LATERAL (SELECT unnest(g.c) AS p) b
  WHERE a.p <> b.p),
reach(a, b) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.a, l.dst FROM reach r JOIN links l ON r.b = l.src)
SELECT a AS opa_account_num, least(a, min(b)) AS group_id, COUNT(DISTINCT b) AS group_size
FROM reach GROUP BY a"""

REPEAT_REQUESTS_SQL = "WITH " + ENRICHED_CACHE_CTE + """,
resolved AS (
  SELECT r.service_request_id, c.opa_account_num, r.requested_datetime
  FROM req r JOIN cache c ON r.address = c.address
  WHERE c.opa_account_num IS NOT NULL AND c.opa_account_num <> ''),
flags AS (
  SELECT q.requested_datetime,
         EXISTS (SELECT 1 FROM resolved o WHERE o.opa_account_num = q.opa_account_num
                 AND o.requested_datetime < q.requested_datetime
                 AND o.requested_datetime >= q.requested_datetime - INTERVAL 30 DAY) AS rep
  FROM resolved q)
SELECT CAST(date_trunc('month', requested_datetime) AS DATE) AS request_month, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE rep) AS repeats, COUNT(*) FILTER (WHERE rep) / COUNT(*) * 100 AS pct_repeats
FROM flags GROUP BY 1"""

LATER_VIOLATIONS_SQL = "WITH " + COUNTS_CTE + """,
codes AS (
  SELECT cartodb_id, arg_min(coalesce(violation_code, chr(0)), fetched_at) AS code
  FROM vio_kept WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01' GROUP BY cartodb_id)
SELECT r.service_request_id, c.opa_account_num, timezone('UTC', r.requested_datetime) AS requested_datetime, v.cartodb_id,
       timezone('UTC', v.casecreateddate) AS casecreateddate, nullif(k.code, chr(0)) AS violation_code
FROM req r JOIN cache c ON r.address = c.address
LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num AND v.casecreateddate > r.requested_datetime
LEFT JOIN codes k ON k.cartodb_id = v.cartodb_id
WHERE c.opa_account_num <> ''"""

VIOLATIONS_BEFORE_AFTER_SQL = "WITH " + COUNTS_CTE + """,
svc AS (
  SELECT service_request_id, service_name FROM (
    SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY fetched_at) AS nth
    FROM req_kept WHERE agency_responsible = 'License & Inspections'
      AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01') WHERE nth = 1),
around AS (
  SELECT r.service_request_id,
         COUNT(v.cartodb_id) FILTER (WHERE v.casecreateddate < r.requested_datetime) AS b,
         COUNT(v.cartodb_id) FILTER (WHERE v.casecreateddate > r.requested_datetime) AS a
  FROM req r JOIN cache c ON r.address = c.address
  LEFT JOIN vio v ON v.opa_account_num = c.opa_account_num
    AND v.casecreateddate BETWEEN r.requested_datetime - INTERVAL 30 DAY AND r.requested_datetime + INTERVAL 30 DAY
  WHERE c.opa_account_num <> '' AND r.requested_datetime >= TIMESTAMP '2025-01-31'
    AND r.requested_datetime < TIMESTAMP '2025-12-02'
  GROUP BY r.service_request_id)
SELECT service_name, COUNT(*) AS requests, SUM(b) AS violations_before, SUM(a) AS violations_after,
       COUNT(*) FILTER (WHERE a > b) AS more_after, COUNT(*) FILTER (WHERE b > a) AS more_before
FROM around JOIN svc USING (service_request_id) GROUP BY service_name"""

REPORT_HISTORY_SQL = "WITH " + COUNTS_CTE + """,
req_run AS (
  SELECT r.*, k.run FROM req r JOIN (
    SELECT service_request_id, min(epoch(fetched_at)::BIGINT // 86400) AS run FROM req_kept
    WHERE agency_responsible = 'License & Inspections' AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01'
    GROUP BY 1) k USING (service_request_id)),
vio_run AS (
  SELECT v.*, k.run FROM vio v JOIN (
    SELECT cartodb_id, min(epoch(fetched_at)::BIGINT // 86400) AS run FROM vio_kept
    WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-01-01' GROUP BY 1) k USING (cartodb_id)),
res AS (SELECT q.service_request_id, q.requested_datetime, q.run, c.opa_account_num
        FROM req_run q JOIN cache c ON q.address = c.address WHERE c.opa_account_num <> ''),
matches AS (SELECT res.service_request_id, min(greatest(res.run, v.run)) AS run
            FROM res JOIN vio_run v ON v.opa_account_num = res.opa_account_num AND v.casecreateddate > res.requested_datetime
            GROUP BY 1),
read AS (SELECT 'r' AS feed, epoch(fetched_at)::BIGINT // 86400 AS run FROM service_requests
         UNION ALL SELECT 'v', epoch(fetched_at)::BIGINT // 86400 FROM code_violations),
first_asked AS (SELECT address, min(run) AS run FROM req_run WHERE address IN (SELECT address FROM pending) GROUP BY 1),
runs AS (SELECT run, COUNT(*) FILTER (WHERE feed = 'r') AS requests_read,
                COUNT(*) FILTER (WHERE feed = 'v') AS violations_read FROM read GROUP BY run),
figures AS (
  SELECT DATE '1970-01-01' + run::INTEGER AS run_date, requests_read, violations_read,
    (SELECT COUNT(*) FROM req_run q WHERE q.run = runs.run) AS new_requests,
    (SELECT COUNT(*) FROM vio_run v WHERE v.run = runs.run) AS new_violations,
    (SELECT COUNT(*) FROM first_asked f WHERE f.run = runs.run) AS new_addresses,
    (SELECT COUNT(*) FROM req_run q WHERE q.run <= runs.run) AS total_requests,
    (SELECT COUNT(*) FROM res WHERE res.run <= runs.run) AS counts_written,
    (SELECT COUNT(*) FROM matches m WHERE m.run <= runs.run) AS matched_requests,
    (SELECT COUNT(*) FROM req_run q WHERE q.run <= runs.run AND q.status IN ('Open', 'open')) AS open_requests
  FROM runs)
SELECT *, CASE WHEN total_requests > 0 THEN matched_requests / total_requests * 100 ELSE 0.0 END AS pct_matched,
       CASE WHEN total_requests > 0 THEN open_requests / total_requests * 100 ELSE 0.0 END AS pct_open
FROM figures"""
