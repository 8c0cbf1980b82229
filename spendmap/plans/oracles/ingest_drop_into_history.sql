-- ingest_drop_into_history: DuckDB statement of the result, over the tables registered as views.
WITH parsed AS (
  SELECT file_name, line_no, landed_at, line, t,
         CASE WHEN starts_with(f1, '"') THEN replace(f1[2:-2], '""', '"') ELSE CASE WHEN f1 = '' THEN NULL ELSE f1 END END AS good, CASE WHEN starts_with(f2, '"') THEN replace(f2[2:-2], '""', '"') ELSE f2 END AS a_txt, CASE WHEN starts_with(f3, '"') THEN replace(f3[2:-2], '""', '"') ELSE f3 END AS ts_txt,
         CASE WHEN starts_with(f4, '"') THEN replace(f4[2:-2], '""', '"') ELSE CASE WHEN f4 = '' THEN NULL ELSE f4 END END AS category, CASE WHEN starts_with(f5, '"') THEN replace(f5[2:-2], '""', '"') ELSE CASE WHEN f5 = '' THEN NULL ELSE f5 END END AS ip, five
  FROM (SELECT *, regexp_full_match(t, '("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)') AS five,
               regexp_extract(t, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 1) AS f1, regexp_extract(t, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 2) AS f2,
               regexp_extract(t, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 3) AS f3, regexp_extract(t, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 4) AS f4,
               regexp_extract(t, '^("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*),("[^"]*(?:""[^"]*)*"|[^,"]*)$', 5) AS f5
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM purchase_drop_lines) x) y
),
classified AS (
  SELECT *, CASE WHEN t = '' THEN 'empty' WHEN NOT five THEN 'field_count'
                 WHEN NOT regexp_full_match(a_txt, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)') THEN 'amount'
                 WHEN NOT regexp_full_match(ts_txt, '[+-]?[0-9]+') OR TRY_CAST(ts_txt AS BIGINT) IS NULL THEN 'event_ts'
                 ELSE 'good' END AS reason
  FROM parsed
),
good AS (
  SELECT file_name, line_no, landed_at, good, CAST(a_txt AS DOUBLE) AS amount, CAST(ts_txt AS BIGINT) AS event_ts, category, ip
  FROM classified WHERE reason = 'good'
),
content AS (SELECT file_name, min(landed_at) AS landed_at, md5(string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no)) AS h FROM purchase_drop_lines GROUP BY file_name),
firsts AS (SELECT arg_min(file_name, (landed_at, file_name)) AS file_name FROM content GROUP BY h)
SELECT good, amount, event_ts, category, ip FROM purchase_events
UNION ALL
SELECT good, amount, event_ts, category, ip FROM good WHERE file_name IN (SELECT file_name FROM firsts)
