-- geo_line_audit: DuckDB statement of the result, over the tables registered as views.
WITH geo_blocks AS (
  SELECT line_no, f[1] AS network, CAST(f[3] AS INTEGER) AS country_id
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM geo_block_lines) t
  WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
),
lines AS (SELECT line_no, regexp_replace(line, '\r$', '') AS t, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM geo_block_lines),
cidr AS (
  SELECT line_no, network, country_id, prefix_len,
         addr - addr % (CAST(1 AS BIGINT) << (32 - prefix_len)) AS range_lo, addr - addr % (CAST(1 AS BIGINT) << (32 - prefix_len)) + (CAST(1 AS BIGINT) << (32 - prefix_len)) - 1 AS range_hi
  FROM (SELECT *, TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_len, (TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS addr
        FROM (SELECT line_no, f[1] AS network, 0 AS country_id FROM lines) WHERE regexp_full_match(network, '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])/([0-9]|[0-2][0-9]|3[0-2])')) t
)
SELECT l.line_no,
  CASE WHEN l.f[1] = 'network' THEN 'header'
       WHEN g.line_no IS NULL THEN 'no_country'
       WHEN contains(l.f[1], ':') THEN 'ipv6'
       WHEN c.line_no IS NULL THEN 'bad_network'
       WHEN (TRY_CAST(split_part(split_part(l.f[1], '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(l.f[1], '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(l.f[1], '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(l.f[1], '/', 1), '.', 4) AS BIGINT)) <> c.range_lo THEN 'host_bits'
       ELSE 'ok' END AS kind,
  l.line_no > min(l.line_no) OVER (PARTITION BY l.t) AS repeat,
  g.country_id
FROM lines l LEFT JOIN geo_blocks g USING (line_no) LEFT JOIN cidr c USING (line_no)
