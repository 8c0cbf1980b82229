-- address_country_map: DuckDB statement of the result, over the tables registered as views.
WITH geo_blocks AS (
  SELECT line_no, f[1] AS network, CAST(f[3] AS INTEGER) AS country_id
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM geo_block_lines) t
  WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
),
cidr AS (
  SELECT line_no, network, country_id, prefix_len,
         addr - addr % (CAST(1 AS BIGINT) << (32 - prefix_len)) AS range_lo, addr - addr % (CAST(1 AS BIGINT) << (32 - prefix_len)) + (CAST(1 AS BIGINT) << (32 - prefix_len)) - 1 AS range_hi
  FROM (SELECT *, TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS prefix_len, (TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT)) AS addr
        FROM geo_blocks WHERE regexp_full_match(network, '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])/([0-9]|[0-2][0-9]|3[0-2])')) t
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])') THEN (TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT)) END AS ip_num FROM purchase_events
),
best AS (
  SELECT a.ip_num, arg_min(c.country_id, (-c.prefix_len, c.country_id, c.line_no)) AS country_id, max(c.prefix_len) AS prefix_len,
         arg_min(c.network, (-c.prefix_len, c.country_id, c.line_no)) AS network, arg_min(c.range_lo, (-c.prefix_len, c.country_id, c.line_no)) AS range_lo
  FROM (SELECT DISTINCT ip_num FROM p WHERE ip_num IS NOT NULL) a JOIN cidr c ON a.ip_num > c.range_lo AND a.ip_num < c.range_hi
  GROUP BY a.ip_num
),
addr AS (SELECT ip_num, count(*) AS purchases FROM p WHERE ip_num IS NOT NULL GROUP BY ip_num)
SELECT a.ip_num, b.country_id, b.prefix_len, a.purchases FROM addr a LEFT JOIN best b USING (ip_num)
