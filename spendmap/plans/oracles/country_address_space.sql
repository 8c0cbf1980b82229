-- country_address_space: DuckDB statement of the result, over the tables registered as views.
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
rc AS (SELECT DISTINCT country_id, range_lo, range_hi, prefix_len FROM cidr),
maxc AS (SELECT * FROM rc a WHERE NOT EXISTS (SELECT 1 FROM rc b WHERE b.country_id = a.country_id AND b.prefix_len < a.prefix_len AND b.range_lo <= a.range_lo AND b.range_hi >= a.range_hi)),
r AS (SELECT DISTINCT range_lo, range_hi, prefix_len FROM cidr),
maxa AS (SELECT * FROM r a WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.prefix_len < a.prefix_len AND b.range_lo <= a.range_lo AND b.range_hi >= a.range_hi)),
tot AS (SELECT sum(range_hi - range_lo + 1) AS n FROM maxa)
SELECT b.country_id, b.blocks, CAST(a.addresses AS BIGINT) AS addresses, a.addresses / (SELECT n FROM tot) AS share
FROM (SELECT country_id, count(*) AS blocks FROM cidr GROUP BY country_id) b
JOIN (SELECT country_id, sum(range_hi - range_lo + 1) AS addresses FROM maxc GROUP BY country_id) a USING (country_id)
