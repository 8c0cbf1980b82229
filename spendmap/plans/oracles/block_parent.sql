-- block_parent: DuckDB statement of the result, over the tables registered as views.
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
ranges AS (SELECT range_lo, range_hi, prefix_len, list_sort(list(DISTINCT country_id)) AS countries FROM cidr GROUP BY 1, 2, 3),
enc AS (SELECT c.line_no, r.range_lo, r.prefix_len, r.countries FROM cidr c JOIN ranges r
             ON r.range_lo <= c.range_lo AND r.range_hi >= c.range_hi AND r.prefix_len < c.prefix_len)
SELECT c.line_no, c.network, CAST(coalesce(e.depth, 0) AS INTEGER) AS depth, e.parent_range_lo, CAST(e.parent_prefix_len AS INTEGER) AS parent_prefix_len, e.parent_countries
FROM cidr c LEFT JOIN (SELECT line_no, count(*) AS depth, arg_max(range_lo, prefix_len) AS parent_range_lo, max(prefix_len) AS parent_prefix_len,
                              arg_max(countries, prefix_len) AS parent_countries FROM enc GROUP BY line_no) e USING (line_no)
