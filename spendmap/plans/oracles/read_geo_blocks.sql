-- read_geo_blocks: DuckDB statement of the result, over the tables registered as views.
WITH geo_blocks AS (
  SELECT line_no, f[1] AS network, CAST(f[3] AS INTEGER) AS country_id
  FROM (SELECT line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM geo_block_lines) t
  WHERE regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
SELECT line_no, network, country_id FROM geo_blocks
