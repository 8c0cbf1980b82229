-- report_row_history: DuckDB statement of the result, over the tables registered as views.
WITH valid AS (
  SELECT DISTINCT change_id, id, lower(trim(action)) AS act, category, title, sales_count, changed_at
  FROM report_changes
  WHERE lower(trim(action)) = 'delete' OR (lower(trim(action)) = 'update' AND sales_count IS NOT NULL)
),
events AS (
  SELECT id, act, category, title, sales_count, changed_at AS valid_from FROM valid
  QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
  UNION ALL
  SELECT id, 'update', category, title, sales_count, NULL FROM product_report_rows
),
ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       category, title, sales_count, valid_from, valid_to
FROM ended WHERE act = 'update'
