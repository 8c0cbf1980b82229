-- apply_report_changes: DuckDB statement of the result, over the tables registered as views.
WITH v AS (
  SELECT DISTINCT change_id, id, lower(trim(action)) AS act, category, title, sales_count, changed_at FROM report_changes
  WHERE (lower(trim(action)) = 'update' AND sales_count IS NOT NULL) OR lower(trim(action)) = 'delete'
), w AS (SELECT id, arg_max((act, category, title, sales_count), (changed_at, change_id)) AS w FROM v GROUP BY id)
SELECT id, category, title, sales_count FROM product_report_rows WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT id, w[2], w[3], w[4] FROM w WHERE w[1] = 'update'
