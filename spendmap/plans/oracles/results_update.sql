-- results_update: DuckDB statement of the result, over the tables registered as views.
WITH upd AS (
  SELECT id, arg_max((category, title, sales_count), (changed_at, change_id)) AS w FROM (SELECT DISTINCT * FROM report_changes) c
  WHERE lower(trim(action)) = 'update' AND sales_count IS NOT NULL GROUP BY id
)
SELECT r.id, CASE WHEN u.id IS NULL THEN r.category ELSE u.w[1] END AS category,
  CASE WHEN u.id IS NULL THEN r.title ELSE u.w[2] END AS title, CASE WHEN u.id IS NULL THEN r.sales_count ELSE u.w[3] END AS sales_count
FROM product_report_rows r LEFT JOIN upd u USING (id)
