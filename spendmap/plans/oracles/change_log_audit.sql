-- change_log_audit: DuckDB statement of the result, over the tables registered as views.
SELECT change_id, id, reason, deliveries FROM (
  SELECT change_id, any_value(id) AS id, count(*) AS deliveries,
    CASE WHEN any_value(action) IS NULL OR lower(trim(any_value(action))) NOT IN ('update', 'delete') THEN 'bad_action'
         WHEN lower(trim(any_value(action))) = 'update' AND any_value(sales_count) IS NULL THEN 'missing_count'
         WHEN any_value(id) NOT IN (SELECT id FROM product_report_rows) THEN 'unknown_id' END AS reason
  FROM report_changes GROUP BY change_id) t WHERE reason IS NOT NULL
