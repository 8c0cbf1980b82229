-- results_delete: DuckDB statement of the result, over the tables registered as views.
SELECT * FROM product_report_rows WHERE id NOT IN (SELECT id FROM report_changes WHERE lower(trim(action)) = 'delete')
