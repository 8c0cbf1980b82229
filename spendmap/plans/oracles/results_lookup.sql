-- results_lookup: DuckDB statement of the result, over the tables registered as views.
SELECT * FROM product_report_rows WHERE id IN (SELECT id FROM report_changes)
