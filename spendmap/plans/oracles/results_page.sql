-- results_page: DuckDB statement of the result, over the tables registered as views.
SELECT * FROM product_report_rows ORDER BY id LIMIT 100 OFFSET 100
