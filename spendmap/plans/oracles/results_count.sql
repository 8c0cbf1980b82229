-- results_count: DuckDB statement of the result, over the tables registered as views.
SELECT count(*) AS all_rows, count(*) FILTER (WHERE sales_count >= 1000) AS matching FROM product_report_rows
