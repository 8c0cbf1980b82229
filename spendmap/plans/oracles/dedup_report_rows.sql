-- dedup_report_rows: DuckDB statement of the result, over the tables registered as views.
SELECT min(id) AS id, category, title, sales_count, count(*) AS copies FROM product_report_rows GROUP BY category, title, sales_count
