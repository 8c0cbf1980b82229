-- product_counts: DuckDB statement of the result, over the tables registered as views.
SELECT category, good, count(*) AS sales_count FROM purchase_events GROUP BY category, good
