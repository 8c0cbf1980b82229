-- category_ranking: DuckDB statement of the result, over the tables registered as views.
SELECT CAST(row_number() OVER (ORDER BY sales_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank, category, sales_count
FROM (SELECT category, count(*) AS sales_count FROM purchase_events GROUP BY category) t
