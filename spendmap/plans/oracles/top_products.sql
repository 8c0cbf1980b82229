-- top_products: DuckDB statement of the result, over the tables registered as views.
SELECT category, CAST(rank AS INTEGER) AS rank, good, sales_count FROM (
  SELECT category, good, sales_count, row_number() OVER (PARTITION BY category ORDER BY sales_count DESC, good ASC NULLS LAST) AS rank
  FROM (SELECT category, good, count(*) AS sales_count FROM purchase_events GROUP BY category, good) t) r
WHERE rank <= 10
