-- top_products_by_spend: DuckDB statement of the result, over the tables registered as views.
SELECT category, CAST(rank AS INTEGER) AS rank, good, total, purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(total, 6) DESC, good ASC NULLS LAST) AS rank
  FROM (SELECT category, good, sum(amount) AS total, count(*) AS purchases FROM purchase_events GROUP BY category, good) t) r
WHERE rank <= 10
