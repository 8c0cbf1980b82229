-- reconcile_product_report: DuckDB statement of the result, over the tables registered as views.
WITH stored AS (
  SELECT category, title, sales_count AS stored_count FROM product_report_rows
  QUALIFY row_number() OVER (PARTITION BY category, title ORDER BY id DESC) = 1
),
counts AS (SELECT category, good AS title, count(*) AS n FROM purchase_events GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, title ASC NULLS LAST) AS rank FROM counts),
sides AS (
  SELECT coalesce(s.category, t.category) AS category, coalesce(s.title, t.title) AS title, s.stored_count, t.rank
  FROM stored s FULL JOIN (SELECT * FROM ranked WHERE rank <= 10) t
    ON s.category IS NOT DISTINCT FROM t.category AND s.title IS NOT DISTINCT FROM t.title
)
SELECT s.category, s.title, s.stored_count, coalesce(c.n, 0) AS current_count, CAST(s.rank AS INTEGER) AS current_rank,
       CASE WHEN s.stored_count IS NULL THEN 'missing' WHEN s.rank IS NULL THEN 'outdated'
            WHEN s.stored_count <> c.n THEN 'changed' ELSE 'same' END AS status
FROM sides s LEFT JOIN counts c ON s.category IS NOT DISTINCT FROM c.category AND s.title IS NOT DISTINCT FROM c.title
