-- category_spelling_variants: DuckDB statement of the result, over the tables registered as views.
WITH s AS (SELECT category AS spelling, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS normalized, count(*) AS purchases
           FROM purchase_events WHERE category IS NOT NULL GROUP BY category)
SELECT normalized, spelling, purchases FROM s WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING count(*) >= 2)
