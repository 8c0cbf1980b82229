-- dedup_purchases: DuckDB statement of the result, over the tables registered as views.
SELECT good, amount, event_ts, category, ip, count(*) AS copies FROM purchase_events GROUP BY ALL
