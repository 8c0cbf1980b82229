-- hourly_purchase_profile: DuckDB statement of the result, over the tables registered as views.
SELECT category, CAST((event_ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS purchases, sum(amount) AS total FROM purchase_events GROUP BY 1, 2
