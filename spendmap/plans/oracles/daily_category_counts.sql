-- daily_category_counts: DuckDB statement of the result, over the tables registered as views.
SELECT CAST(make_timestamp(event_ts * 1000) AS DATE) AS day, category, count(*) AS purchases, sum(amount) AS total FROM purchase_events GROUP BY 1, 2
