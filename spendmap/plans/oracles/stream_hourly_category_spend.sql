-- stream_hourly_category_spend: DuckDB statement of the result, over the tables registered as views.
SELECT make_timestamp((event_ts // 3600000) * 3600000 * 1000) AS window_start, category, count(*) AS purchases, sum(amount) AS total FROM purchase_events GROUP BY 1, 2
