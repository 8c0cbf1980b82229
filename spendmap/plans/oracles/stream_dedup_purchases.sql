-- stream_dedup_purchases: DuckDB statement of the result, over the tables registered as views.
SELECT DISTINCT good, amount, event_ts, category, ip FROM purchase_events
