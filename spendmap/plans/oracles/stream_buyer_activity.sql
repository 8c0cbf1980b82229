-- stream_buyer_activity: DuckDB statement of the result, over the tables registered as views.
SELECT ip, count(*) AS purchases, sum(amount) AS total, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM purchase_events GROUP BY ip
