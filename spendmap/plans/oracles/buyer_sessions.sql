-- buyer_sessions: DuckDB statement of the result, over the tables registered as views.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])') THEN (TRY_CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(ip, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(ip, '.', 4) AS BIGINT)) END AS ip_num FROM purchase_events
)
SELECT ip_num, min(event_ts) AS session_start, max(event_ts) AS session_end, CAST(sum(n) AS BIGINT) AS purchases, sum(amt) AS total FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY ip_num ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT ip_num, event_ts, n, amt, lag(event_ts) OVER (PARTITION BY ip_num ORDER BY event_ts) AS prev
        FROM (SELECT ip_num, event_ts, count(*) AS n, sum(amount) AS amt FROM p WHERE ip_num IS NOT NULL GROUP BY ip_num, event_ts) g) a) b
GROUP BY ip_num, sid
