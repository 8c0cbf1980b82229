-- top_buyer_ips: DuckDB statement of the result, over the tables registered as views.
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, ip) AS INTEGER) AS rank, ip, purchases, total, purchases / (SELECT count(*) FROM purchase_events) AS share
FROM (SELECT ip, count(*) AS purchases, sum(amount) AS total FROM purchase_events WHERE ip IS NOT NULL GROUP BY ip) t
ORDER BY purchases DESC, ip LIMIT 20
