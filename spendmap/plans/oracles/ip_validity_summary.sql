-- ip_validity_summary: DuckDB statement of the result, over the tables registered as views.
SELECT state, count(*) AS purchases, sum(amount) AS total FROM (
  SELECT amount, CASE WHEN ip IS NULL THEN 'null' WHEN regexp_full_match(ip, '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])') THEN 'valid'
                      WHEN regexp_full_match(trim(ip), '([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])\.([0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])') THEN 'padded' WHEN contains(ip, ':') THEN 'ipv6' ELSE 'invalid' END AS state
  FROM purchase_events) t GROUP BY state
