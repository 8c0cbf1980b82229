-- refunds_by_category: DuckDB statement of the result, over the tables registered as views.
SELECT category, count(*) FILTER (WHERE amount > 0) AS sales, coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS sales_total,
  count(*) FILTER (WHERE amount < 0) AS refunds, coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS refund_total,
  count(*) FILTER (WHERE amount = 0) AS zero_amount, count(*) FILTER (WHERE amount < 0) / count(*) AS refund_rate, sum(amount) AS net_total
FROM purchase_events GROUP BY category
