-- Highest and lowest revenue month, ties to the earliest.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue) AS revenue FROM s GROUP BY 1)
SELECT first(month ORDER BY revenue DESC, month) AS peak_month, CAST(max(revenue) AS BIGINT) AS peak_revenue,
       first(month ORDER BY revenue, month) AS dip_month, CAST(min(revenue) AS BIGINT) AS dip_revenue
FROM m
