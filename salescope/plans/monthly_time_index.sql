-- Observed months of valid sales numbered from 0.
WITH s AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(revenue) AS BIGINT) AS revenue
      FROM s GROUP BY 1)
SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS t, revenue FROM m
