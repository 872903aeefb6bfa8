-- Three-month trend forecast per region.
WITH s AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue)::DOUBLE AS y
      FROM s GROUP BY 1, 2),
i AS (SELECT region, month, (row_number() OVER (PARTITION BY region ORDER BY month) - 1)::DOUBLE AS t, y FROM m),
f AS (SELECT region, count(*) AS n, coalesce(regr_slope(y, t), 0.0) AS b, coalesce(regr_intercept(y, t), avg(y)) AS a,
             max(month) AS last_month FROM i GROUP BY region)
SELECT region, CAST(last_month + to_months(h) AS DATE) AS month, a + b * (n - 1 + h) AS forecast_revenue
FROM f, range(1, 4) r(h)
