-- Three-month trend forecast per dealer, with its number of observed months.
WITH s AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT dealer, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue)::DOUBLE AS y
      FROM s GROUP BY 1, 2),
i AS (SELECT dealer, month, (row_number() OVER (PARTITION BY dealer ORDER BY month) - 1)::DOUBLE AS t, y FROM m),
f AS (SELECT dealer, count(*) AS n, coalesce(regr_slope(y, t), 0.0) AS b, coalesce(regr_intercept(y, t), avg(y)) AS a,
             max(month) AS last_month FROM i GROUP BY dealer)
SELECT dealer, CAST(last_month + to_months(h) AS DATE) AS month, CAST(n AS INTEGER) AS months,
       a + b * (n - 1 + h) AS forecast_revenue
FROM f, range(1, 4) r(h)
