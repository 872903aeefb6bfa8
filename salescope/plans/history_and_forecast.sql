-- Actual months with fitted values, then three forecast months.
WITH s AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue) AS revenue FROM s GROUP BY 1),
i AS (SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS t, revenue FROM m),
f AS (SELECT count(*) AS n, coalesce(regr_slope(revenue::DOUBLE, t::DOUBLE), 0.0) AS b,
             coalesce(regr_intercept(revenue::DOUBLE, t::DOUBLE), avg(revenue::DOUBLE)) AS a,
             max(month) AS last_month FROM i HAVING count(*) > 0)
SELECT i.month, 'actual' AS kind, i.t, CAST(i.revenue AS BIGINT) AS revenue, f.a + f.b * i.t AS fitted FROM i, f
UNION ALL
SELECT CAST(last_month + to_months(h) AS DATE), 'forecast', CAST(n - 1 + h AS INTEGER), NULL, a + b * (n - 1 + h)
FROM f, range(1, 4) r(h)
