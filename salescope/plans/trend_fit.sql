-- Least-squares line of monthly revenue on the month index.
WITH s AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue)::DOUBLE AS y FROM s GROUP BY 1),
i AS (SELECT month, (row_number() OVER (ORDER BY month) - 1)::DOUBLE AS t, y FROM m)
SELECT CAST(count(*) AS INTEGER) AS months,
       coalesce(regr_slope(y, t), 0.0) AS slope,
       coalesce(regr_intercept(y, t), avg(y)) AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM i
