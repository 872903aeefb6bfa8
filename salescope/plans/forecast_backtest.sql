-- The line through the months up to each origin, fitted afresh, against the next three months.
WITH d AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
m AS (SELECT 'total' AS scope, 'All' AS name, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue)::DOUBLE AS y FROM d GROUP BY ALL
      UNION ALL SELECT 'dealer', dealer, CAST(date_trunc('month', sale_date) AS DATE), sum(revenue)::DOUBLE FROM d GROUP BY ALL),
i AS (SELECT *, (row_number() OVER (PARTITION BY scope, name ORDER BY month) - 1)::DOUBLE AS t FROM m),
f AS (SELECT o.scope, o.name, o.month, o.t, regr_slope(p.y, p.t) AS b, regr_intercept(p.y, p.t) AS a
      FROM i o JOIN i p ON p.scope = o.scope AND p.name = o.name AND p.t <= o.t WHERE o.t > 0 GROUP BY ALL),
h AS (SELECT scope, name, h AS horizon, CAST(month + to_months(h) AS DATE) AS month, a + b * (t + h) AS forecast FROM f, range(1, 4) r(h)),
s AS (SELECT h.*, coalesce(m.y, 0) AS actual FROM h LEFT JOIN m USING (scope, name, month) WHERE h.month <= (SELECT max(month) FROM m))
SELECT scope, name, CAST(horizon AS INTEGER) AS horizon, count(*) AS forecasts, avg(abs(actual - forecast)) AS mae,
       sqrt(avg((actual - forecast) ** 2)) AS rmse, 100 * avg(abs(actual - forecast) / actual) FILTER (actual > 0) AS mape
FROM s GROUP BY ALL
