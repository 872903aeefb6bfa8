-- Gaussian kernel density of list-price residuals on 200 points.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
p AS (SELECT CAST(v.revenue AS DOUBLE) AS y, v.units_sold * c.list_price * (100.0 - v.discount_pct) / 100.0 AS p
      FROM v JOIN model_catalog c USING (brand, model, fuel_type)),
r AS (SELECT y - p AS r FROM p),
st AS (SELECT count(*) AS n, min(r) AS lo, max(r) AS hi, stddev_samp(r) * pow(count(*), -0.2) AS h FROM r),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + (i - 1) * (hi - lo) / 199 AS x, n, h FROM st, range(1, 201) t(i) WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-((x - r) ^ 2) / (2 * h * h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, r GROUP BY point, x
