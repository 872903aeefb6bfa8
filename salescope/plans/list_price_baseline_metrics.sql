-- Metrics of the list-price revenue prediction.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
p AS (SELECT CAST(v.revenue AS DOUBLE) AS y, v.units_sold * c.list_price * (100.0 - v.discount_pct) / 100.0 AS p
      FROM v JOIN model_catalog c USING (brand, model, fuel_type))
SELECT count(*) AS row_count,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse, 100 * avg(CASE WHEN y <> 0 THEN abs(y - p) / abs(y) END) AS mape
FROM p
