-- Range of actual and predicted revenue and residual spread.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
p AS (SELECT CAST(v.revenue AS DOUBLE) AS y, v.units_sold * c.list_price * (100.0 - v.discount_pct) / 100.0 AS p
      FROM v JOIN model_catalog c USING (brand, model, fuel_type))
SELECT least(min(y), min(p)) AS low, greatest(max(y), max(p)) AS high, min(y - p) AS residual_min,
       max(y - p) AS residual_max, avg(y - p) AS residual_mean FROM p
