-- Revenue, units and sales per catalog body type; unlisted models count as 'Unknown'.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT coalesce(c.body_type, 'Unknown') AS body_type, CAST(sum(s.revenue) AS BIGINT) AS revenue,
       CAST(sum(s.units_sold) AS BIGINT) AS units, count(*) AS transactions
FROM s LEFT JOIN model_catalog c USING (brand, model, fuel_type)
GROUP BY 1
