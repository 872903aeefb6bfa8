-- Month, brand, region and fuel-type breakdowns in long form.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
u AS (SELECT 'month' AS dimension, strftime(sale_date, '%Y-%m') AS value, revenue, units_sold FROM s
      UNION ALL SELECT 'brand', brand, revenue, units_sold FROM s
      UNION ALL SELECT 'region', region, revenue, units_sold FROM s
      UNION ALL SELECT 'fuel_type', fuel_type, revenue, units_sold FROM s)
SELECT dimension, value, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
       count(*) AS transactions
FROM u GROUP BY dimension, value
