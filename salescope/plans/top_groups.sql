-- Leading value per dimension by revenue, with share of all revenue.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
u AS (SELECT 'brand' AS dimension, brand AS value, revenue FROM s
      UNION ALL SELECT 'fuel_type', fuel_type, revenue FROM s
      UNION ALL SELECT 'region', region, revenue FROM s
      UNION ALL SELECT 'dealer', dealer, revenue FROM s),
g AS (SELECT dimension, value, sum(revenue) AS revenue FROM u GROUP BY dimension, value)
SELECT dimension, first(value ORDER BY revenue DESC, value) AS value,
       CAST(max(revenue) AS BIGINT) AS revenue, 100.0 * max(revenue) / sum(revenue) AS share_pct
FROM g GROUP BY dimension
