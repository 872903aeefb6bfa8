-- KPIs per region plus an 'All Regions' row.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
rb AS (SELECT region, brand, sum(revenue) AS rev, sum(units_sold) AS units, count(*) AS n
       FROM s GROUP BY region, brand),
ab AS (SELECT 'All Regions' AS region, brand, sum(rev) AS rev, sum(units) AS units, sum(n) AS n
       FROM rb GROUP BY brand),
u AS (SELECT * FROM rb UNION ALL SELECT * FROM ab)
SELECT region, CAST(sum(rev) AS BIGINT) AS total_revenue, CAST(sum(units) AS BIGINT) AS total_units,
       CAST(sum(n) AS BIGINT) AS transactions, sum(rev) / sum(n) AS avg_order_value,
       first(brand ORDER BY rev DESC, brand) AS top_brand
FROM u GROUP BY region
