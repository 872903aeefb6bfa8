-- Revenue per fuel type with rank and share.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT fuel_type, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
             count(*) AS transactions FROM s GROUP BY fuel_type)
SELECT fuel_type, revenue, units, transactions,
       CAST(row_number() OVER (ORDER BY revenue DESC, fuel_type) AS INTEGER) AS revenue_rank,
       100.0 * revenue / sum(revenue) OVER () AS share_pct
FROM g
