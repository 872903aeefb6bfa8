-- Headline KPIs over each sale once; top brand by revenue, ties to the smallest name.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
b AS (SELECT brand, sum(revenue) AS rev, sum(units_sold) AS units, count(*) AS n FROM s GROUP BY brand)
SELECT CAST(coalesce(sum(rev), 0) AS BIGINT) AS total_revenue,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS total_units,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions,
       sum(rev) / nullif(sum(n), 0) AS avg_order_value,
       first(brand ORDER BY rev DESC, brand) AS top_brand
FROM b
