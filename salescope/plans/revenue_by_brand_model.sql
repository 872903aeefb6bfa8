-- Revenue per brand and model with brand totals and ranks.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT brand, model, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
             count(*) AS transactions FROM s GROUP BY brand, model),
b AS (SELECT brand, CAST(sum(revenue) AS BIGINT) AS brand_revenue FROM g GROUP BY brand),
br AS (SELECT brand, brand_revenue,
              CAST(row_number() OVER (ORDER BY brand_revenue DESC, brand) AS INTEGER) AS brand_rank FROM b)
SELECT g.brand, g.model, g.revenue, g.units, g.transactions, br.brand_revenue, br.brand_rank,
       CAST(row_number() OVER (PARTITION BY g.brand ORDER BY g.revenue DESC, g.model) AS INTEGER) AS model_rank
FROM g JOIN br USING (brand)
