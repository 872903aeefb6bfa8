-- Month-on-month revenue change per region, split into volume, mix, price and discount.
WITH l AS (SELECT DISTINCT * FROM sale_ledger),
s AS (SELECT * FROM l UNION ALL SELECT * REPLACE ('All Regions' AS region) FROM l),
p AS (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, brand, model, fuel_type, sum(units_sold)::DOUBLE AS u,
             sum(units_sold * unit_price)::DOUBLE AS g, sum(revenue)::DOUBLE AS r FROM s GROUP BY ALL),
c AS (SELECT region, CAST(unnest(generate_series((SELECT min(month) FROM p) + INTERVAL 1 MONTH, (SELECT max(month) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT DISTINCT region FROM p)),
t AS (SELECT region, month, sum(u) AS u, sum(r) AS r FROM p GROUP BY ALL),
e AS (SELECT n.region, n.month, sum(n.u * (n.g / n.u - b.g / b.u)) AS price, sum(n.u * ((b.g - b.r) / b.u - (n.g - n.r) / n.u)) AS discount
      FROM p n JOIN p b ON b.region = n.region AND b.month = n.month - INTERVAL 1 MONTH AND b.brand = n.brand AND b.model = n.model AND b.fuel_type = n.fuel_type
      WHERE n.u <> 0 AND b.u <> 0 GROUP BY ALL),
d AS (SELECT c.region, c.month, coalesce(n.r, 0) - coalesce(b.r, 0) AS change,
             CASE WHEN coalesce(b.u, 0) = 0 THEN coalesce(n.r, 0) - coalesce(b.r, 0) ELSE (coalesce(n.u, 0) - b.u) * b.r / b.u END AS volume,
             coalesce(price, 0) AS price, coalesce(discount, 0) AS discount
      FROM c LEFT JOIN t n ON n.region = c.region AND n.month = c.month LEFT JOIN t b ON b.region = c.region AND b.month = c.month - INTERVAL 1 MONTH
      LEFT JOIN e ON e.region = c.region AND e.month = c.month)
SELECT region, month, CAST(change AS BIGINT) AS change, volume AS volume_effect, price AS price_effect, discount AS discount_effect,
       change - volume - price - discount AS mix_effect FROM d
