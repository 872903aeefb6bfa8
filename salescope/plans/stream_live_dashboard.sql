-- Dashboard figures per region over the latest version of each sale, and over all regions.
WITH l AS (SELECT *, regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sale FROM sale_feed),
v AS (SELECT * FROM l WHERE sale <> ''
      QUALIFY row_number() OVER (PARTITION BY sale ORDER BY received_at DESC NULLS LAST, batch_file DESC, line_no DESC) = 1),
s AS (SELECT coalesce(lower(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS region_key,
             nullif(lower(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS brand,
             coalesce(revenue, 0) AS revenue, coalesce(units_sold, 0) AS units FROM v),
b AS (SELECT region_key, brand, sum(revenue) AS r, sum(units) AS u, count(*) AS n FROM s GROUP BY ALL
      UNION ALL SELECT 'all regions', brand, sum(revenue), sum(units), count(*) FROM s GROUP BY ALL),
k AS (SELECT region_key, sum(r) AS r, sum(u) AS u, sum(n) AS n, first(brand ORDER BY r DESC, brand) FILTER (brand IS NOT NULL) AS top
      FROM b GROUP BY region_key)
SELECT region_key, CAST(r AS BIGINT) AS total_revenue, CAST(u AS BIGINT) AS total_units, CAST(n AS BIGINT) AS transactions,
       r / n AS avg_order_value, top AS top_brand FROM k
