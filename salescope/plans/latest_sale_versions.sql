-- One row per trimmed sale_id: the latest delivered version.
WITH l AS (SELECT * REPLACE (regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sale_id) FROM sale_feed),
k AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, batch_file DESC, line_no DESC) AS rn
      FROM l WHERE sale_id IS NOT NULL AND sale_id <> '')
SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks, batch_file, line_no, received_at FROM k WHERE rn = 1
