-- Distance of each arrival month's sales from the modelling rows: cumulative shares of numbers, shares of categories.
WITH learned AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
current AS (SELECT * FROM sale_feed WHERE regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
            QUALIFY row_number() OVER (PARTITION BY regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ORDER BY received_at DESC, batch_file DESC, line_no DESC) = 1),
b AS (SELECT NULL::DATE AS month, 'units_sold' AS predictor, CASE WHEN NOT isnan(units_sold::DOUBLE) THEN units_sold::DOUBLE END AS x, NULL AS k FROM learned UNION ALL SELECT NULL::DATE AS month, 'unit_price' AS predictor, CASE WHEN NOT isnan(unit_price::DOUBLE) THEN unit_price::DOUBLE END AS x, NULL AS k FROM learned UNION ALL SELECT NULL::DATE AS month, 'discount_pct' AS predictor, CASE WHEN NOT isnan(discount_pct::DOUBLE) THEN discount_pct::DOUBLE END AS x, NULL AS k FROM learned UNION ALL SELECT NULL::DATE, 'brand', NULL, lower(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM learned UNION ALL SELECT NULL::DATE, 'fuel_type', NULL, lower(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM learned UNION ALL SELECT NULL::DATE, 'region', NULL, lower(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM learned UNION ALL SELECT NULL::DATE, 'dealer', NULL, lower(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM learned),
m AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, 'units_sold' AS predictor, CASE WHEN NOT isnan(units_sold::DOUBLE) THEN units_sold::DOUBLE END AS x, NULL AS k FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, 'unit_price' AS predictor, CASE WHEN NOT isnan(unit_price::DOUBLE) THEN unit_price::DOUBLE END AS x, NULL AS k FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, 'discount_pct' AS predictor, CASE WHEN NOT isnan(discount_pct::DOUBLE) THEN discount_pct::DOUBLE END AS x, NULL AS k FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE), 'brand', NULL, lower(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE), 'fuel_type', NULL, lower(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE), 'region', NULL, lower(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM current UNION ALL SELECT CAST(date_trunc('month', received_at) AS DATE), 'dealer', NULL, lower(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) FROM current),
sizes AS (SELECT month, predictor, count(*) AS sales, count(*) - count(x) - count(k) AS missing FROM m GROUP BY ALL),
bn AS (SELECT predictor, coalesce(x::VARCHAR, k) AS v, any_value(x) AS x, count(*) AS n FROM b WHERE x IS NOT NULL OR k IS NOT NULL GROUP BY ALL),
mn AS (SELECT month, predictor, coalesce(x::VARCHAR, k) AS v, any_value(x) AS x, count(*) AS n FROM m WHERE x IS NOT NULL OR k IS NOT NULL GROUP BY ALL),
every AS (SELECT month, predictor, v, x FROM (SELECT DISTINCT month, predictor FROM mn) JOIN (SELECT predictor, v, x FROM bn UNION SELECT predictor, v, x FROM mn) USING (predictor)),
pairs AS (SELECT month, predictor, every.x, coalesce(mn.n, 0) / sum(coalesce(mn.n, 0)) OVER w AS own, coalesce(bn.n, 0) / nullif(sum(coalesce(bn.n, 0)) OVER w, 0) AS base
          FROM every LEFT JOIN mn USING (month, predictor, v) LEFT JOIN bn USING (predictor, v) WINDOW w AS (PARTITION BY month, predictor)),
steps AS (SELECT *, sum(own - base) OVER (PARTITION BY month, predictor ORDER BY x) AS gap FROM pairs),
found AS (SELECT month, predictor, CASE WHEN any_value(x) IS NULL THEN sum(abs(own - base)) / 2 ELSE max(abs(gap)) END AS drift FROM steps GROUP BY ALL)
SELECT month, predictor, sales, missing, drift FROM sizes LEFT JOIN found USING (month, predictor)
