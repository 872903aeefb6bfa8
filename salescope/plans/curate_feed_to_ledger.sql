-- The latest version of each datable sale, spelled as listed, repaired by medians and most frequent values.
WITH l AS (SELECT * REPLACE (regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sale_id), regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d FROM sale_feed),
v AS (SELECT * FROM l WHERE sale_id <> '' QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, batch_file DESC, line_no DESC) = 1),
s AS (SELECT sale_id, coalesce(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%m-%d-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END) AS sale_date,
       (SELECT min(brand) FROM model_catalog WHERE lower(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(v.brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS brand,
       (SELECT min(model) FROM model_catalog WHERE lower(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(v.model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS model,
       (SELECT min(fuel_type) FROM model_catalog WHERE lower(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(v.fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS fuel_type,
       (SELECT min(region) FROM dealer_directory WHERE lower(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(v.region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS region,
       (SELECT min(dealer_name) FROM dealer_directory WHERE lower(regexp_replace(dealer_name, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = lower(regexp_replace(v.dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS dealer,
       CASE WHEN isnan(units_sold::DOUBLE) OR (units_sold <= 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'units_sold' AND rule_name = 'positive')) OR (units_sold < 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'units_sold' AND rule_name = 'non_negative')) THEN NULL ELSE units_sold::DOUBLE END AS units_sold,
       CASE WHEN isnan(unit_price::DOUBLE) OR (unit_price <= 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'unit_price' AND rule_name = 'positive')) OR (unit_price < 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'unit_price' AND rule_name = 'non_negative')) THEN NULL ELSE unit_price::DOUBLE END AS unit_price,
       CASE WHEN isnan(discount_pct::DOUBLE) OR (discount_pct <= 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'discount_pct' AND rule_name = 'positive')) OR (discount_pct < 0 AND EXISTS (FROM cleaning_rules WHERE column_name = 'discount_pct' AND rule_name = 'non_negative')) THEN NULL ELSE discount_pct::DOUBLE END AS discount_pct FROM v),
k AS (SELECT * FROM s WHERE sale_date IS NOT NULL),
f AS (SELECT sale_id, sale_date, coalesce(brand, (SELECT brand FROM k WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1)) AS brand, coalesce(model, (SELECT model FROM k WHERE model IS NOT NULL GROUP BY model ORDER BY count(*) DESC, model LIMIT 1)) AS model, coalesce(fuel_type, (SELECT fuel_type FROM k WHERE fuel_type IS NOT NULL GROUP BY fuel_type ORDER BY count(*) DESC, fuel_type LIMIT 1)) AS fuel_type, coalesce(region, (SELECT region FROM k WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)) AS region, coalesce(dealer, (SELECT dealer FROM k WHERE dealer IS NOT NULL GROUP BY dealer ORDER BY count(*) DESC, dealer LIMIT 1)) AS dealer,
       coalesce(units_sold, (SELECT median(units_sold) FROM k)) AS units_sold, coalesce(unit_price, (SELECT median(unit_price) FROM k)) AS unit_price, coalesce(discount_pct, (SELECT median(discount_pct) FROM k)) AS discount_pct FROM k)
SELECT *, round_even(units_sold * unit_price * (100 - discount_pct) / 100, 0) AS revenue FROM f
