-- The cleaned feed: dedup, text, dates, dedup, invalid numbers, imputation, revenue.
WITH raw AS (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct, revenue, remarks FROM sale_feed),
d1 AS (SELECT DISTINCT * FROM raw),
g AS (SELECT coalesce(avg(length(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_brand, coalesce(avg(length(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_model, coalesce(avg(length(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_fuel_type, coalesce(avg(length(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_region, coalesce(avg(length(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_dealer, coalesce(avg(length(regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) < 25, false) AS g_remarks FROM d1),
t AS (SELECT sale_id, coalesce(CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m-%d-%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%d/%m/%Y') AS DATE) END) AS sale_date, CASE WHEN (SELECT g_brand FROM g) THEN CASE WHEN length(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(brand, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS brand, CASE WHEN (SELECT g_model FROM g) THEN CASE WHEN length(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(model, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS model, CASE WHEN (SELECT g_fuel_type FROM g) THEN CASE WHEN length(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(fuel_type, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS fuel_type, CASE WHEN (SELECT g_region FROM g) THEN CASE WHEN length(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(region, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS region, CASE WHEN (SELECT g_dealer FROM g) THEN CASE WHEN length(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS dealer, units_sold, unit_price, discount_pct, revenue, CASE WHEN (SELECT g_remarks FROM g) THEN CASE WHEN length(regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 4 AND regexp_matches(regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{L}') AND NOT regexp_matches(regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '\p{Ll}') THEN regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END ELSE regexp_replace(remarks, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS remarks FROM d1),
d2 AS (SELECT DISTINCT * FROM t),
rv AS (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, CASE WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'units_sold' AND ((r.rule_name = 'positive' AND units_sold <= 0) OR (r.rule_name = 'non_negative' AND units_sold < 0))) THEN NULL ELSE units_sold END AS units_sold, CASE WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'unit_price' AND ((r.rule_name = 'positive' AND unit_price <= 0) OR (r.rule_name = 'non_negative' AND unit_price < 0))) THEN NULL ELSE unit_price END AS unit_price, CASE WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'discount_pct' AND ((r.rule_name = 'positive' AND discount_pct <= 0) OR (r.rule_name = 'non_negative' AND discount_pct < 0))) THEN NULL ELSE discount_pct END AS discount_pct, CASE WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'revenue' AND ((r.rule_name = 'positive' AND revenue <= 0) OR (r.rule_name = 'non_negative' AND revenue < 0))) THEN NULL ELSE revenue END AS revenue, remarks FROM d2),
med AS (SELECT median(CAST(units_sold AS DOUBLE)) AS m_units_sold, median(CAST(unit_price AS DOUBLE)) AS m_unit_price, median(CAST(discount_pct AS DOUBLE)) AS m_discount_pct, median(CAST(revenue AS DOUBLE)) AS m_revenue FROM rv),
mo_brand AS (SELECT coalesce((SELECT first(brand ORDER BY n DESC, brand) FROM (SELECT brand, count(*) AS n FROM rv WHERE brand IS NOT NULL GROUP BY brand)), 'Unknown') AS v),
mo_model AS (SELECT coalesce((SELECT first(model ORDER BY n DESC, model) FROM (SELECT model, count(*) AS n FROM rv WHERE model IS NOT NULL GROUP BY model)), 'Unknown') AS v),
mo_fuel_type AS (SELECT coalesce((SELECT first(fuel_type ORDER BY n DESC, fuel_type) FROM (SELECT fuel_type, count(*) AS n FROM rv WHERE fuel_type IS NOT NULL GROUP BY fuel_type)), 'Unknown') AS v),
mo_region AS (SELECT coalesce((SELECT first(region ORDER BY n DESC, region) FROM (SELECT region, count(*) AS n FROM rv WHERE region IS NOT NULL GROUP BY region)), 'Unknown') AS v),
mo_dealer AS (SELECT coalesce((SELECT first(dealer ORDER BY n DESC, dealer) FROM (SELECT dealer, count(*) AS n FROM rv WHERE dealer IS NOT NULL GROUP BY dealer)), 'Unknown') AS v),
mo_remarks AS (SELECT coalesce((SELECT first(remarks ORDER BY n DESC, remarks) FROM (SELECT remarks, count(*) AS n FROM rv WHERE remarks IS NOT NULL GROUP BY remarks)), 'Unknown') AS v),
fl AS (SELECT sale_id, sale_date, coalesce(brand, (SELECT v FROM mo_brand)) AS brand, coalesce(model, (SELECT v FROM mo_model)) AS model, coalesce(fuel_type, (SELECT v FROM mo_fuel_type)) AS fuel_type, coalesce(region, (SELECT v FROM mo_region)) AS region, coalesce(dealer, (SELECT v FROM mo_dealer)) AS dealer, coalesce(CAST(units_sold AS DOUBLE), (SELECT m_units_sold FROM med)) AS units_sold, coalesce(CAST(unit_price AS DOUBLE), (SELECT m_unit_price FROM med)) AS unit_price, coalesce(CAST(discount_pct AS DOUBLE), (SELECT m_discount_pct FROM med)) AS discount_pct, coalesce(CAST(revenue AS DOUBLE), (SELECT m_revenue FROM med)) AS revenue, coalesce(remarks, (SELECT v FROM mo_remarks)) AS remarks FROM rv),
fin AS (SELECT * REPLACE (round_even(units_sold * unit_price * (100.0 - discount_pct) / 100.0, 0) AS revenue) FROM fl)
SELECT * FROM fin
