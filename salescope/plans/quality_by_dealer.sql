-- Missing, duplicated, undated and invalid values per normalised dealer.
WITH f AS (SELECT *, lower(regexp_replace(dealer, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS dealer_key FROM sale_feed),
m AS (SELECT dealer_key, count(*) AS row_count,
             CAST(count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE sale_date IS NULL) + count(*) FILTER (WHERE brand IS NULL) + count(*) FILTER (WHERE model IS NULL) + count(*) FILTER (WHERE fuel_type IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE dealer IS NULL) + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE unit_price IS NULL) + count(*) FILTER (WHERE discount_pct IS NULL) + count(*) FILTER (WHERE revenue IS NULL) + count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_cells,
             count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m-%d-%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%d-%m-%Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%d/%m/%Y') AS DATE) END) IS NULL) AS bad_dates,
             count(*) FILTER (WHERE coalesce(units_sold <= 0 OR unit_price <= 0 OR discount_pct < 0, false)) AS invalid_numbers
      FROM f GROUP BY dealer_key),
d AS (SELECT dealer_key, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
      FROM (SELECT dealer_key, count(*) AS n FROM f GROUP BY dealer_key, sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks, batch_file, line_no, received_at) GROUP BY dealer_key)
SELECT m.dealer_key, row_count, missing_cells, CAST(coalesce(duplicate_rows, 0) AS BIGINT) AS duplicate_rows,
       CAST(bad_dates AS BIGINT) AS bad_dates, CAST(invalid_numbers AS BIGINT) AS invalid_numbers
FROM m LEFT JOIN d ON m.dealer_key IS NOT DISTINCT FROM d.dealer_key
