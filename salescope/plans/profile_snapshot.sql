-- One-row quality snapshot of the feed's sale columns.
WITH u AS (SELECT 'sale_id' AS column_name, CAST(sale_id AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'brand' AS column_name, CAST(brand AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'model' AS column_name, CAST(model AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'fuel_type' AS column_name, CAST(fuel_type AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'region' AS column_name, CAST(region AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'dealer' AS column_name, CAST(dealer AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)
      UNION ALL SELECT 'remarks' AS column_name, CAST(remarks AS VARCHAR) AS value FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)),
raw AS (SELECT column_name, value, count(*) AS c FROM u WHERE value IS NOT NULL GROUP BY ALL),
nrm AS (SELECT column_name, lower(regexp_replace(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k, sum(c) AS nc,
               sum(CASE WHEN regexp_matches(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN c ELSE 0 END) AS w,
               sum(CASE WHEN c >= 2 THEN c ELSE 0 END) AS r FROM raw GROUP BY ALL),
pc AS (SELECT column_name, CAST(sum(w) AS BIGINT) AS padded,
              CAST(sum(CASE WHEN nc >= 2 THEN nc ELSE 0 END) AS BIGINT) AS normal_repeats,
              CAST(sum(r) AS BIGINT) AS raw_repeats FROM nrm GROUP BY ALL),
inc AS (SELECT column_name, padded, normal_repeats, raw_repeats,
               CAST(padded + greatest(normal_repeats - raw_repeats, 0) AS BIGINT) AS inconsistent FROM pc),
m AS (SELECT count(*) AS row_count, CAST(count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE sale_date IS NULL) + count(*) FILTER (WHERE brand IS NULL) + count(*) FILTER (WHERE model IS NULL) + count(*) FILTER (WHERE fuel_type IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE dealer IS NULL) + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE unit_price IS NULL) + count(*) FILTER (WHERE discount_pct IS NULL) + count(*) FILTER (WHERE revenue IS NULL) + count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_cells, map_from_entries(list_filter([struct_pack(k := 'sale_id', v := CAST(count(*) FILTER (WHERE sale_id IS NULL) AS BIGINT)), struct_pack(k := 'sale_date', v := CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT)), struct_pack(k := 'brand', v := CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT)), struct_pack(k := 'model', v := CAST(count(*) FILTER (WHERE model IS NULL) AS BIGINT)), struct_pack(k := 'fuel_type', v := CAST(count(*) FILTER (WHERE fuel_type IS NULL) AS BIGINT)), struct_pack(k := 'region', v := CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT)), struct_pack(k := 'dealer', v := CAST(count(*) FILTER (WHERE dealer IS NULL) AS BIGINT)), struct_pack(k := 'units_sold', v := CAST(count(*) FILTER (WHERE units_sold IS NULL) AS BIGINT)), struct_pack(k := 'unit_price', v := CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT)), struct_pack(k := 'discount_pct', v := CAST(count(*) FILTER (WHERE discount_pct IS NULL) AS BIGINT)), struct_pack(k := 'revenue', v := CAST(count(*) FILTER (WHERE revenue IS NULL) AS BIGINT)), struct_pack(k := 'remarks', v := CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT))], lambda x: x.v > 0)) AS missing_by_column FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed)),
d AS (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks FROM sale_feed) GROUP BY sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks)),
i AS (SELECT CAST(coalesce(sum(inconsistent), 0) AS BIGINT) AS inconsistent_text FROM inc),
s AS (SELECT *, coalesce(round_even(CAST(missing_cells AS DOUBLE) * 100.0 / nullif(row_count * 12, 0), 2), 0.0) AS missing_pct FROM m, d, i)
SELECT row_count, CAST(12 AS INTEGER) AS column_count, missing_cells, missing_pct, duplicate_rows, inconsistent_text,
       greatest(0.0, round_even(100.0 - 2 * missing_pct - 100.0 * duplicate_rows / greatest(row_count, 1)
                                - 20.0 * inconsistent_text / greatest(row_count, 1), 1)) AS quality_score, missing_by_column
FROM s
