-- Quality metrics and score per delivered file.
WITH u AS (SELECT batch_file, 'sale_id' AS column_name, CAST(sale_id AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'brand' AS column_name, CAST(brand AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'model' AS column_name, CAST(model AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'fuel_type' AS column_name, CAST(fuel_type AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'region' AS column_name, CAST(region AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'dealer' AS column_name, CAST(dealer AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT batch_file, 'remarks' AS column_name, CAST(remarks AS VARCHAR) AS value FROM sale_feed),
raw AS (SELECT batch_file, column_name, value, count(*) AS c FROM u WHERE value IS NOT NULL GROUP BY ALL),
nrm AS (SELECT batch_file, column_name, lower(regexp_replace(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k, sum(c) AS nc,
               sum(CASE WHEN regexp_matches(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN c ELSE 0 END) AS w,
               sum(CASE WHEN c >= 2 THEN c ELSE 0 END) AS r FROM raw GROUP BY ALL),
pc AS (SELECT batch_file, column_name, CAST(sum(w) AS BIGINT) AS padded,
              CAST(sum(CASE WHEN nc >= 2 THEN nc ELSE 0 END) AS BIGINT) AS normal_repeats,
              CAST(sum(r) AS BIGINT) AS raw_repeats FROM nrm GROUP BY ALL),
inc AS (SELECT batch_file, column_name, padded, normal_repeats, raw_repeats,
               CAST(padded + greatest(normal_repeats - raw_repeats, 0) AS BIGINT) AS inconsistent FROM pc),
m AS (SELECT batch_file, max(received_at) AS received_at, count(*) AS row_count,
             CAST(count(*) FILTER (WHERE sale_id IS NULL) + count(*) FILTER (WHERE sale_date IS NULL) + count(*) FILTER (WHERE brand IS NULL) + count(*) FILTER (WHERE model IS NULL) + count(*) FILTER (WHERE fuel_type IS NULL) + count(*) FILTER (WHERE region IS NULL) + count(*) FILTER (WHERE dealer IS NULL) + count(*) FILTER (WHERE units_sold IS NULL) + count(*) FILTER (WHERE unit_price IS NULL) + count(*) FILTER (WHERE discount_pct IS NULL) + count(*) FILTER (WHERE revenue IS NULL) + count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_cells
      FROM sale_feed GROUP BY batch_file),
d AS (SELECT batch_file, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
      FROM (SELECT batch_file, count(*) AS n FROM sale_feed GROUP BY batch_file, sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks) GROUP BY batch_file),
i AS (SELECT batch_file, CAST(sum(inconsistent) AS BIGINT) AS inconsistent_text FROM inc GROUP BY batch_file),
s AS (SELECT m.*, coalesce(d.duplicate_rows, 0) AS duplicate_rows, coalesce(i.inconsistent_text, 0) AS inconsistent_text,
             coalesce(round_even(CAST(missing_cells AS DOUBLE) * 100.0 / nullif(row_count * 12, 0), 2), 0.0) AS missing_pct
      FROM m LEFT JOIN d USING (batch_file) LEFT JOIN i USING (batch_file))
SELECT batch_file, received_at, row_count, missing_cells, missing_pct, duplicate_rows, inconsistent_text,
       greatest(0.0, round_even(100.0 - 2 * missing_pct - 100.0 * duplicate_rows / greatest(row_count, 1)
                                - 20.0 * inconsistent_text / greatest(row_count, 1), 1)) AS quality_score
FROM s
