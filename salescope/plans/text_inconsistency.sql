-- Padding and case variants per text column.
WITH u AS (SELECT 'sale_id' AS column_name, CAST(sale_id AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'brand' AS column_name, CAST(brand AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'model' AS column_name, CAST(model AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'fuel_type' AS column_name, CAST(fuel_type AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'region' AS column_name, CAST(region AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'dealer' AS column_name, CAST(dealer AS VARCHAR) AS value FROM sale_feed
      UNION ALL SELECT 'remarks' AS column_name, CAST(remarks AS VARCHAR) AS value FROM sale_feed),
raw AS (SELECT column_name, value, count(*) AS c FROM u WHERE value IS NOT NULL GROUP BY ALL),
nrm AS (SELECT column_name, lower(regexp_replace(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k, sum(c) AS nc,
               sum(CASE WHEN regexp_matches(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN c ELSE 0 END) AS w,
               sum(CASE WHEN c >= 2 THEN c ELSE 0 END) AS r FROM raw GROUP BY ALL),
pc AS (SELECT column_name, CAST(sum(w) AS BIGINT) AS padded,
              CAST(sum(CASE WHEN nc >= 2 THEN nc ELSE 0 END) AS BIGINT) AS normal_repeats,
              CAST(sum(r) AS BIGINT) AS raw_repeats FROM nrm GROUP BY ALL),
inc AS (SELECT column_name, padded, normal_repeats, raw_repeats,
               CAST(padded + greatest(normal_repeats - raw_repeats, 0) AS BIGINT) AS inconsistent FROM pc),
names AS (SELECT * FROM (VALUES ('sale_id'), ('brand'), ('model'), ('fuel_type'), ('region'), ('dealer'), ('remarks')) v(column_name))
SELECT names.column_name, coalesce(padded, 0) AS padded, coalesce(normal_repeats, 0) AS normal_repeats,
       coalesce(raw_repeats, 0) AS raw_repeats, coalesce(inconsistent, 0) AS inconsistent
FROM names LEFT JOIN inc USING (column_name)
