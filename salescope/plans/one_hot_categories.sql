-- One-hot layout learned from training levels.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
sp AS (SELECT *, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'split', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.2 THEN 'test' ELSE 'train' END AS split FROM v),
lv AS (SELECT DISTINCT 0 AS ci, 'brand' AS column_name, brand AS level FROM sp WHERE split = 'train' AND brand IS NOT NULL
      UNION ALL SELECT DISTINCT 1 AS ci, 'fuel_type' AS column_name, fuel_type AS level FROM sp WHERE split = 'train' AND fuel_type IS NOT NULL
      UNION ALL SELECT DISTINCT 2 AS ci, 'region' AS column_name, region AS level FROM sp WHERE split = 'train' AND region IS NOT NULL
      UNION ALL SELECT DISTINCT 3 AS ci, 'dealer' AS column_name, dealer AS level FROM sp WHERE split = 'train' AND dealer IS NOT NULL),
sl AS (SELECT *, CAST(row_number() OVER (PARTITION BY ci ORDER BY level) - 1 AS INTEGER) AS slot FROM lv),
sz AS (SELECT ci, count(*) AS n FROM lv GROUP BY ci),
off AS (SELECT ci, coalesce(sum(n) OVER (ORDER BY ci ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sz)
SELECT column_name, level, slot, CAST(o + slot AS INTEGER) AS vector_offset, column_name || '_' || level AS feature_name
FROM sl JOIN off USING (ci)
