-- The ledger with every data-entry fault applied by seeded draws (copy number 0, 1 or 2 in the draw key).
WITH s AS (SELECT DISTINCT *, 0 AS copy FROM sale_ledger),
n AS (SELECT sale_id, sale_date, brand, model, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:fuel_type', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.04 THEN NULL ELSE fuel_type END AS fuel_type, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:region', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.03 THEN NULL ELSE region END AS region, dealer, units_sold, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:unit_price', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.05 THEN NULL ELSE CAST(unit_price AS DOUBLE) END AS unit_price, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:discount_pct', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.06 THEN NULL ELSE CAST(discount_pct AS DOUBLE) END AS discount_pct, revenue, copy FROM s),
c AS (SELECT * FROM n
      UNION ALL SELECT * REPLACE (1 AS copy) FROM n WHERE (CAST(('0x' || substr(md5(concat_ws(':', '42', 'duplicate', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.06
      UNION ALL SELECT * REPLACE (upper(fuel_type) AS fuel_type, 2 AS copy) FROM n WHERE (CAST(('0x' || substr(md5(concat_ws(':', '42', 'near_duplicate', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.04),
p AS (SELECT sale_id, sale_date, brand, model, CASE WHEN fuel_type IS NULL THEN fuel_type WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.12 THEN upper(fuel_type) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.24 THEN lower(fuel_type) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.33999999999999997 THEN '  ' || fuel_type || '  ' ELSE fuel_type END AS fuel_type, CASE WHEN region IS NULL THEN region WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.1 THEN upper(region) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.2 THEN lower(region) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.30000000000000004 THEN '  ' || region || '  ' ELSE region END AS region, CASE WHEN dealer IS NULL THEN dealer WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.0 THEN upper(dealer) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.0 THEN lower(dealer) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.15 THEN '  ' || dealer || '  ' ELSE dealer END AS dealer, units_sold, unit_price, discount_pct, revenue, copy FROM c),
d AS (SELECT sale_id, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'date:sale_date', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.6 THEN strftime(sale_date, '%Y-%m-%d') WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'date:sale_date', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.8 THEN strftime(sale_date, '%d-%m-%Y') ELSE strftime(sale_date, '%d/%m/%Y') END AS sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, copy FROM p),
i AS (SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'invalid:units_sold', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.02 THEN 0 ELSE units_sold END AS units_sold, unit_price, CASE WHEN discount_pct IS NOT NULL AND (CAST(('0x' || substr(md5(concat_ws(':', '42', 'invalid:discount_pct', sale_id, CAST(copy AS VARCHAR))), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.03 THEN -5.0 ELSE discount_pct END AS discount_pct, revenue, copy FROM d)
SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue FROM i
