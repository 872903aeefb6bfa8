-- Fuel type, region and dealer upper-, lower-cased or padded per seeded draw.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT sale_id, sale_date, brand, model, CASE WHEN fuel_type IS NULL THEN fuel_type WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.12 THEN upper(fuel_type) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.24 THEN lower(fuel_type) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:fuel_type', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.33999999999999997 THEN '  ' || fuel_type || '  ' ELSE fuel_type END AS fuel_type, CASE WHEN region IS NULL THEN region WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.1 THEN upper(region) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.2 THEN lower(region) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:region', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.30000000000000004 THEN '  ' || region || '  ' ELSE region END AS region, CASE WHEN dealer IS NULL THEN dealer WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.0 THEN upper(dealer) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.0 THEN lower(dealer) WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'case:dealer', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.15 THEN '  ' || dealer || '  ' ELSE dealer END AS dealer, units_sold, unit_price, discount_pct, revenue FROM s
