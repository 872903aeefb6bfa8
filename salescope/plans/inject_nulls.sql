-- Prices, discounts, fuel types and regions blanked by seeded draws.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT sale_id, sale_date, brand, model, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:fuel_type', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.04 THEN NULL ELSE fuel_type END AS fuel_type, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:region', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.03 THEN NULL ELSE region END AS region, dealer, units_sold, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:unit_price', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.05 THEN NULL ELSE CAST(unit_price AS DOUBLE) END AS unit_price, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'null:discount_pct', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.06 THEN NULL ELSE CAST(discount_pct AS DOUBLE) END AS discount_pct, revenue FROM s
