-- Negative discounts and zero units planted by seeded draws.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT sale_id, sale_date, brand, model, fuel_type, region, dealer, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'invalid:units_sold', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.02 THEN 0 ELSE units_sold END AS units_sold, unit_price, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'invalid:discount_pct', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.03 THEN -5 ELSE discount_pct END AS discount_pct, revenue FROM s
