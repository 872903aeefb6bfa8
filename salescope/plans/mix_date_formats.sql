-- Sale dates written in one of three layouts per seeded draw.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT sale_id, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'date:sale_date', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.6 THEN strftime(sale_date, '%Y-%m-%d') WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'date:sale_date', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.8 THEN strftime(sale_date, '%d-%m-%Y') ELSE strftime(sale_date, '%d/%m/%Y') END AS sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue FROM s
