-- Every sale plus a copy of the sampled ones with the fuel type upper-cased.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT * FROM s UNION ALL SELECT * REPLACE (upper(fuel_type) AS fuel_type) FROM s WHERE (CAST(('0x' || substr(md5(concat_ws(':', '42', 'near_duplicate', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.04
