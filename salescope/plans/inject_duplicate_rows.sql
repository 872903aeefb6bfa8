-- Every sale plus an exact copy of the sampled ones.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT * FROM s UNION ALL SELECT * FROM s WHERE (CAST(('0x' || substr(md5(concat_ws(':', '42', 'duplicate', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.06
