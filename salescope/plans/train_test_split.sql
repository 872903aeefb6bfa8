-- Seeded 80/20 split of the modelling rows.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
sp AS (SELECT *, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'split', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.2 THEN 'test' ELSE 'train' END AS split FROM v)
SELECT sale_id, split FROM sp
