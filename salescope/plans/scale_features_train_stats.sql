-- Numeric predictors z-scored with training statistics.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
sp AS (SELECT *, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '42', 'split', sale_id)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.2 THEN 'test' ELSE 'train' END AS split FROM v),
st AS (SELECT avg(units_sold) AS m_units_sold, stddev_pop(units_sold) AS s_units_sold, avg(unit_price) AS m_unit_price, stddev_pop(unit_price) AS s_unit_price, avg(discount_pct) AS m_discount_pct, stddev_pop(discount_pct) AS s_discount_pct FROM sp WHERE split = 'train')
SELECT sale_id, split, CASE WHEN s_units_sold = 0 OR s_units_sold IS NULL THEN 0.0 ELSE (units_sold - m_units_sold) / s_units_sold END AS z_units_sold, CASE WHEN s_unit_price = 0 OR s_unit_price IS NULL THEN 0.0 ELSE (unit_price - m_unit_price) / s_unit_price END AS z_unit_price, CASE WHEN s_discount_pct = 0 OR s_discount_pct IS NULL THEN 0.0 ELSE (discount_pct - m_discount_pct) / s_discount_pct END AS z_discount_pct
FROM sp, st
