-- Null count and share for every feed column.
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE sale_id IS NULL) AS sale_id, count(*) FILTER (WHERE sale_date IS NULL) AS sale_date, count(*) FILTER (WHERE brand IS NULL) AS brand, count(*) FILTER (WHERE model IS NULL) AS model, count(*) FILTER (WHERE fuel_type IS NULL) AS fuel_type, count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE dealer IS NULL) AS dealer, count(*) FILTER (WHERE units_sold IS NULL) AS units_sold, count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, count(*) FILTER (WHERE discount_pct IS NULL) AS discount_pct, count(*) FILTER (WHERE revenue IS NULL) AS revenue, count(*) FILTER (WHERE remarks IS NULL) AS remarks, count(*) FILTER (WHERE batch_file IS NULL) AS batch_file, count(*) FILTER (WHERE line_no IS NULL) AS line_no, count(*) FILTER (WHERE received_at IS NULL) AS received_at FROM sale_feed),
l AS (UNPIVOT c ON sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks, batch_file, line_no, received_at INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       coalesce(round_even(CAST(missing AS DOUBLE) * 100.0 / nullif(n, 0), 2), 0.0) AS missing_pct
FROM l
