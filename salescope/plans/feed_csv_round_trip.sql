-- Feed sale columns as they come back from CSV: empty text and missing tokens are null.
SELECT CASE WHEN sale_id = '' OR sale_id IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE sale_id END AS sale_id, CASE WHEN sale_date = '' OR sale_date IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE sale_date END AS sale_date, CASE WHEN brand = '' OR brand IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE brand END AS brand, CASE WHEN model = '' OR model IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE model END AS model, CASE WHEN fuel_type = '' OR fuel_type IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE fuel_type END AS fuel_type, CASE WHEN region = '' OR region IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE region END AS region, CASE WHEN dealer = '' OR dealer IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE dealer END AS dealer, units_sold, unit_price, discount_pct, revenue, CASE WHEN remarks = '' OR remarks IN ('NA', 'NaN', 'null', 'None', 'N/A') THEN NULL ELSE remarks END AS remarks
FROM sale_feed
