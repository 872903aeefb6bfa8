-- Exact duplicate rows over all columns and over the sale columns.
WITH a AS (SELECT count(*) AS n FROM sale_feed GROUP BY sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks, batch_file, line_no, received_at),
s AS (SELECT count(*) AS n FROM sale_feed GROUP BY sale_id, sale_date, brand, model, fuel_type, region, dealer, units_sold, unit_price, discount_pct, revenue, remarks)
SELECT 'all_columns' AS column_set, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows FROM a
UNION ALL
SELECT 'sale_columns', CAST(sum(n) AS BIGINT), count(*), CAST(sum(n) - count(*) AS BIGINT) FROM s
