-- First and last sale date, distinct sales and months.
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date, count(DISTINCT sale_id) AS sales,
       count(DISTINCT date_trunc('month', sale_date)) AS months
FROM sale_ledger
