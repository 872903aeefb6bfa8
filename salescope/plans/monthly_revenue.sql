-- Revenue, units and sales per observed month.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS transactions
FROM s GROUP BY 1
