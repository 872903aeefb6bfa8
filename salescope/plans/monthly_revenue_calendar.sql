-- Every calendar month in range, keyed by month end; empty months as zero.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(revenue) AS revenue, count(*) AS n
      FROM s GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT last_day(cal.month) AS month_end, CAST(coalesce(m.revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(m.n, 0) AS BIGINT) AS transactions
FROM cal LEFT JOIN m USING (month)
