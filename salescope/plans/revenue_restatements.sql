-- Per arrival month-end, every sale's latest version received by then, summed per sale month.
WITH l AS (SELECT regexp_replace(sale_id, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sale_id, regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS d,
                  coalesce(revenue, 0) AS revenue, received_at, batch_file, line_no FROM sale_feed),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS DATE) AS as_of_month
      FROM sale_feed),
v AS (SELECT as_of_month, d, revenue FROM m JOIN l ON received_at < as_of_month + INTERVAL 1 MONTH WHERE sale_id <> ''
      QUALIFY row_number() OVER (PARTITION BY as_of_month, sale_id ORDER BY received_at DESC, batch_file DESC, line_no DESC) = 1),
s AS (SELECT as_of_month, CAST(date_trunc('month', coalesce(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%m-%d-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END,
         CASE WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END)) AS DATE) AS sale_month, revenue FROM v),
t AS (SELECT sale_month, as_of_month, count(*) AS sales, sum(revenue) AS revenue FROM s WHERE sale_month <= as_of_month GROUP BY ALL),
g AS (SELECT f.sale_month, m.as_of_month FROM (SELECT sale_month, min(as_of_month) AS first FROM t GROUP BY 1) f JOIN m ON m.as_of_month >= f.first)
SELECT sale_month, as_of_month, CAST(coalesce(sales, 0) AS BIGINT) AS sales, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CAST(coalesce(revenue, 0) - coalesce(lag(coalesce(revenue, 0)) OVER (PARTITION BY sale_month ORDER BY as_of_month), 0) AS BIGINT) AS revenue_change
FROM g LEFT JOIN t USING (sale_month, as_of_month)
