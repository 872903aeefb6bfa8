-- Reported revenue per sale month over each delivered line once.
WITH l AS (SELECT DISTINCT * FROM sale_feed),
t AS (SELECT regexp_replace(sale_date, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s,
             revenue, received_at FROM l),
d AS (SELECT coalesce(
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(s, '%m-%d-%Y') AS DATE) END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s, '%m/%d/%Y') AS DATE) END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(s, '%d-%m-%Y') AS DATE) END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END) AS d,
        revenue, received_at FROM t)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS lines,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue, max(received_at) AS last_received
FROM d WHERE d IS NOT NULL GROUP BY 1
