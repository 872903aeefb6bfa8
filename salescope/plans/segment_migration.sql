-- Moves of dealer-regions between the revenue thirds of consecutive years.
WITH y AS (SELECT dealer, region, year(sale_date) AS year, sum(revenue) AS revenue FROM (SELECT DISTINCT * FROM sale_ledger) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, dealer, region) AS p, count(*) OVER (PARTITION BY year) AS n FROM y),
l AS (SELECT *, CASE WHEN 3 * (p - 1) < n THEN 'High-Value' WHEN 3 * (p - 1) < 2 * n THEN 'Mid-Value' ELSE 'Low-Value' END AS segment FROM r),
f AS (SELECT unnest(generate_series((SELECT min(year) FROM y), (SELECT max(year) FROM y) - 1)) AS from_year),
e AS (SELECT DISTINCT from_year, dealer, region FROM f JOIN l ON l.year IN (from_year, from_year + 1))
SELECT CAST(from_year AS INT) AS from_year, coalesce(a.segment, 'No Sales') AS from_segment, coalesce(b.segment, 'No Sales') AS to_segment, count(*) AS entities,
       CAST(coalesce(sum(a.revenue), 0) AS BIGINT) AS from_revenue, CAST(coalesce(sum(b.revenue), 0) AS BIGINT) AS to_revenue
FROM e LEFT JOIN l a ON a.dealer = e.dealer AND a.region = e.region AND a.year = from_year
LEFT JOIN l b ON b.dealer = e.dealer AND b.region = e.region AND b.year = from_year + 1 GROUP BY 1, 2, 3
