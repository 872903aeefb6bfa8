-- Per listed dealer: sales, revenue and home-region share.
WITH s AS (SELECT DISTINCT * FROM sale_ledger)
SELECT d.dealer_id, d.dealer_name, count(s.sale_id) AS sales,
       CAST(coalesce(sum(s.revenue), 0) AS BIGINT) AS total_revenue,
       CAST(coalesce(sum(CASE WHEN s.region = d.region THEN s.revenue END), 0) AS BIGINT) AS home_revenue,
       CASE WHEN coalesce(sum(s.revenue), 0) <> 0
            THEN 100.0 * coalesce(sum(CASE WHEN s.region = d.region THEN s.revenue END), 0) / sum(s.revenue) END
            AS home_share_pct
FROM dealer_directory d LEFT JOIN s ON s.dealer = d.dealer_name
GROUP BY d.dealer_id, d.dealer_name
