-- Least-squares line of revenue on average discount within each revenue third.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
fr AS (SELECT dealer, region, fuel_type, sum(revenue) AS rev FROM s GROUP BY ALL),
tf AS (SELECT dealer, region, first(fuel_type ORDER BY rev DESC, fuel_type) AS top_fuel_type FROM fr GROUP BY ALL),
ag AS (SELECT dealer, region, CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(sum(units_sold) AS BIGINT) AS total_units,
              count(*) AS num_transactions, avg(unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount,
              count(DISTINCT fuel_type) AS fuel_type_diversity, count(DISTINCT brand) AS brand_diversity
       FROM s GROUP BY ALL),
e AS (SELECT ag.*, total_revenue / num_transactions AS avg_order_value, top_fuel_type,
             dealer || ' - ' || region AS entity_name, substr(dealer, 1, 4) || '-' || substr(region, 1, 1) AS short_tag
      FROM ag JOIN tf USING (dealer, region)),
rk AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, dealer, region) AS p, count(*) OVER () AS n FROM e),
lab AS (SELECT *, CASE WHEN 3 * (p - 1) < n THEN 'High-Value' WHEN 3 * (p - 1) < 2 * n THEN 'Mid-Value' ELSE 'Low-Value' END AS segment_label FROM rk),
points AS (SELECT dealer, region, avg_discount, total_revenue, segment_label FROM lab)
SELECT segment_label, count(*) AS entities,
       CASE WHEN min(avg_discount) < max(avg_discount) THEN regr_slope(total_revenue, avg_discount) END AS slope,
       CASE WHEN min(avg_discount) < max(avg_discount) THEN regr_intercept(total_revenue, avg_discount) END AS intercept,
       CASE WHEN min(avg_discount) < max(avg_discount) AND min(total_revenue) < max(total_revenue) THEN corr(total_revenue, avg_discount) ^ 2 END AS r2
FROM points GROUP BY 1
