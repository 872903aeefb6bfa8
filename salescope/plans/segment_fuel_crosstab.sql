-- Revenue by revenue tertile and fuel type, zeros kept.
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
tg AS (SELECT s.fuel_type, s.revenue, lab.segment_label FROM s JOIN lab USING (dealer, region)),
cells AS (SELECT l.segment_label, f.fuel_type FROM (SELECT DISTINCT segment_label FROM lab) l,
                 (SELECT DISTINCT fuel_type FROM s WHERE fuel_type IS NOT NULL) f),
ct AS (SELECT c.segment_label, c.fuel_type, CAST(coalesce(sum(tg.revenue), 0) AS BIGINT) AS revenue
       FROM cells c LEFT JOIN tg ON tg.segment_label = c.segment_label AND tg.fuel_type = c.fuel_type
       GROUP BY c.segment_label, c.fuel_type)
SELECT * FROM ct
