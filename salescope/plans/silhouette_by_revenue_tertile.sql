-- Exact silhouette of the revenue tertiles over all entity pairs.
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
st AS (SELECT avg(total_revenue) AS m_total_revenue, stddev_pop(total_revenue) AS s_total_revenue, avg(total_units) AS m_total_units, stddev_pop(total_units) AS s_total_units, avg(num_transactions) AS m_num_transactions, stddev_pop(num_transactions) AS s_num_transactions, avg(avg_unit_price) AS m_avg_unit_price, stddev_pop(avg_unit_price) AS s_avg_unit_price, avg(avg_discount) AS m_avg_discount, stddev_pop(avg_discount) AS s_avg_discount, avg(fuel_type_diversity) AS m_fuel_type_diversity, stddev_pop(fuel_type_diversity) AS s_fuel_type_diversity, avg(avg_order_value) AS m_avg_order_value, stddev_pop(avg_order_value) AS s_avg_order_value FROM e),
z AS (SELECT dealer, region, CASE WHEN s_total_revenue = 0 OR s_total_revenue IS NULL THEN 0.0 ELSE (total_revenue - m_total_revenue) / s_total_revenue END AS z_total_revenue, CASE WHEN s_total_units = 0 OR s_total_units IS NULL THEN 0.0 ELSE (total_units - m_total_units) / s_total_units END AS z_total_units, CASE WHEN s_num_transactions = 0 OR s_num_transactions IS NULL THEN 0.0 ELSE (num_transactions - m_num_transactions) / s_num_transactions END AS z_num_transactions, CASE WHEN s_avg_unit_price = 0 OR s_avg_unit_price IS NULL THEN 0.0 ELSE (avg_unit_price - m_avg_unit_price) / s_avg_unit_price END AS z_avg_unit_price, CASE WHEN s_avg_discount = 0 OR s_avg_discount IS NULL THEN 0.0 ELSE (avg_discount - m_avg_discount) / s_avg_discount END AS z_avg_discount, CASE WHEN s_fuel_type_diversity = 0 OR s_fuel_type_diversity IS NULL THEN 0.0 ELSE (fuel_type_diversity - m_fuel_type_diversity) / s_fuel_type_diversity END AS z_fuel_type_diversity, CASE WHEN s_avg_order_value = 0 OR s_avg_order_value IS NULL THEN 0.0 ELSE (avg_order_value - m_avg_order_value) / s_avg_order_value END AS z_avg_order_value FROM e, st),
rk AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, dealer, region) AS p, count(*) OVER () AS n FROM e),
lab AS (SELECT dealer, region, CASE WHEN 3 * (p - 1) < n THEN 'High-Value' WHEN 3 * (p - 1) < 2 * n THEN 'Mid-Value' ELSE 'Low-Value' END AS segment_label FROM rk),
pt AS (SELECT z.*, lab.segment_label FROM z JOIN lab USING (dealer, region)),
pairs AS (SELECT a.dealer, a.region, a.segment_label AS own, b.segment_label AS other, sqrt((a.z_total_revenue - b.z_total_revenue) ^ 2 + (a.z_total_units - b.z_total_units) ^ 2 + (a.z_num_transactions - b.z_num_transactions) ^ 2 + (a.z_avg_unit_price - b.z_avg_unit_price) ^ 2 + (a.z_avg_discount - b.z_avg_discount) ^ 2 + (a.z_fuel_type_diversity - b.z_fuel_type_diversity) ^ 2 + (a.z_avg_order_value - b.z_avg_order_value) ^ 2) AS d
          FROM pt a JOIN pt b ON NOT (a.dealer = b.dealer AND a.region = b.region)),
sz AS (SELECT segment_label, count(*) AS m FROM pt GROUP BY 1),
md AS (SELECT dealer, region, own, other, avg(d) AS md FROM pairs GROUP BY ALL),
ab AS (SELECT p.dealer, p.region, p.segment_label AS own, sz.m,
              (SELECT md FROM md WHERE md.dealer = p.dealer AND md.region = p.region AND md.other = p.segment_label) AS a,
              (SELECT min(md) FROM md WHERE md.dealer = p.dealer AND md.region = p.region AND md.other <> p.segment_label) AS b
       FROM pt p JOIN sz ON sz.segment_label = p.segment_label),
sc AS (SELECT own AS label, CASE WHEN m <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT label, count(*) AS entities, avg(s) AS silhouette FROM sc GROUP BY label
UNION ALL SELECT 'All', count(*), avg(s) FROM sc
