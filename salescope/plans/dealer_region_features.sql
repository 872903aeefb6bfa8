-- One row per dealer and region with its features.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
fr AS (SELECT dealer, region, fuel_type, sum(revenue) AS rev FROM s GROUP BY ALL),
tf AS (SELECT dealer, region, first(fuel_type ORDER BY rev DESC, fuel_type) AS top_fuel_type FROM fr GROUP BY ALL),
ag AS (SELECT dealer, region, CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(sum(units_sold) AS BIGINT) AS total_units,
              count(*) AS num_transactions, avg(unit_price) AS avg_unit_price, avg(discount_pct) AS avg_discount,
              count(DISTINCT fuel_type) AS fuel_type_diversity, count(DISTINCT brand) AS brand_diversity
       FROM s GROUP BY ALL),
e AS (SELECT ag.*, total_revenue / num_transactions AS avg_order_value, top_fuel_type,
             dealer || ' - ' || region AS entity_name, substr(dealer, 1, 4) || '-' || substr(region, 1, 1) AS short_tag
      FROM ag JOIN tf USING (dealer, region))
SELECT * FROM e
