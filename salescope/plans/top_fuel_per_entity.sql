-- Fuel type with the most revenue per dealer and region.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
fr AS (SELECT dealer, region, fuel_type, sum(revenue) AS rev FROM s GROUP BY ALL)
SELECT dealer, region, first(fuel_type ORDER BY rev DESC, fuel_type) AS top_fuel_type,
       CAST(max(rev) AS BIGINT) AS fuel_revenue, CAST(sum(rev) AS BIGINT) AS entity_revenue
FROM fr GROUP BY dealer, region
