-- Valid sales with predictors and target.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0)
SELECT sale_id, units_sold, unit_price, discount_pct, brand, fuel_type, region, dealer, revenue FROM v
