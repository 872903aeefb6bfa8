-- Each sale once with positive units and price and non-negative revenue.
SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0
