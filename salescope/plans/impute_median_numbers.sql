-- Exact median fill value and nulls filled per numeric column, after the rules.
WITH f AS (SELECT CASE WHEN units_sold IS NULL OR isnan(CAST(units_sold AS DOUBLE)) THEN NULL WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'units_sold' AND ((r.rule_name = 'positive' AND units_sold <= 0) OR (r.rule_name = 'non_negative' AND units_sold < 0))) THEN NULL ELSE CAST(units_sold AS DOUBLE) END AS units_sold, CASE WHEN unit_price IS NULL OR isnan(CAST(unit_price AS DOUBLE)) THEN NULL WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'unit_price' AND ((r.rule_name = 'positive' AND unit_price <= 0) OR (r.rule_name = 'non_negative' AND unit_price < 0))) THEN NULL ELSE CAST(unit_price AS DOUBLE) END AS unit_price, CASE WHEN discount_pct IS NULL OR isnan(CAST(discount_pct AS DOUBLE)) THEN NULL WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'discount_pct' AND ((r.rule_name = 'positive' AND discount_pct <= 0) OR (r.rule_name = 'non_negative' AND discount_pct < 0))) THEN NULL ELSE CAST(discount_pct AS DOUBLE) END AS discount_pct, CASE WHEN revenue IS NULL OR isnan(CAST(revenue AS DOUBLE)) THEN NULL WHEN EXISTS (SELECT 1 FROM cleaning_rules r WHERE r.column_name = 'revenue' AND ((r.rule_name = 'positive' AND revenue <= 0) OR (r.rule_name = 'non_negative' AND revenue < 0))) THEN NULL ELSE CAST(revenue AS DOUBLE) END AS revenue FROM sale_feed),
u AS (SELECT 'units_sold' AS column_name, units_sold AS v FROM f
      UNION ALL SELECT 'unit_price' AS column_name, unit_price AS v FROM f
      UNION ALL SELECT 'discount_pct' AS column_name, discount_pct AS v FROM f
      UNION ALL SELECT 'revenue' AS column_name, revenue AS v FROM f)
SELECT column_name, CAST(CASE WHEN count(v) = 0 THEN 0 ELSE count(*) - count(v) END AS BIGINT) AS nulls_filled,
       CAST(median(v) AS DOUBLE) AS fill_value
FROM u GROUP BY column_name
