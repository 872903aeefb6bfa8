-- Values each known rule would null, per applicable rule.
WITH r AS (SELECT * FROM cleaning_rules
           WHERE column_name IN ('units_sold', 'unit_price', 'discount_pct', 'revenue', 'line_no') AND rule_name IN ('positive', 'non_negative')),
u AS (SELECT 'units_sold' AS column_name, CAST(units_sold AS DOUBLE) AS v FROM sale_feed
      UNION ALL SELECT 'unit_price' AS column_name, CAST(unit_price AS DOUBLE) AS v FROM sale_feed
      UNION ALL SELECT 'discount_pct' AS column_name, CAST(discount_pct AS DOUBLE) AS v FROM sale_feed
      UNION ALL SELECT 'revenue' AS column_name, CAST(revenue AS DOUBLE) AS v FROM sale_feed
      UNION ALL SELECT 'line_no' AS column_name, CAST(line_no AS DOUBLE) AS v FROM sale_feed)
SELECT r.rule_id, r.column_name, r.rule_name,
       CAST(count(u.v) FILTER (WHERE (r.rule_name = 'positive' AND u.v <= 0) OR (r.rule_name = 'non_negative' AND u.v < 0)) AS BIGINT) AS invalid
FROM r LEFT JOIN u ON u.column_name = r.column_name
GROUP BY r.rule_id, r.column_name, r.rule_name
