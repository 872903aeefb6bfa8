-- Each line's revenue recomputed from its inputs and flagged when it disagrees.
SELECT batch_file, line_no, revenue AS old_revenue, round_even(units_sold * unit_price * (100.0 - discount_pct) / 100.0, 0) AS new_revenue,
       coalesce(abs(revenue - (units_sold * unit_price * (100.0 - discount_pct) / 100.0)) > 1, false) AS corrected
FROM (SELECT DISTINCT * FROM sale_feed)
