-- Each dealer's revenue as stored and with two percent higher prices and discounts of at most five percent.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
p AS (SELECT dealer, units_sold, revenue, unit_price, discount_pct, unit_price * 102 / 100 AS price, least(discount_pct, 5) AS discount FROM s),
n AS (SELECT *, units_sold * round_even(price, 0) * (100 - discount) / 100 AS r FROM p)
SELECT dealer, count(*) AS sales, count(*) FILTER (abs(unit_price - price) > 1) AS prices_changed,
       count(*) FILTER (abs(discount_pct - discount) > 1) AS discounts_changed, count(*) FILTER (abs(revenue - r) > 1) AS revenues_changed,
       CAST(sum(revenue) AS BIGINT) AS old_revenue, CAST(sum(round_even(r, 0)) AS BIGINT) AS new_revenue
FROM n GROUP BY dealer
