-- KPIs per dealer status and opening year, with groups that have no sales.
WITH o AS (SELECT dealer_name, arg_min(status, dealer_id) AS status, arg_min(year(opened_on), dealer_id) AS opened_year
           FROM dealer_directory GROUP BY dealer_name),
b AS (SELECT status, opened_year, brand, sum(revenue) AS revenue, sum(units_sold) AS units, count(*) AS n
      FROM (SELECT DISTINCT * FROM sale_ledger) JOIN o ON dealer = dealer_name GROUP BY ALL),
k AS (SELECT status, opened_year, sum(revenue) AS revenue, sum(units) AS units, sum(n) AS n,
             first(brand ORDER BY revenue DESC, brand) AS top_brand FROM b GROUP BY ALL),
g AS (SELECT status, year(opened_on) AS opened_year, count(*) AS dealers FROM dealer_directory GROUP BY ALL)
SELECT status, opened_year, dealers, CAST(coalesce(revenue, 0) AS BIGINT) AS total_revenue, CAST(coalesce(units, 0) AS BIGINT) AS total_units,
       CAST(coalesce(n, 0) AS BIGINT) AS transactions, CAST(revenue AS DOUBLE) / n AS avg_order_value, top_brand
FROM g LEFT JOIN k USING (status, opened_year)
