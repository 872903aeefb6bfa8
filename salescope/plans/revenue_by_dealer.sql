-- Revenue per dealer with distinct regions and rank.
WITH s AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT dealer, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
             count(*) AS transactions, count(DISTINCT region) AS regions FROM s GROUP BY dealer)
SELECT dealer, revenue, units, transactions, regions,
       CAST(row_number() OVER (ORDER BY revenue DESC, dealer) AS INTEGER) AS revenue_rank
FROM g
