-- Equal-width histogram of list-price residuals, automatic bin count.
WITH v AS (SELECT DISTINCT * FROM sale_ledger WHERE units_sold > 0 AND unit_price > 0 AND revenue >= 0),
p AS (SELECT CAST(v.revenue AS DOUBLE) AS y, v.units_sold * c.list_price * (100.0 - v.discount_pct) / 100.0 AS p
      FROM v JOIN model_catalog c USING (brand, model, fuel_type)),
r AS (SELECT y - p AS r FROM p),
st AS (SELECT count(*) AS n, min(r) AS lo, max(r) AS hi, quantile_cont(r, 0.75) - quantile_cont(r, 0.25) AS iqr FROM r),
w AS (SELECT *, CASE WHEN iqr > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3)) ELSE (hi - lo) / (log2(n) + 1) END AS width FROM st),
b AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / width) AS INTEGER)) END AS bins FROM w),
g AS (SELECT CAST(i AS INTEGER) AS bin, b.* FROM b, range(1, b.bins + 1) t(i)),
c AS (SELECT least(CAST(floor((r - lo) / (hi - lo) * bins) AS INTEGER) + 1, bins) AS bin, count(*) AS k FROM r, b WHERE hi > lo GROUP BY 1)
SELECT g.bin, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo + (g.bin - 1) * (hi - lo) / bins END AS lower,
       CASE WHEN hi = lo THEN lo + 0.5 WHEN g.bin = bins THEN hi ELSE lo + g.bin * (hi - lo) / bins END AS upper,
       CAST(CASE WHEN hi = lo THEN n ELSE coalesce(c.k, 0) END AS BIGINT) AS bin_count
FROM g LEFT JOIN c USING (bin)
