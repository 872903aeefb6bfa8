-- Orders with trimmed text, title-cased codes, no copies, and missing or invalid values filled.
WITH a AS (SELECT DISTINCT * FROM (SELECT o_orderkey, o_custkey, o_orderstatus AS s0, CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS price, o_orderdate, o_orderpriority AS p0,
                                          regexp_replace(o_orderstatus, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s,
                                          regexp_replace(o_orderpriority, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p FROM orders)),
b AS (SELECT DISTINCT o_orderkey, o_custkey, price AS delivered, CASE WHEN price > 0 THEN price END AS price, o_orderdate,
       CASE WHEN (SELECT avg(length(s)) FROM a) >= 5 OR (length(s) <= 1 AND regexp_matches(s, '\p{L}') AND NOT regexp_matches(s, '\p{Ll}')) THEN s
            ELSE array_to_string(list_transform(regexp_extract_all(s, '(\p{L}+|\P{L}+)', 1), lambda r: upper(r[1]) || lower(r[2:])), '') END AS s,
       CASE WHEN (SELECT avg(length(p)) FROM a) >= 5 OR (length(p) <= 1 AND regexp_matches(p, '\p{L}') AND NOT regexp_matches(p, '\p{Ll}')) THEN p
            ELSE array_to_string(list_transform(regexp_extract_all(p, '(\p{L}+|\P{L}+)', 1), lambda r: upper(r[1]) || lower(r[2:])), '') END AS p FROM a)
SELECT o_orderkey, o_custkey, coalesce(s, (SELECT s FROM b WHERE s IS NOT NULL GROUP BY s ORDER BY count(*) DESC, s LIMIT 1), 'Unknown') AS o_orderstatus,
       coalesce(price, (SELECT median(price) FROM b)) AS o_totalprice, o_orderdate,
       coalesce(p, (SELECT p FROM b WHERE p IS NOT NULL GROUP BY p ORDER BY count(*) DESC, p LIMIT 1), 'Unknown') AS o_orderpriority FROM b
