-- Quality snapshot of the events table (NaN counts as null).
WITH u AS (SELECT 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS value FROM (SELECT event_id, ts, user_id, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props FROM events)
      UNION ALL SELECT 'props' AS column_name, CAST(props AS VARCHAR) AS value FROM (SELECT event_id, ts, user_id, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props FROM events)),
raw AS (SELECT column_name, value, count(*) AS c FROM u WHERE value IS NOT NULL GROUP BY ALL),
nrm AS (SELECT column_name, lower(regexp_replace(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k, sum(c) AS nc,
               sum(CASE WHEN regexp_matches(value, '^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') THEN c ELSE 0 END) AS w,
               sum(CASE WHEN c >= 2 THEN c ELSE 0 END) AS r FROM raw GROUP BY ALL),
pc AS (SELECT column_name, CAST(sum(w) AS BIGINT) AS padded,
              CAST(sum(CASE WHEN nc >= 2 THEN nc ELSE 0 END) AS BIGINT) AS normal_repeats,
              CAST(sum(r) AS BIGINT) AS raw_repeats FROM nrm GROUP BY ALL),
inc AS (SELECT column_name, padded, normal_repeats, raw_repeats,
               CAST(padded + greatest(normal_repeats - raw_repeats, 0) AS BIGINT) AS inconsistent FROM pc),
m AS (SELECT count(*) AS row_count, CAST(count(*) FILTER (WHERE event_id IS NULL) + count(*) FILTER (WHERE ts IS NULL) + count(*) FILTER (WHERE user_id IS NULL) + count(*) FILTER (WHERE event_type IS NULL) + count(*) FILTER (WHERE value IS NULL) + count(*) FILTER (WHERE props IS NULL) AS BIGINT) AS missing_cells, NULL AS _unused FROM (SELECT event_id, ts, user_id, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props FROM events)),
d AS (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM (SELECT count(*) AS n FROM (SELECT event_id, ts, user_id, event_type, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, props FROM events) GROUP BY event_id, ts, user_id, event_type, value, props)),
i AS (SELECT CAST(coalesce(sum(inconsistent), 0) AS BIGINT) AS inconsistent_text FROM inc),
s AS (SELECT *, coalesce(round_even(CAST(missing_cells AS DOUBLE) * 100.0 / nullif(row_count * 6, 0), 2), 0.0) AS missing_pct FROM m, d, i)
SELECT row_count, CAST(6 AS INTEGER) AS column_count, missing_cells, missing_pct, duplicate_rows, inconsistent_text,
       greatest(0.0, round_even(100.0 - 2 * missing_pct - 100.0 * duplicate_rows / greatest(row_count, 1)
                                - 20.0 * inconsistent_text / greatest(row_count, 1), 1)) AS quality_score
FROM s
