-- The feed without exact duplicate rows.
SELECT DISTINCT * FROM sale_feed
