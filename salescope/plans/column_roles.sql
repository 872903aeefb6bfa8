-- Role and ID flag of every feed column, from names and types.
SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal,
       CASE WHEN contains(lower(column_name), 'date') OR contains(lower(column_name), 'dob')
                 OR contains(lower(column_name), 'timestamp') OR column_type IN ('DATE', 'TIMESTAMP') THEN 'date'
            WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT', 'BOOLEAN') THEN 'numeric'
            ELSE 'text' END AS role,
       column_name = 'sale_id' AS is_id
FROM (DESCRIBE sale_feed)
