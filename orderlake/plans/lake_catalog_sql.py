"""Independent SQL statement of the zone registration counts, in DuckDB's dialect."""

# Landed rows per UTC order date, for rows whose order time is ISO-8601 (offsets shifted to UTC).
ZONE_REGISTRATION_SQL = r"""
WITH dated AS (
    SELECT CASE WHEN regexp_matches(order_date, '(Z|[+-]\d{2}:\d{2})$')
                THEN try_cast(order_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE try_cast(replace(order_date, ' ', 'T') AS TIMESTAMP) END AS ts
    FROM landed_orders
    WHERE regexp_full_match(order_date,
          '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
)
SELECT CAST(year(ts) AS INTEGER) AS order_year, CAST(month(ts) AS INTEGER) AS order_month,
       CAST(day(ts) AS INTEGER) AS order_day, count(*) AS row_count
FROM dated
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""
