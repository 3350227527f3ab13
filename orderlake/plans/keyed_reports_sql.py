"""Independent SQL statements of the keyed-table jobs, in DuckDB's dialect.

Views are named like the tables.  Sequence numbers compare as numbers by
(digit count, text) after leading zeros are stripped.
"""

from orderlake.plans.order_reports_sql import CLEAN_ORDERS_CTE

# The current row per non-NULL order_id, valid or not.
CURRENT_ORDERS_CTE = """
WITH current_orders AS (
    SELECT * FROM landed_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY try_cast(processed_timestamp AS TIMESTAMP) DESC,
                 length(ltrim(kinesis_sequence_number, '0')) DESC,
                 ltrim(kinesis_sequence_number, '0') DESC) = 1
)
"""

# The latest write per customer_id.
CURRENT_PROFILES_CTE = """
WITH current_profiles AS (
    SELECT customer_id, age, location, created_date, loyalty_tier, email, total_purchases,
           last_purchase_date, changed_at
    FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
"""

KEYED_ORDERS_REBUILD_SQL = CURRENT_ORDERS_CTE + "SELECT * FROM current_orders"

LOOKUP_ORDERS_SQL = CURRENT_ORDERS_CTE + """
SELECT * FROM current_orders
WHERE order_id IN (SELECT key_value FROM key_requests WHERE key_kind = 'order_id' AND key_value IS NOT NULL)
"""

ORDERS_BY_CUSTOMER_SQL = CURRENT_ORDERS_CTE + """
SELECT * FROM current_orders
WHERE customer_id IN (SELECT key_value FROM key_requests
                      WHERE key_kind = 'customer_id' AND key_value IS NOT NULL)
"""

LOOKUP_CUSTOMERS_SQL = CURRENT_PROFILES_CTE + """
SELECT * FROM current_profiles
WHERE customer_id IN (SELECT key_value FROM key_requests
                      WHERE key_kind = 'customer_id' AND key_value IS NOT NULL)
"""

CUSTOMER_PROFILE_UPSERT_SQL = CURRENT_PROFILES_CTE + "SELECT * FROM current_profiles"

CUSTOMER_ORDER_HISTORY_SQL = CLEAN_ORDERS_CTE + """
, keys AS (
    SELECT DISTINCT key_value AS customer_id FROM key_requests
    WHERE key_kind = 'customer_id' AND key_value IS NOT NULL
),
profiles AS (
    SELECT customer_id, loyalty_tier, email FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_seq DESC) = 1
),
ordered AS (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM landed_orders
    WHERE order_id IS NOT NULL GROUP BY customer_id
),
cleaned AS (
    SELECT customer_id, count(*) AS n,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM clean GROUP BY customer_id
)
SELECT k.customer_id, p.loyalty_tier, p.email,
       CAST(coalesce(o.n, 0) AS BIGINT) AS current_orders,
       CAST(coalesce(c.n, 0) AS BIGINT) AS clean_orders,
       coalesce(c.revenue, 0.0) AS clean_revenue
FROM keys k
LEFT JOIN profiles p USING (customer_id)
LEFT JOIN ordered o USING (customer_id)
LEFT JOIN cleaned c USING (customer_id)
"""

TABLE_OVERVIEW_SQL = """
SELECT 'orders' AS table_name, count(DISTINCT order_id) AS row_count, min(order_id) AS first_key
FROM landed_orders WHERE order_id IS NOT NULL
UNION ALL
SELECT 'customers', count(DISTINCT customer_id), min(customer_id)
FROM profile_writes WHERE customer_id IS NOT NULL
"""

# Profiles built at the default run time 2026-03-30T00:00:00.
CUSTOMER_PROFILES_FROM_ORDERS_SQL = """
SELECT customer_id, customer_age AS age, customer_location AS location,
       customer_id || '@example.com' AS email, 0 AS total_purchases,
       '2026-03-30T00:00:00' AS created_date, '2026-03-30T00:00:00' AS last_purchase_date
FROM landed_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY try_cast(processed_timestamp AS TIMESTAMP) DESC,
             length(ltrim(kinesis_sequence_number, '0')) DESC,
             ltrim(kinesis_sequence_number, '0') DESC) = 1
"""
