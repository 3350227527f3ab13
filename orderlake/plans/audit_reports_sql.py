"""Independent SQL statements of the line-zone audits, in DuckDB's dialect."""

from orderlake.plans.keyed_reports_sql import CURRENT_ORDERS_CTE
from orderlake.plans.order_reports_sql import CLEAN_ORDERS_CTE

# Pricing rule in integer cents, rounding half away from zero.
PRICING_AUDIT_SQL = CURRENT_ORDERS_CTE + """
, expected AS (
    SELECT order_id, subtotal, discount_amount, total_amount,
           CAST(round(price * 100) AS HUGEINT) * quantity AS sub_c,
           discount_percentage AS pct
    FROM current_orders
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount_percentage IS NOT NULL
),
cents AS (
    SELECT *, sign(sub_c * pct) * ((abs(sub_c * pct) + 50) // 100) AS disc_c FROM expected
),
flags AS (
    SELECT *, sub_c - disc_c AS total_c,
           subtotal IS NULL OR abs(CAST(subtotal AS DECIMAL(20,6)) - sub_c / 100) >= 0.005 AS bad_sub,
           discount_amount IS NULL OR abs(CAST(discount_amount AS DECIMAL(20,6)) - disc_c / 100) >= 0.005 AS bad_disc,
           total_amount IS NULL OR abs(CAST(total_amount AS DECIMAL(20,6)) - (sub_c - disc_c) / 100) >= 0.005
               AS bad_total
    FROM cents
)
SELECT order_id, subtotal, discount_amount, total_amount,
       CAST(sub_c AS DOUBLE) / 100 AS expected_subtotal,
       CAST(disc_c AS DOUBLE) / 100 AS expected_discount,
       CAST(total_c AS DOUBLE) / 100 AS expected_total,
       concat_ws(',', CASE WHEN bad_sub THEN 'subtotal' END, CASE WHEN bad_disc THEN 'discount' END,
                 CASE WHEN bad_total THEN 'total' END) AS mismatch
FROM flags
WHERE bad_sub OR bad_disc OR bad_total
"""

DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id,
       count(*) AS row_count,
       count(DISTINCT (kinesis_sequence_number, kinesis_partition_key, processed_timestamp, order_id,
                       customer_id, product_name, category, quantity, price, subtotal, discount_percentage,
                       discount_amount, total_amount, order_date, customer_age, customer_location,
                       payment_method, shipping_method, is_prime_member, device_type,
                       session_duration_seconds, items_viewed, is_returning_customer, referral_source,
                       promo_code_used, estimated_delivery_days)) AS distinct_rows,
       count(DISTINCT total_amount) AS distinct_totals,
       min(try_cast(processed_timestamp AS TIMESTAMP)) AS first_processed,
       max(try_cast(processed_timestamp AS TIMESTAMP)) AS last_processed
FROM landed_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
"""

RULE_SET_DIFFERENCES_SQL = CLEAN_ORDERS_CTE + """
, checked AS (
    SELECT
        customer_age IS NULL OR customer_segment <> CASE
            WHEN customer_age < 25 THEN 'Gen Z' WHEN customer_age < 40 THEN 'Millennial'
            WHEN customer_age < 55 THEN 'Gen X' ELSE 'Boomer' END AS seg_diff,
        (total_amount >= 500) <> (total_amount > 500) AS hv_diff,
        CAST(substr(order_date, 1, 10) AS DATE) <> CAST(order_ts AS DATE) AS day_diff
    FROM clean
)
SELECT 'segment' AS rule, count(*) AS orders_compared, CAST(count_if(seg_diff) AS BIGINT) AS orders_differing
FROM checked
UNION ALL SELECT 'high_value', count(*), CAST(count_if(hv_diff) AS BIGINT) FROM checked
UNION ALL SELECT 'order_day', count(*), CAST(count_if(day_diff) AS BIGINT) FROM checked
"""

LATE_ARRIVAL_PROFILE_SQL = CLEAN_ORDERS_CTE + """
, lateness AS (
    SELECT CAST(floor((epoch_us(try_cast(processed_timestamp AS TIMESTAMP)) - epoch_us(order_ts))
                      / 86400000000.0) AS INTEGER) AS lateness_days
    FROM clean
)
SELECT lateness_days, count(*) AS order_count,
       count(*) / sum(count(*)) OVER () AS order_share,
       lateness_days >= 8 AS beyond_eight_days
FROM lateness
GROUP BY lateness_days
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = CLEAN_ORDERS_CTE + """
SELECT customer_id, count(*) AS order_count,
       count(DISTINCT customer_age) AS distinct_ages,
       count(DISTINCT customer_location) AS distinct_locations,
       count(DISTINCT customer_segment) AS distinct_segments
FROM clean
GROUP BY customer_id
HAVING count(DISTINCT customer_segment) > 1
"""
