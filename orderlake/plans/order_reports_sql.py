"""Independent SQL statements of the clean-order reports, for checking them.

They are written in DuckDB's dialect over views named like the tables
(``landed_orders`` and so on) and state what each report returns without
sharing any code with the Spark plans.  DuckDB numbers Sunday 0, so weekdays
add one; its ``year`` is BIGINT, so calendar parts are cast to INTEGER.
"""

# Valid orders, one current row per order_id, with the UTC order time and batch labels.
CLEAN_ORDERS_CTE = r"""
WITH valid AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '(Z|[+-]\d{2}:\d{2})$')
             THEN try_cast(order_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
             ELSE try_cast(replace(order_date, ' ', 'T') AS TIMESTAMP) END AS order_ts
    FROM landed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND price > 0 AND quantity > 0 AND total_amount > 0
      AND regexp_full_match(order_date,
          '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?')
),
clean AS (
    SELECT *,
        CAST(year(order_ts) AS INTEGER) AS order_year,
        CAST(month(order_ts) AS INTEGER) AS order_month,
        CAST(day(order_ts) AS INTEGER) AS order_day,
        CAST(hour(order_ts) AS INTEGER) AS order_hour,
        CAST(dayofweek(order_ts) + 1 AS INTEGER) AS order_weekday,
        CASE WHEN customer_age < 25 THEN 'Gen Z' WHEN customer_age < 40 THEN 'Millennial'
             WHEN customer_age < 55 THEN 'Gen X' WHEN customer_age < 70 THEN 'Boomer'
             ELSE 'Silent' END AS customer_segment,
        CASE WHEN hour(order_ts) < 6 THEN 'Night' WHEN hour(order_ts) < 12 THEN 'Morning'
             WHEN hour(order_ts) < 18 THEN 'Afternoon' ELSE 'Evening' END AS day_part
    FROM valid
    WHERE order_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY try_cast(processed_timestamp AS TIMESTAMP) DESC,
                 length(ltrim(kinesis_sequence_number, '0')) DESC,
                 ltrim(kinesis_sequence_number, '0') DESC) = 1
)
"""

DAILY_SUMMARY_SQL = CLEAN_ORDERS_CTE + """
SELECT order_year, order_month, order_day, order_weekday,
       order_weekday IN (1, 7) AS is_weekend,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       max(total_amount) AS max_order_value,
       min(total_amount) AS min_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       avg(discount_percentage) AS avg_discount_rate,
       CAST(count_if(discount_percentage > 0) AS BIGINT) AS discounted_orders,
       CAST(count_if(total_amount >= 500) AS BIGINT) AS high_value_orders,
       CAST(count_if(is_prime_member) AS BIGINT) AS prime_orders,
       count(*) / count(DISTINCT customer_id) AS conversion_rate
FROM clean
GROUP BY ALL
ORDER BY order_year, order_month, order_day
"""

PRODUCT_PERFORMANCE_SQL = CLEAN_ORDERS_CTE + """
, grouped AS (
    SELECT product_name, category,
           count(*) AS order_count,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
           avg(total_amount) AS avg_order_value,
           avg(discount_percentage) AS avg_discount,
           count(DISTINCT customer_id) AS unique_buyers,
           avg(total_amount / quantity) AS avg_item_price
    FROM clean GROUP BY product_name, category
)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM grouped
"""

CUSTOMER_SEGMENTS_SQL = CLEAN_ORDERS_CTE + """
SELECT customer_segment, customer_location, is_prime_member,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) AS total_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       avg(customer_age) AS avg_age,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       avg(items_viewed) AS avg_items_viewed,
       avg(session_duration_seconds) AS avg_session_duration,
       count(*) / count(DISTINCT customer_id) AS orders_per_customer
FROM clean
GROUP BY customer_segment, customer_location, is_prime_member
"""

PAYMENT_DEVICE_ANALYSIS_SQL = CLEAN_ORDERS_CTE + """
SELECT payment_method, device_type,
       count(*) AS transaction_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_users
FROM clean
GROUP BY payment_method, device_type
"""

HOURLY_PATTERNS_SQL = CLEAN_ORDERS_CTE + """
SELECT order_hour, day_part,
       count(*) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM clean
GROUP BY order_hour, day_part
"""

SEGMENT_DISTRIBUTION_SQL = CLEAN_ORDERS_CTE + """
SELECT customer_segment,
       count(*) AS order_rows,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) / sum(count(*)) OVER () AS order_share
FROM clean
GROUP BY customer_segment
"""

SALES_HEATMAP_SQL = CLEAN_ORDERS_CTE + """
SELECT order_hour, order_weekday,
       count(*) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM clean
GROUP BY order_hour, order_weekday
"""

PAYMENT_DISTRIBUTION_SQL = CLEAN_ORDERS_CTE + """
SELECT payment_method,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER () AS order_share
FROM clean
GROUP BY payment_method
"""

AGE_HISTOGRAM_SQL = CLEAN_ORDERS_CTE + """
SELECT CAST(floor(customer_age / 5) * 5 AS INTEGER) AS age_bin,
       count(*) AS order_rows,
       count(DISTINCT customer_id) AS unique_customers
FROM clean
GROUP BY 1
"""

DISCOUNT_IMPACT_SQL = CLEAN_ORDERS_CTE + """
SELECT discount_percentage,
       count(*) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM clean
GROUP BY discount_percentage
"""

TOP_PRODUCTS_SQL = CLEAN_ORDERS_CTE + """
, grouped AS (
    SELECT product_name,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
           count(*) AS order_count
    FROM clean GROUP BY product_name
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_name ASC NULLS LAST) AS INTEGER)
           AS revenue_position,
       product_name, total_revenue, order_count
FROM grouped
ORDER BY revenue_position
LIMIT 10
"""

DRILL_DOWN_SQL = CLEAN_ORDERS_CTE + """
SELECT CAST(order_ts AS DATE) AS order_day,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM clean
WHERE customer_segment = 'Millennial' AND category = 'Audio'
GROUP BY 1
"""

CROSS_DIMENSIONS_SQL = CLEAN_ORDERS_CTE + """
SELECT customer_segment, payment_method, device_type,
       CAST(grouping(customer_segment, payment_method, device_type) AS INTEGER) AS grouping_level,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM clean
GROUP BY CUBE (customer_segment, payment_method, device_type)
"""

SUMMARY_REVENUE_RECONCILIATION_SQL = CLEAN_ORDERS_CTE + """
, totals AS (
    SELECT count(*) AS n, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM clean
)
SELECT s.summary, n AS summed_orders, revenue AS summed_revenue
FROM totals, (VALUES ('daily'), ('product'), ('segment'), ('payment_device'), ('hourly')) AS s(summary)
"""

PROMO_CODE_PERFORMANCE_SQL = CLEAN_ORDERS_CTE + """
SELECT promo_code_used,
       count(*) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       avg(total_amount) AS avg_order_value,
       avg(discount_percentage) AS avg_discount,
       count(*) / sum(count(*)) OVER () AS order_share
FROM clean
GROUP BY promo_code_used
"""
