"""Independent SQL statements of the reports on customers over time, in DuckDB's dialect."""

from orderlake.plans.order_reports_sql import CLEAN_ORDERS_CTE

ORDERS_WITH_PROFILE_AS_OF_SQL = CLEAN_ORDERS_CTE + """
, writes AS (
    SELECT * FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_seq DESC) = 1
)
SELECT c.order_id, c.customer_id, c.order_ts AS order_timestamp, c.total_amount,
       w.loyalty_tier, w.location, w.changed_at AS profile_changed_at
FROM clean c ASOF LEFT JOIN writes w ON c.customer_id = w.customer_id AND c.order_ts >= w.changed_at
"""

CUSTOMER_PROFILE_HISTORY_SQL = """
WITH moments AS (
    SELECT * FROM profile_writes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_seq DESC) = 1
),
starts AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY row_number() OVER w = 1
         OR location IS DISTINCT FROM lag(location) OVER w OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, location, loyalty_tier,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
"""

CUSTOMER_RETENTION_COHORTS_SQL = CLEAN_ORDERS_CTE + """
, placed AS (
    SELECT customer_id, total_amount, CAST(date_trunc('week', order_ts) AS DATE) AS week,
           min(CAST(date_trunc('week', order_ts) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_week
    FROM clean
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_customers FROM placed GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention,
       count(*) AS order_count, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM placed JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_customers
"""

DAILY_REVENUE_AS_KNOWN_SQL = CLEAN_ORDERS_CTE + """
, handled AS (
    SELECT *, CAST(try_cast(processed_timestamp AS TIMESTAMP) AS DATE) AS handled_on FROM valid WHERE order_ts IS NOT NULL
),
known AS (SELECT DISTINCT handled_on AS known_on FROM handled),
counted AS (
    SELECT known_on, CAST(order_ts AS DATE) AS placed_on, total_amount
    FROM known JOIN handled ON handled_on <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY known_on, order_id
        ORDER BY try_cast(processed_timestamp AS TIMESTAMP) DESC, length(ltrim(kinesis_sequence_number, '0')) DESC,
                 ltrim(kinesis_sequence_number, '0') DESC) = 1
),
totals AS (
    SELECT placed_on, known_on, count(*) AS n, sum(CAST(total_amount AS DECIMAL(18,2))) AS revenue FROM counted GROUP BY ALL
),
steps AS (
    SELECT placed_on, known_on, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue,
           lag(coalesce(n, 0), 1, 0) OVER w AS n_before, lag(coalesce(revenue, 0), 1, 0) OVER w AS revenue_before
    FROM (SELECT DISTINCT placed_on FROM totals) CROSS JOIN known LEFT JOIN totals USING (placed_on, known_on)
    WINDOW w AS (PARTITION BY placed_on ORDER BY known_on)
)
SELECT placed_on AS order_date, known_on, n AS order_count, CAST(revenue AS DOUBLE) AS total_revenue,
       CAST(revenue - revenue_before AS DOUBLE) AS revenue_change
FROM steps WHERE n <> n_before OR revenue <> revenue_before
"""
