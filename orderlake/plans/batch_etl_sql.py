"""Independent SQL statements of the raw-zone record counts, in DuckDB's dialect.

Lines are split into object records with DuckDB's JSON functions; a record
is corrupt when a field has the wrong JSON kind (text needs VARCHAR, numbers
an integer or double, flags BOOLEAN; absent and null are allowed).
"""

_TEXT = ["order_id", "customer_id", "product_name", "category", "order_date", "customer_location",
         "payment_method", "shipping_method", "device_type", "referral_source", "promo_code_used",
         "processed_timestamp", "kinesis_sequence_number", "kinesis_partition_key"]
_NUMBER = ["quantity", "price", "subtotal", "discount_percentage", "discount_amount", "total_amount",
           "customer_age", "session_duration_seconds", "items_viewed", "estimated_delivery_days"]
_FLAG = ["is_prime_member", "is_returning_customer"]


def _kind_ok(field: str, kinds: str) -> str:
    return f"coalesce(json_type(el, '$.{field}') IN ('NULL', {kinds}), true)"


_CHECKS = " AND ".join(
    [_kind_ok(f, "'VARCHAR'") for f in _TEXT]
    + [_kind_ok(f, "'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'") for f in _NUMBER]
    + [_kind_ok(f, "'BOOLEAN'") for f in _FLAG])

# Records of the raw zone with their corrupt flag and the fields the fates need.
RAW_RECORDS_CTE = f"""
WITH lines AS (
    SELECT line, CASE WHEN json_valid(line) THEN json_type(line) IN ('ARRAY', 'OBJECT') ELSE false END AS usable
    FROM raw_order_lines WHERE trim(line) <> ''
),
elements AS (
    SELECT NULL::JSON AS el, true AS bad FROM lines WHERE NOT usable
    UNION ALL
    SELECT unnest(CASE WHEN json_type(line) = 'ARRAY' THEN from_json(line, '["json"]')
                       ELSE [line::JSON] END) AS el, false AS bad
    FROM lines WHERE usable
),
records AS (
    SELECT bad OR json_type(el) <> 'OBJECT' OR NOT ({_CHECKS}) AS is_corrupt,
           el ->> '$.order_id' AS order_id, el ->> '$.customer_id' AS customer_id,
           el ->> '$.product_name' AS product_name,
           TRY_CAST(el ->> '$.price' AS DOUBLE) AS price,
           TRY_CAST(el ->> '$.quantity' AS DOUBLE) AS quantity,
           TRY_CAST(el ->> '$.total_amount' AS DOUBLE) AS total_amount,
           el ->> '$.order_date' AS order_date,
           el ->> '$.processed_timestamp' AS processed_timestamp,
           el ->> '$.kinesis_sequence_number' AS kinesis_sequence_number
    FROM elements
),
tagged AS (
    SELECT *,
        CASE WHEN is_corrupt THEN 'corrupt'
             WHEN order_id IS NULL OR customer_id IS NULL OR coalesce(price <= 0, true)
                  OR coalesce(quantity <= 0, true) OR coalesce(total_amount <= 0, true) THEN 'filtered'
             WHEN NOT coalesce(regexp_full_match(order_date,
                  '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?)?')
                  AND (CASE WHEN regexp_matches(order_date, '(Z|[+-]\\d{{2}}:\\d{{2}})$')
                            THEN try_cast(order_date AS TIMESTAMPTZ) IS NOT NULL
                            ELSE try_cast(replace(order_date, ' ', 'T') AS TIMESTAMP) IS NOT NULL END), false)
                  THEN 'bad_timestamp'
        END AS pre_fate
    FROM records
),
fated AS (
    SELECT *, coalesce(pre_fate, CASE WHEN row_number() OVER (
                  PARTITION BY CASE WHEN pre_fate IS NULL THEN order_id END
                  ORDER BY try_cast(processed_timestamp AS TIMESTAMP) DESC,
                           length(ltrim(kinesis_sequence_number, '0')) DESC,
                           ltrim(kinesis_sequence_number, '0') DESC) = 1
                  THEN 'processed' ELSE 'duplicate' END) AS fate
    FROM tagged
)
"""

ORDER_QUALITY_COUNTS_SQL = RAW_RECORDS_CTE + """
SELECT count(*) AS raw_records,
       CAST(count_if(fate = 'corrupt') AS BIGINT) AS corrupt_records,
       CAST(count_if(fate = 'filtered') AS BIGINT) AS filtered_records,
       CAST(count_if(fate = 'bad_timestamp') AS BIGINT) AS bad_timestamp_records,
       CAST(count_if(fate = 'duplicate') AS BIGINT) AS duplicate_records,
       CAST(count_if(fate = 'processed') AS BIGINT) AS processed_records
FROM fated
"""

# Run metrics at the default run time 2026-03-30T00:00:00 for the default job name.
RUN_METRICS_SQL = RAW_RECORDS_CTE + """
SELECT 'order-batch-etl' AS job_name, '2026-03-30T00:00:00' AS start_time, '2026-03-30' AS processing_date,
       count(*) AS raw_records,
       CAST(count_if(fate = 'processed') AS BIGINT) AS processed_records,
       CAST(count_if(fate = 'corrupt') AS BIGINT) AS corrupt_records,
       CAST(count_if(fate = 'duplicate') AS BIGINT) AS duplicate_records,
       CAST(count_if(fate = 'filtered') AS BIGINT) AS filtered_records,
       CAST(count_if(fate = 'bad_timestamp') AS BIGINT) AS bad_timestamp_records,
       count(DISTINCT customer_id) FILTER (WHERE fate = 'processed') AS unique_customers,
       count(DISTINCT product_name) FILTER (WHERE fate = 'processed') AS unique_products,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE fate = 'processed') AS DOUBLE), 0.0)
           AS total_revenue
FROM fated
"""

QUARANTINE_CORRUPT_LINES_COUNT_SQL = RAW_RECORDS_CTE + "SELECT count(*) AS n FROM fated WHERE fate = 'corrupt'"
