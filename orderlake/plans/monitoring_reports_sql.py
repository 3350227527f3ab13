"""Independent SQL statements of the telemetry, log and lake reports, in DuckDB's dialect.

Series compare dimension maps by their entries sorted by key.  Period
starts are computed from epoch microseconds.
"""

# A canonical, order-free form of a dimension map.
CANONICAL_DIMS = "map_from_entries(list_sort(map_entries({col})))"

METRIC_ROLLUP_SQL = f"""
SELECT namespace, metric_name, {CANONICAL_DIMS.format(col='dimensions')} AS dimensions,
       make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS period_start,
       count(*) AS sample_count, sum(value) AS sum_value, avg(value) AS avg_value,
       max(value) AS max_value, min(value) AS min_value
FROM metric_points
GROUP BY 1, 2, 3, 4
"""

# Rule states per period: the period's statistic and the look-back over N periods.
ALARM_STATES_CTE = f"""
WITH span AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM metric_points),
rules AS (SELECT *, CAST(period_s AS BIGINT) * 1000000 AS step FROM alarm_rules),
grid AS (
    SELECT r.rule_name, r.step, r.evaluation_periods, r.threshold, r.treat_missing_data, r.notifies,
           unnest(range(CAST(floor(lo / step) AS BIGINT) * step,
                        CAST(floor(hi / step) AS BIGINT) * step + step, step)) AS p
    FROM rules r, span
),
vals AS (
    SELECT r.rule_name, CAST(floor(epoch_us(m.ts) / r.step) AS BIGINT) * r.step AS p,
           CASE r.statistic WHEN 'Sum' THEN sum(m.value) WHEN 'Average' THEN avg(m.value)
                            WHEN 'Maximum' THEN max(m.value) END AS value
    FROM metric_points m
    JOIN rules r ON m.namespace = r.namespace AND m.metric_name = r.metric_name
     AND {CANONICAL_DIMS.format(col='m.dimensions')} = {CANONICAL_DIMS.format(col='r.dimensions')}
    GROUP BY r.rule_name, r.statistic, r.step, 2
),
back AS (
    SELECT rule_name, p, step, threshold, unnest(range(evaluation_periods)) AS b FROM grid
),
checked AS (
    SELECT k.rule_name, k.p, count(v.value) AS present, count_if(v.value > k.threshold) AS breaching
    FROM back k LEFT JOIN vals v ON v.rule_name = k.rule_name AND v.p = k.p - k.b * k.step
    GROUP BY k.rule_name, k.p
),
states AS (
    SELECT g.rule_name, g.p, g.step, g.notifies, make_timestamp(g.p) AS period_start, v.value,
           CASE WHEN g.treat_missing_data = 'notBreaching'
                     THEN CASE WHEN j.breaching = g.evaluation_periods THEN 'ALARM' ELSE 'OK' END
                WHEN j.present = 0 THEN 'INSUFFICIENT_DATA'
                WHEN j.breaching = j.present THEN 'ALARM' ELSE 'OK' END AS state
    FROM grid g JOIN checked j USING (rule_name, p) LEFT JOIN vals v USING (rule_name, p)
)
"""

EVALUATE_ALARMS_SQL = ALARM_STATES_CTE + "SELECT rule_name, period_start, value, state FROM states"

ALARM_TRANSITIONS_SQL = ALARM_STATES_CTE + """
SELECT s.rule_name, s.period_start, prev.state AS previous_state, s.value
FROM states s
LEFT JOIN states prev ON prev.rule_name = s.rule_name AND prev.p = s.p - s.step
WHERE s.notifies AND s.state = 'ALARM' AND (prev.state IS NULL OR prev.state <> 'ALARM')
"""

TRAILING_TOTAL_SQL = f"""
SELECT namespace, metric_name, {CANONICAL_DIMS.format(col='dimensions')} AS dimensions,
       coalesce(sum(value) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-20 11:00:00+00'
                                     AND ts < TIMESTAMPTZ '2026-03-20 12:00:00+00'), 0.0) AS total
FROM metric_points
GROUP BY 1, 2, 3
"""

MONITORING_PANELS_SQL = f"""
WITH spec(panel, namespace, metric_name, period_s, statistic, dim_key, dim_value, pooled) AS (VALUES
    ('api', 'api', 'requests', 300, 'Sum', NULL, NULL, false),
    ('api', 'api', 'errors_4xx', 300, 'Sum', NULL, NULL, false),
    ('api', 'api', 'errors_5xx', 300, 'Sum', NULL, NULL, false),
    ('functions', 'fn', 'invocations', 300, 'Sum', NULL, NULL, false),
    ('functions', 'fn', 'errors', 300, 'Sum', NULL, NULL, false),
    ('stream', 'stream', 'incoming_records', 300, 'Sum', NULL, NULL, false),
    ('stream', 'stream', 'incoming_bytes', 300, 'Sum', NULL, NULL, false),
    ('stream', 'stream', 'iterator_age_ms', 300, 'Maximum', NULL, NULL, false),
    ('duration', 'fn', 'duration_ms', 300, 'Average', NULL, NULL, false),
    ('keyed_store', 'kv', 'read_units', 300, 'Sum', 'table', 'orders-kv', false),
    ('keyed_store', 'kv', 'write_units', 300, 'Sum', 'table', 'orders-kv', false),
    ('keyed_store', 'kv', 'system_errors', 300, 'Sum', 'table', 'orders-kv', false),
    ('lake', 'lake', 'requests_all', 300, 'Sum', NULL, NULL, false),
    ('lake', 'lake', 'requests_get', 300, 'Sum', NULL, NULL, false),
    ('lake', 'lake', 'requests_put', 300, 'Sum', NULL, NULL, false),
    ('batch', 'batch', 'tasks_completed', 3600, 'Sum', NULL, NULL, false),
    ('batch', 'batch', 'tasks_failed', 3600, 'Sum', NULL, NULL, false),
    ('health', 'fn', 'concurrent_executions', 60, 'Maximum', NULL, NULL, true),
    ('health', 'fn', 'throttles', 60, 'Sum', NULL, NULL, true)
),
picked AS (
    SELECT s.panel, m.namespace, m.metric_name, s.statistic, m.value,
           CASE WHEN s.pooled THEN MAP {{}}::MAP(VARCHAR, VARCHAR)
                ELSE {CANONICAL_DIMS.format(col='m.dimensions')} END AS dimensions,
           make_timestamp(CAST(floor(epoch_us(m.ts) / (CAST(s.period_s AS BIGINT) * 1000000)) AS BIGINT)
                          * CAST(s.period_s AS BIGINT) * 1000000) AS period_start
    FROM metric_points m JOIN spec s USING (namespace, metric_name)
    WHERE s.dim_key IS NULL OR m.dimensions[s.dim_key] = s.dim_value
)
SELECT panel, namespace, metric_name, dimensions, period_start,
       CASE statistic WHEN 'Sum' THEN sum(value) WHEN 'Average' THEN avg(value)
                      WHEN 'Maximum' THEN max(value) END AS value
FROM picked
GROUP BY panel, namespace, metric_name, dimensions, period_start, statistic
"""

RECENT_ERRORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, message) AS INTEGER) AS position, ts, message
FROM log_lines
WHERE log_group = '/fn/order-processor' AND regexp_matches(message, 'ERROR')
ORDER BY position
LIMIT 20
"""

ERROR_LOG_ROLLUP_SQL = r"""
SELECT log_group,
       make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS period_start,
       count(*) AS line_count,
       count_if(regexp_matches(message, '(^|[^\p{L}\p{N}_])(?i:error)([^\p{L}\p{N}_]|$)')) AS error_lines
FROM log_lines
GROUP BY 1, 2
"""

LAKE_INVENTORY_SQL = """
WITH files AS (
    SELECT object_key, max(size_bytes) AS size_bytes FROM lake_objects
    WHERE NOT ends_with(object_key, '/') GROUP BY object_key
)
SELECT split_part(object_key, '/', 1) AS zone, count(*) AS object_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       list(object_key ORDER BY object_key DESC)[1:5] AS last_keys
FROM files
GROUP BY 1
"""

SHARD_THROUGHPUT_SQL = """
SELECT shard_id,
       make_timestamp(CAST(floor(epoch_us(arrival_ts) / 300000000) AS BIGINT) * 300000000) AS period_start,
       count(*) AS records, CAST(sum(length(data)) AS BIGINT) AS data_chars,
       count(DISTINCT partition_key) AS distinct_keys
FROM order_stream
GROUP BY 1, 2
"""

# Alarm periods less their row number give one value per unbroken run.
ALARM_INCIDENTS_SQL = ALARM_STATES_CTE + r"""
, alarms AS (
    SELECT s.*, p // step - row_number() OVER (PARTITION BY rule_name ORDER BY p) AS run
    FROM states s WHERE state = 'ALARM'
),
incidents AS (
    SELECT rule_name, make_timestamp(min(p)) AS started_at, make_timestamp(max(p) + any_value(a.step)) AS ended_at,
           count(*) AS alarm_periods, max(value) AS peak_value,
           max(p) = (SELECT max(p) FROM states s WHERE s.rule_name = a.rule_name) AS is_open,
           make_timestamp(min(p) - (any_value(r.evaluation_periods) - 1) * any_value(a.step)) AS logs_from
    FROM alarms a JOIN alarm_rules r USING (rule_name) GROUP BY rule_name, run
),
errors AS (SELECT * FROM log_lines WHERE regexp_matches(message, '(^|[^\p{L}\p{N}_])(?i:error)([^\p{L}\p{N}_]|$)'))
SELECT rule_name, started_at, ended_at, alarm_periods, peak_value, is_open,
       count(e.message) AS error_lines, first(e.message ORDER BY e.ts, e.message) AS first_error
FROM incidents i LEFT JOIN errors e ON e.ts >= i.logs_from AND e.ts < i.ended_at
GROUP BY ALL
"""
