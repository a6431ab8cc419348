"""Reference SQL of the jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what one job returns, over views named
after the input tables. The tests run these next to the Spark jobs and compare
the results; the SQL is a specification, not an execution path. Approximate
jobs have no entry, since their answers are checked against error bounds.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared parts

DECODED_TEMPLATE = r"""
msg_{name} AS (
  SELECT topic, kafka_partition, msg_offset, msg_time, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM event_messages WHERE topic = '{topic}'
),
fld_{name} AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(value, '$.event_time') END AS t_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.user_id') END AS u_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.session_id') END AS s_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.channel') END AS c_raw,
    CASE WHEN is_obj THEN json_extract_string(value, '$.premium_amount') END AS p_raw
  FROM msg_{name}
),
val_{name} AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?Z?')
         THEN try_strptime(substr(t_raw, 1, 10) || ' ' || substr(t_raw, 12, 8) || '.'
                           || left(coalesce(regexp_extract(t_raw, '\.([0-9]+)', 1), '') || '000', 3),
                           '%Y-%m-%d %H:%M:%S.%g') END AS t_val,
    CASE WHEN regexp_full_match(u_raw, '[+-]?[0-9]+') THEN try_cast(u_raw AS BIGINT) END AS u_val,
    CASE WHEN regexp_full_match(p_raw, '[+-]?[0-9]+') THEN try_cast(p_raw AS BIGINT) END AS p_val
  FROM fld_{name}
),
{name} AS (
  SELECT kafka_partition, msg_offset, msg_time,
         timezone('UTC', coalesce(t_val, TIMESTAMP '1970-01-01 00:00:00')) AS event_time,
         coalesce(u_val, 0) AS user_id,
         coalesce(s_raw, '') AS session_id,
         coalesce(c_raw, '') AS channel,
         coalesce(p_val, 0) AS premium_amount,
         coalesce(t_raw, '') <> '' AS has_event_time
  FROM val_{name}
  WHERE value IS NOT NULL AND is_obj
    AND NOT (coalesce(t_raw, '') <> '' AND t_val IS NULL)
    AND NOT (coalesce(u_raw, '') <> '' AND u_val IS NULL)
    AND NOT (coalesce(p_raw, '') <> '' AND p_val IS NULL)
)"""


def decoded(name: str = "decoded", topic: str = "user_events") -> str:
    return DECODED_TEMPLATE.format(name=name, topic=topic)


DIM = """
dim AS (
  SELECT after.user_id AS user_id, DATE '1970-01-01' + after.signup_date AS signup_date,
         after.city AS city, after.device_type AS device_type
  FROM user_changes
  WHERE source.db = 'mydb' AND source."table" = 'users' AND op IN ('r', 'c', 'u')
    AND after.user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY after.user_id ORDER BY change_seq DESC) = 1
)"""

ORDERS = """
orders_all AS (
  SELECT 'third' AS product_type, * FROM third_order
  UNION ALL SELECT 'body', * FROM body_order
  UNION ALL SELECT 'medical', * FROM medical_order
  UNION ALL SELECT 'fire', * FROM fire_order
),
orders_m AS (
  SELECT *, CAST(year(timezone('UTC', order_time)) * 100 + month(timezone('UTC', order_time)) AS INTEGER) AS month
  FROM orders_all
),
cur_orders AS (
  SELECT * FROM orders_m
  QUALIFY row_number() OVER (PARTITION BY product_type, order_id, user_id, month ORDER BY load_seq DESC) = 1
),
pay_m AS (
  SELECT *, CAST(year(timezone('UTC', order_time)) * 100 + month(timezone('UTC', order_time)) AS INTEGER) AS month
  FROM financial_order
),
cur_pay AS (
  SELECT * FROM pay_m
  QUALIFY row_number() OVER (PARTITION BY order_id, user_id, month ORDER BY load_seq DESC) = 1
)"""

PURCHASE_SELECT = """
  SELECT e.event_time, e.user_id, e.session_id, e.event_type, e.channel, e.premium_amount,
         o.order_id, o.order_time, o.product_type, o.company_name,
         o.price AS product_price, o.discount_percentage AS product_discount_percentage,
         o.discount_amount AS product_discount_amount, o.status AS product_status,
         p.payment_method, p.payment_status, p.total_amount, p.tax_amount, p.discount_amount,
         p.net_amount, p.currency,
         TIMESTAMPTZ '2024-04-01 00:00:00+00' AS created_at,
         o.product_type || '_order' AS source_table{derived}
  FROM user_events e
  JOIN cur_orders o
    ON e.user_id = o.user_id
   AND CAST(timezone('UTC', e.event_time) AS DATE) = CAST(timezone('UTC', o.order_time) AS DATE)
  JOIN cur_pay p ON p.order_id = o.order_id AND p.user_id = o.user_id
  WHERE e.event_type = 'purchase'{extra}"""

DERIVED = """,
         CAST(CASE WHEN o.price > 0
                   THEN CAST((CAST(p.net_amount * 100 AS HUGEINT) * 100) // CAST(o.price * 100 AS HUGEINT) AS DECIMAL(18, 0))
                        * CAST(0.01 AS DECIMAL(3, 2))
                   ELSE 0 END AS DECIMAL(18, 2)) AS revenue_per_unit,
         CAST(CASE WHEN p.net_amount > 1000000 THEN 1 ELSE 0 END AS INTEGER) AS is_high_value"""

PURCHASES = "\npurch AS (" + PURCHASE_SELECT.format(derived=DERIVED, extra="") + "\n)"

SETTLED = """
settled AS (
  SELECT * FROM purch
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id, order_id, product_type, event_time
                             ORDER BY net_amount DESC) = 1
)"""

MONTH_OF_EVENT = "CAST(year(timezone('UTC', event_time)) * 100 + month(timezone('UTC', event_time)) AS INTEGER)"

MEMBERS = """
members(user_name, role) AS (VALUES
  ('analyst_user', 'analyst_role'), ('data_engineer_user', 'data_engineer_role'),
  ('finance_user', 'finance_role'), ('product_user', 'product_role'), ('admin_user', 'admin_role'))"""

GRANTS = """
grants(role, privilege, table_name) AS (VALUES
  ('analyst_role', 'SELECT', 'denormalized_purchase_events'),
  ('data_engineer_role', 'SELECT', 'user_events'), ('data_engineer_role', 'INSERT', 'user_events'),
  ('data_engineer_role', 'SELECT', 'third_order'), ('data_engineer_role', 'INSERT', 'third_order'),
  ('data_engineer_role', 'SELECT', 'body_order'), ('data_engineer_role', 'INSERT', 'body_order'),
  ('data_engineer_role', 'SELECT', 'medical_order'), ('data_engineer_role', 'INSERT', 'medical_order'),
  ('data_engineer_role', 'SELECT', 'fire_order'), ('data_engineer_role', 'INSERT', 'fire_order'),
  ('data_engineer_role', 'SELECT', 'financial_order'), ('data_engineer_role', 'INSERT', 'financial_order'),
  ('finance_role', 'SELECT', 'financial_order'), ('finance_role', 'SELECT', 'denormalized_purchase_events'),
  ('product_role', 'SELECT', 'third_order'), ('product_role', 'SELECT', 'body_order'),
  ('product_role', 'SELECT', 'medical_order'), ('product_role', 'SELECT', 'fire_order'),
  ('product_role', 'SELECT', 'denormalized_purchase_events'),
  ('admin_role', 'ALL', '*'))"""

QUOTAS = """
quotas(role, max_seconds, max_queries, max_result_rows, max_read_rows) AS (VALUES
  ('analyst_role', 300, 1000, 1000000, 100000000),
  ('product_role', 600, 500, 500000, 50000000))"""

CAPTURED = """
captured AS (
  SELECT DISTINCT ON (change_seq) * FROM user_changes WHERE source IS NOT NULL
)"""

# ---------------------------------------------------------------- user side

FLATTEN_USER_CHANGES = """
SELECT change_seq, after.user_id AS user_id, after.signup_date AS signup_date,
       after.city AS city, after.device_type AS device_type,
       op AS __op, source.ts_ms AS __EVENT_TS, ts_ms AS __KAFKA_EVENT_TS
FROM user_changes
WHERE source.db = 'mydb' AND source."table" = 'users' AND op IN ('r', 'c', 'u')
"""

BUILD_USER_DIMENSION = "WITH" + DIM + "\nSELECT * FROM dim"

BUILD_USER_DIMENSION_WITH_DELETES = """
WITH keyed AS (
  SELECT CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS k, change_seq, op, after
  FROM user_changes
  WHERE source.db = 'mydb' AND source."table" = 'users' AND op IN ('r', 'c', 'u', 'd')
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END
                             ORDER BY change_seq DESC) = 1
)
SELECT k AS user_id, DATE '1970-01-01' + after.signup_date AS signup_date,
       after.city AS city, after.device_type AS device_type
FROM keyed WHERE op <> 'd' AND k IS NOT NULL
"""

USER_DIMENSION_HISTORY = """
WITH rows AS (
  SELECT DISTINCT ON (change_seq) CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS user_key,
         change_seq, op, ts_ms, after
  FROM user_changes
  WHERE source.db = 'mydb' AND source."table" = 'users' AND op IN ('r', 'c', 'u', 'd')
),
nxt AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY user_key ORDER BY change_seq) AS next_ts
  FROM rows WHERE user_key IS NOT NULL
)
SELECT user_key AS user_id,
       CAST(row_number() OVER (PARTITION BY user_key ORDER BY change_seq) AS INTEGER) AS version,
       DATE '1970-01-01' + after.signup_date AS signup_date, after.city AS city,
       after.device_type AS device_type, op,
       timezone('UTC', epoch_ms(ts_ms)) AS valid_from,
       timezone('UTC', epoch_ms(next_ts)) AS valid_to,
       next_ts IS NULL AS is_current
FROM nxt WHERE op <> 'd'
"""

EXTRACT_USER_ID_RANGE = "SELECT * FROM user_profiles WHERE user_id BETWEEN 100000 AND 150000"

SNAPSHOT_USERS_SINCE = """
SELECT user_id, CAST(signup_date - DATE '1970-01-01' AS INTEGER) AS signup_date, city, device_type, 'r' AS __op
FROM user_profiles WHERE signup_date > DATE '2024-02-15'
"""

BACKFILL_USER_RANGE = "WITH" + DIM + """
SELECT * FROM dim
WHERE user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id BETWEEN 100000 AND 150000)
UNION ALL
SELECT user_id, signup_date, city, device_type FROM user_profiles WHERE user_id BETWEEN 100000 AND 150000
"""

REPLAY_USER_SNAPSHOT = "WITH" + DIM + """
SELECT * FROM dim
WHERE user_id NOT IN (SELECT user_id FROM user_profiles WHERE signup_date > DATE '2024-02-15')
UNION ALL
SELECT user_id, signup_date, city, device_type FROM user_profiles WHERE signup_date > DATE '2024-02-15'
"""

RECONCILE_USERS = "WITH" + DIM + """
SELECT coalesce(s.user_id, t.user_id) AS user_id,
       CASE WHEN t.user_id IS NULL THEN 'missing'
            WHEN s.user_id IS NULL THEN 'extra'
            ELSE 'changed' END AS status
FROM user_profiles s FULL OUTER JOIN dim t ON s.user_id = t.user_id
WHERE s.user_id IS NULL OR t.user_id IS NULL
   OR s.signup_date IS DISTINCT FROM t.signup_date
   OR s.city IS DISTINCT FROM t.city
   OR s.device_type IS DISTINCT FROM t.device_type
"""

LOAD_USER_UPLOAD = r"""
WITH typed AS (
  SELECT *, trim(user_id, ' ') AS id_text,
         CASE WHEN regexp_full_match(trim(user_id, ' '), '[+-]?[0-9]+') THEN try_cast(trim(user_id, ' ') AS BIGINT) END AS id,
         coalesce(signup_date, '') = '' AS date_empty,
         CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS d
  FROM user_upload
),
conflicts AS (
  SELECT id_text FROM (SELECT DISTINCT id_text, user_id, signup_date, city, device_type FROM typed)
  GROUP BY id_text HAVING count(*) > 1
)
SELECT DISTINCT id AS user_id, d AS signup_date, nullif(city, '') AS city, nullif(device_type, '') AS device_type
FROM typed
WHERE id IS NOT NULL AND (date_empty OR d IS NOT NULL)
  AND id_text NOT IN (SELECT id_text FROM conflicts WHERE id_text IS NOT NULL)
"""

# ---------------------------------------------------------------- event side

INGEST_EVENT_MESSAGES = "WITH" + decoded() + """
SELECT kafka_partition, msg_offset, event_time, user_id, session_id, channel, premium_amount FROM decoded
"""

ENRICH_EVENTS = "WITH" + decoded() + "," + DIM + """
SELECT e.kafka_partition, e.msg_offset, e.event_time, e.user_id, e.session_id, e.channel, e.premium_amount,
       coalesce(d.city, '') AS city, coalesce(d.signup_date, DATE '1970-01-01') AS signup_date
FROM decoded e LEFT JOIN dim d ON e.user_id = d.user_id
"""

USER_ACTIVITY_REPORT = "WITH" + decoded() + """
SELECT user_id, count(*) AS total_visits, max(event_time) AS last_visit
FROM decoded GROUP BY user_id ORDER BY user_id
"""

CITY_DAILY_ACTIVITY = "WITH" + decoded() + "," + DIM + """,
enriched AS (
  SELECT e.*, coalesce(d.city, '') AS city FROM decoded e LEFT JOIN dim d ON e.user_id = d.user_id
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, city,
       count(*) AS events, count(DISTINCT user_id) AS users,
       CAST(sum(premium_amount) AS BIGINT) AS total_premium,
       CAST(sum(premium_amount) AS DOUBLE) / count(*) AS avg_premium
FROM enriched GROUP BY ALL
"""

ENRICHMENT_GAP_REPORT = "WITH" + decoded() + "," + DIM + """
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE d.user_id IS NULL) AS unknown_user_events,
       CAST(count(*) FILTER (WHERE d.user_id IS NULL) AS DOUBLE) / count(*) AS unknown_share
FROM decoded e LEFT JOIN dim d ON e.user_id = d.user_id GROUP BY ALL
"""

LATE_EVENT_REPORT = "WITH" + decoded() + """,
lags AS (
  SELECT msg_time, epoch_ms(msg_time) - epoch_ms(event_time) AS lag_ms FROM decoded WHERE has_event_time
)
SELECT to_timestamp((epoch_ms(msg_time) // 3600000) * 3600) AS hour_start,
       count(*) AS messages, count(*) FILTER (WHERE lag_ms > 300000) AS late_messages,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (WHERE lag_ms < 0) AS early_messages
FROM lags GROUP BY ALL
"""

ENRICH_EVENTS_AS_OF_ARRIVAL = "WITH" + decoded() + """,
ch AS (
  SELECT after.user_id AS user_id, ts_ms, change_seq, after.city AS city,
         DATE '1970-01-01' + after.signup_date AS signup_date
  FROM user_changes
  WHERE source.db = 'mydb' AND source."table" = 'users' AND op IN ('r', 'c', 'u')
),
matched AS (
  SELECT e.*, c.city AS c_city, c.signup_date AS c_signup
  FROM decoded e LEFT JOIN ch c ON c.user_id = e.user_id AND c.ts_ms <= epoch_ms(e.msg_time)
  QUALIFY row_number() OVER (PARTITION BY e.kafka_partition, e.msg_offset ORDER BY c.change_seq DESC NULLS LAST) = 1
)
SELECT kafka_partition, msg_offset, event_time, user_id, session_id, channel, premium_amount,
       coalesce(c_city, '') AS city, coalesce(c_signup, DATE '1970-01-01') AS signup_date
FROM matched
"""

BACKFILL_EVENTS_FROM_REPLAY = "WITH" + decoded() + "," + decoded("replayed", "user_events_replay") + """
SELECT DISTINCT r.event_time, r.user_id, r.session_id, r.channel, r.premium_amount
FROM replayed r
WHERE NOT EXISTS (
  SELECT 1 FROM decoded d
  WHERE d.event_time = r.event_time AND d.user_id = r.user_id AND d.session_id = r.session_id
    AND d.channel = r.channel AND d.premium_amount = r.premium_amount)
"""

TOPIC_LOAD = """
SELECT topic, to_timestamp((epoch_ms(msg_time) // 3600000) * 3600) AS hour_start,
       count(*) AS messages, CAST(coalesce(sum(strlen(value)), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM event_messages GROUP BY ALL
"""

SCHEMA_DRIFT = r"""
WITH msgs AS (
  SELECT value, json_keys(value) AS keys,
         json_extract_string(value, '$.event_time') AS t, json_extract_string(value, '$.user_id') AS u,
         json_extract_string(value, '$.premium_amount') AS p
  FROM event_messages
  WHERE topic = 'user_events' AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
conv AS (
  SELECT *,
    regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?')
      AND try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS t_ok,
    regexp_full_match(u, '[+-]?[0-9]+') AND try_cast(u AS BIGINT) IS NOT NULL AS u_ok,
    regexp_full_match(p, '[+-]?[0-9]+') AND try_cast(p AS BIGINT) IS NOT NULL AS p_ok
  FROM msgs
),
expected AS (
  SELECT 'event_time' AS field, 0 AS unexpected,
         count(*) FILTER (WHERE NOT list_contains(keys, 'event_time')) AS absent,
         count(*) FILTER (WHERE list_contains(keys, 'event_time') AND coalesce(t, '') <> '' AND NOT t_ok) AS uncastable FROM conv
  UNION ALL
  SELECT 'user_id', 0, count(*) FILTER (WHERE NOT list_contains(keys, 'user_id')),
         count(*) FILTER (WHERE list_contains(keys, 'user_id') AND coalesce(u, '') <> '' AND NOT u_ok) FROM conv
  UNION ALL
  SELECT 'premium_amount', 0, count(*) FILTER (WHERE NOT list_contains(keys, 'premium_amount')),
         count(*) FILTER (WHERE list_contains(keys, 'premium_amount') AND coalesce(p, '') <> '' AND NOT p_ok) FROM conv
  UNION ALL
  SELECT 'session_id', 0, count(*) FILTER (WHERE NOT list_contains(keys, 'session_id')), 0 FROM conv
  UNION ALL
  SELECT 'channel', 0, count(*) FILTER (WHERE NOT list_contains(keys, 'channel')), 0 FROM conv
),
extra AS (
  SELECT k AS field, count(*) AS unexpected, 0 AS absent, 0 AS uncastable
  FROM (SELECT unnest(list_distinct(keys)) AS k FROM msgs)
  WHERE k NOT IN ('event_time', 'user_id', 'session_id', 'channel', 'premium_amount')
  GROUP BY k
)
SELECT field, CAST(unexpected AS BIGINT) AS unexpected, CAST(absent AS BIGINT) AS absent,
       CAST(uncastable AS BIGINT) AS uncastable
FROM (SELECT * FROM expected UNION ALL SELECT * FROM extra)
"""

PUBLISH_USER_EVENTS = """
SELECT to_json({'event_time': strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'),
                'user_id': CAST(user_id AS VARCHAR), 'session_id': session_id,
                'event_type': event_type, 'channel': channel,
                'premium_amount': CAST(premium_amount AS VARCHAR)}) AS value
FROM user_events
"""

# ---------------------------------------------------------------- traffic

DAILY_CHANNEL_ACTIVITY = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, channel,
       count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions,
       CAST(sum(premium_amount) AS BIGINT) AS total_premium,
       CAST(sum(premium_amount) AS DOUBLE) / count(*) AS avg_premium
FROM user_events GROUP BY ALL
"""

SESSION_SUMMARY = """
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       max(premium_amount) AS max_premium
FROM user_events WHERE session_id <> '' GROUP BY ALL
"""

SIGNUP_COHORT_ACTIVITY = """
SELECT CAST(year(u.signup_date) * 100 + month(u.signup_date) AS INTEGER) AS cohort_month,
       CAST(year(timezone('UTC', e.event_time)) * 100 + month(timezone('UTC', e.event_time)) AS INTEGER) AS activity_month,
       count(DISTINCT e.user_id) AS active_users, count(*) AS events
FROM user_events e LEFT JOIN user_profiles u ON e.user_id = u.user_id
GROUP BY ALL
"""

INACTIVE_USERS = "WITH" + DIM + """
SELECT d.user_id, (SELECT max(e.event_time) FROM user_events e
                   WHERE e.user_id = d.user_id AND e.event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS last_event_time
FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM user_events e WHERE e.user_id = d.user_id
                  AND e.event_time >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
                  AND e.event_time < TIMESTAMPTZ '2024-04-01 00:00:00+00')
"""

DEVICE_CHANNEL_MIX = "WITH" + DIM + """
SELECT coalesce(d.device_type, '') AS device_type, e.channel, count(*) AS events, count(DISTINCT e.user_id) AS users
FROM user_events e LEFT JOIN dim d ON e.user_id = d.user_id GROUP BY ALL
"""

DUPLICATE_EVENT_REPORT = """
SELECT event_time, user_id, session_id, event_type, channel, premium_amount, count(*) AS copies
FROM user_events GROUP BY ALL HAVING count(*) > 1
"""

DEDUPLICATE_USER_EVENTS = """
SELECT DISTINCT ON (event_time, user_id, session_id) * FROM user_events
"""

PURCHASE_CONVERSION_BY_CHANNEL = """
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, channel, user_id, session_id,
         bool_or(event_type = 'purchase') AS bought
  FROM user_events WHERE session_id <> '' GROUP BY ALL
)
SELECT event_date, channel, count(*) AS sessions, count(*) FILTER (WHERE bought) AS purchasing_sessions,
       CAST(count(*) FILTER (WHERE bought) AS DOUBLE) / count(*) AS conversion_rate
FROM s GROUP BY ALL
"""

# ---------------------------------------------------------------- purchase side

CURRENT_ORDERS = "WITH" + ORDERS + """
SELECT product_type, order_id, user_id, month, order_time, company_name, price,
       discount_percentage, discount_amount, status, load_seq
FROM cur_orders
"""

ORDER_MATCHES = "WITH" + ORDERS + """
SELECT e.event_time, e.user_id, e.session_id, e.channel, e.premium_amount,
       o.product_type, o.order_id, o.order_time, o.company_name, o.price, o.status
FROM user_events e JOIN cur_orders o
  ON o.user_id = e.user_id AND CAST(o.order_time AS DATE) = CAST(e.event_time AS DATE)
WHERE e.event_type = 'purchase'
"""

CURRENT_PAYMENTS = "WITH" + ORDERS + """
SELECT order_id, user_id, month, order_time, payment_method, payment_status, total_amount,
       tax_amount, discount_amount, net_amount, currency, load_seq
FROM cur_pay
"""

DENORMALIZE_PURCHASES = "WITH" + ORDERS + "," + PURCHASES + "\nSELECT * FROM purch"


def denormalize_product_sql(product: str) -> str:
    body = PURCHASE_SELECT.format(derived="", extra=f"\n    AND o.product_type = '{product}'")
    return "WITH" + ORDERS + "\n" + body


CHANNEL_REVENUE = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + f"""
SELECT channel, product_type, {MONTH_OF_EVENT} AS month, count(*) AS purchase_count,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_revenue
FROM settled GROUP BY ALL
"""

USER_PRODUCT_SPEND = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + """
SELECT user_id, product_type, count(*) AS purchase_count, CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_spent
FROM settled GROUP BY ALL
"""

COMPANY_REVENUE_MONTHLY = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + f"""
SELECT company_name, product_type, {MONTH_OF_EVENT} AS month, count(*) AS purchase_count,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_revenue,
       avg(CAST(product_discount_percentage AS DOUBLE)) AS avg_discount_percentage
FROM settled GROUP BY ALL
"""

PAYMENT_STATUS_BREAKDOWN = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + f"""
SELECT {MONTH_OF_EVENT} AS month, product_type, payment_status, currency, count(*) AS purchase_count,
       CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_net, CAST(sum(tax_amount) AS DECIMAL(28, 2)) AS total_tax
FROM settled GROUP BY ALL
"""

TOP_SPENDERS = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + """
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, user_id) AS INTEGER) AS rank, *
FROM (SELECT user_id, CAST(sum(net_amount) AS DECIMAL(28, 2)) AS total_spent, count(*) AS purchase_count
      FROM settled GROUP BY user_id)
QUALIFY rank <= 100
"""

FIRST_PURCHASE_PER_USER = "WITH" + ORDERS + "," + PURCHASES + "," + SETTLED + """
SELECT user_id, event_time AS first_purchase_time, channel, product_type, order_id, net_amount
FROM settled
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, order_id, product_type) = 1
"""

MASK_PURCHASES = "WITH" + ORDERS + "," + PURCHASES + """
SELECT event_time, CAST(user_id % 10000 + CASE WHEN user_id % 10000 < 0 THEN 10000 ELSE 0 END AS BIGINT) AS masked_user_id,
       session_id, event_type, channel,
       CASE WHEN premium_amount > 10000000 THEN 'HIGH' WHEN premium_amount > 5000000 THEN 'MEDIUM' ELSE 'LOW' END AS premium_category,
       product_type, company_name, payment_method, payment_status,
       CASE WHEN net_amount > 5000000 THEN 'HIGH_VALUE' WHEN net_amount > 1000000 THEN 'MEDIUM_VALUE' ELSE 'LOW_VALUE' END AS amount_category
FROM purch
"""

SCAN_PURCHASES = "WITH" + ORDERS + "," + PURCHASES + """
SELECT * FROM purch
WHERE event_time >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND payment_status IN ('failed', 'pending')
"""

PURCHASE_FANOUT_REPORT = "WITH" + ORDERS + "," + PURCHASES + f""",
per_event AS (
  SELECT {MONTH_OF_EVENT} AS month, user_id, session_id, event_time, count(*) AS n,
         count(DISTINCT (order_id, product_type)) AS orders
  FROM purch GROUP BY ALL
)
SELECT month, count(*) AS purchase_events, CAST(sum(n) AS BIGINT) AS purchase_rows,
       count(*) FILTER (WHERE orders >= 2) AS multi_match_events
FROM per_event GROUP BY month
"""

ORDERS_MISSING_PAYMENT = "WITH" + ORDERS + """
SELECT o.product_type, o.order_id, o.user_id, o.order_time, o.status,
       EXISTS (SELECT 1 FROM financial_order f WHERE f.order_id = o.order_id AND f.user_id <> o.user_id) AS other_user_payment
FROM cur_orders o
WHERE NOT EXISTS (SELECT 1 FROM financial_order f WHERE f.order_id = o.order_id AND f.user_id = o.user_id)
"""

PAYMENTS_WITHOUT_ORDER = "WITH" + ORDERS + """
SELECT p.order_id, p.user_id, p.order_time, p.payment_status, p.net_amount, p.currency
FROM cur_pay p
WHERE NOT EXISTS (SELECT 1 FROM orders_all o WHERE o.order_id = p.order_id AND o.user_id = p.user_id)
"""

PURCHASES_WITHOUT_ORDER = "WITH" + ORDERS + """
SELECT e.* FROM user_events e
WHERE e.event_type = 'purchase'
  AND NOT EXISTS (SELECT 1 FROM orders_all o WHERE o.user_id = e.user_id
                  AND CAST(timezone('UTC', o.order_time) AS DATE) = CAST(timezone('UTC', e.event_time) AS DATE))
"""

CROSS_PRODUCT_ORDERS = "WITH" + ORDERS + """
SELECT order_id, user_id, list_sort(list(DISTINCT product_type)) AS product_types,
       CAST(count(DISTINCT product_type) AS INTEGER) AS product_count
FROM orders_all GROUP BY order_id, user_id HAVING count(DISTINCT product_type) >= 2
"""

WRITE_PART2_TABLES_MONTHLY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(year(timezone('UTC', {c})) * 100 + month(timezone('UTC', {c})) AS INTEGER) AS month, "
    f"count(*) AS row_count FROM {t} GROUP BY ALL"
    for t, c in [
        ("user_events", "event_time"),
        ("third_order", "order_time"),
        ("body_order", "order_time"),
        ("medical_order", "order_time"),
        ("fire_order", "order_time"),
        ("financial_order", "order_time"),
    ]
)

# ---------------------------------------------------------------- governance and quality

AUDIT_ACCESS = "WITH" + MEMBERS + "," + GRANTS + """
SELECT q.query_id, q.user_name, q.table_name, q.privilege,
       EXISTS (SELECT 1 FROM members m JOIN grants g ON m.role = g.role
               WHERE m.user_name = q.user_name
                 AND (g.privilege = q.privilege OR g.privilege = 'ALL')
                 AND (g.table_name = q.table_name OR g.table_name = '*')) AS allowed
FROM query_log q
"""

QUOTA_USAGE = "WITH" + MEMBERS + "," + QUOTAS + """,
used AS (
  SELECT m.role, to_timestamp((epoch_ms(q.query_time) // 3600000) * 3600) AS hour_start,
         count(*) AS queries, CAST(sum(q.duration_ms) AS DOUBLE) / 1000.0 AS exec_seconds,
         CAST(sum(q.result_rows) AS BIGINT) AS result_rows, CAST(sum(q.read_rows) AS BIGINT) AS read_rows
  FROM query_log q JOIN members m ON q.user_name = m.user_name
  WHERE m.role IN (SELECT role FROM quotas)
  GROUP BY ALL
)
SELECT u.*, u.exec_seconds > l.max_seconds AS over_time, u.queries > l.max_queries AS over_queries,
       u.result_rows > l.max_result_rows AS over_result_rows, u.read_rows > l.max_read_rows AS over_read_rows
FROM used u JOIN quotas l ON u.role = l.role
"""

QUERY_LOAD = """
SELECT user_name, table_name, count(*) AS queries, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
       max(duration_ms) AS max_duration_ms, CAST(sum(read_rows) AS BIGINT) AS total_read_rows,
       count(*) FILTER (WHERE duration_ms > 10000) AS slow_queries
FROM query_log GROUP BY ALL
"""

CAPTURE_DELAY = "WITH" + CAPTURED + """
SELECT to_timestamp((source.ts_ms // 3600000) * 3600) AS hour_start, count(*) AS changes,
       avg(ts_ms - source.ts_ms) AS mean_delay_ms, max(ts_ms - source.ts_ms) AS max_delay_ms,
       count(*) FILTER (WHERE ts_ms - source.ts_ms > 60000) AS over_limit
FROM captured GROUP BY ALL
"""

CHANGE_FEED_SUMMARY = """
WITH changes AS (SELECT DISTINCT ON (change_seq) * FROM user_changes WHERE op IS NOT NULL)
SELECT CAST(epoch_ms(ts_ms) AS DATE) AS change_date, source.db AS db, source."table" AS table_name, op,
       count(*) AS changes, count(DISTINCT CASE WHEN after IS NULL THEN before.user_id ELSE after.user_id END) AS users
FROM changes GROUP BY ALL
"""

PURCHASE_FUNNEL = """
WITH s AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, channel, user_id, session_id,
         bool_or(event_type = 'page_view') AS pv, bool_or(event_type = 'quote') AS q,
         bool_or(event_type = 'compare') AS c, bool_or(event_type = 'checkout') AS ch,
         bool_or(event_type = 'purchase') AS p
  FROM user_events WHERE session_id <> '' GROUP BY ALL
)
SELECT event_date, channel, count(*) AS sessions,
       count(*) FILTER (WHERE pv) AS page_view_sessions, count(*) FILTER (WHERE q) AS quote_sessions,
       count(*) FILTER (WHERE c) AS compare_sessions, count(*) FILTER (WHERE ch) AS checkout_sessions,
       count(*) FILTER (WHERE p) AS purchase_sessions
FROM s GROUP BY ALL
"""

ORDER_STATUS_TRANSITIONS = "WITH" + ORDERS + """,
v AS (
  SELECT product_type, month, status AS to_status,
         lag(status) OVER (PARTITION BY product_type, order_id, user_id ORDER BY load_seq) AS from_status
  FROM orders_m
)
SELECT product_type, month, from_status, to_status, count(*) AS transitions
FROM v WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL
"""

CITY_SPELLING_VARIANTS = """
WITH s AS (
  SELECT lower(trim(regexp_replace(city, '[\u200c\u200d]', '', 'g'))) AS city_key, city, count(*) AS users
  FROM user_profiles WHERE city IS NOT NULL GROUP BY ALL
),
k AS (SELECT city_key, count(*) AS variants FROM s GROUP BY city_key HAVING count(*) > 1)
SELECT s.city_key, s.city, s.users, k.variants FROM s JOIN k ON s.city_key = k.city_key
"""

PAYMENT_SETTLEMENT_SUMMARY = "WITH" + ORDERS + """,
latest AS (
  SELECT order_id, user_id, payment_status, net_amount FROM financial_order
  QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY load_seq DESC) = 1
),
o AS (
  SELECT c.month, c.product_type, c.price, l.net_amount,
         CASE WHEN l.payment_status IS NOT NULL THEN l.payment_status
              WHEN EXISTS (SELECT 1 FROM financial_order f WHERE f.order_id = c.order_id) THEN 'paid_by_other_user'
              ELSE 'missing' END AS outcome
  FROM cur_orders c LEFT JOIN latest l ON l.order_id = c.order_id AND l.user_id = c.user_id
)
SELECT month, product_type, outcome, count(*) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS order_value,
       CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_paid
FROM o GROUP BY ALL
"""

LATEST_PAYMENTS = """
latest AS (
  SELECT * FROM financial_order
  QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY load_seq DESC) = 1
)"""

CURRENCY_NORMALIZED_REVENUE = "WITH" + ORDERS + "," + PURCHASES + f""",
rates AS (
  SELECT upper(trim(currency)) AS code, valid_from, rate_to_irr FROM currency_rates WHERE rate_to_irr > 0
  QUALIFY row_number() OVER (PARTITION BY upper(trim(currency)), valid_from ORDER BY rate_seq DESC) = 1
),
converted AS (
  SELECT p.*, CASE WHEN upper(trim(p.currency)) = 'IRR' THEN CAST(p.net_amount AS DECIMAL(38, 4))
                   ELSE CAST(p.net_amount * r.rate_to_irr AS DECIMAL(38, 4)) END AS irr
  FROM purch p ASOF LEFT JOIN rates r ON upper(trim(p.currency)) = r.code AND p.event_time >= r.valid_from
),
counted AS (
  SELECT * FROM converted
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id, order_id, product_type, event_time
                             ORDER BY irr DESC NULLS LAST) = 1
)
SELECT channel, product_type, {MONTH_OF_EVENT} AS month, count(*) AS purchase_count,
       count(*) FILTER (WHERE irr IS NULL) AS unconverted_count,
       CAST(coalesce(sum(irr), 0) AS DECIMAL(38, 4)) AS total_revenue_irr
FROM counted GROUP BY ALL
"""

CUSTOMER_PROFILES = "WITH" + DIM + "," + ORDERS + "," + LATEST_PAYMENTS + """,
ids AS (
  SELECT user_id FROM dim UNION SELECT user_id FROM user_events
  UNION SELECT user_id FROM orders_all UNION SELECT user_id FROM financial_order
),
ev AS (SELECT user_id, count(*) AS events, max(event_time) AS last_event_time FROM user_events GROUP BY user_id),
ch AS (
  SELECT user_id, channel FROM user_events GROUP BY user_id, channel
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, channel) = 1
),
od AS (
  SELECT user_id, count(DISTINCT (product_type, order_id)) AS orders, list_sort(list(DISTINCT product_type)) AS products
  FROM orders_all GROUP BY user_id
),
pd AS (SELECT user_id, sum(net_amount) AS total_paid FROM latest WHERE payment_status = 'paid' GROUP BY user_id)
SELECT i.user_id, d.signup_date, d.city, d.device_type, coalesce(ev.events, 0) AS events, ev.last_event_time,
       ch.channel AS main_channel, coalesce(od.orders, 0) AS orders, coalesce(od.products, []) AS products,
       CAST(coalesce(pd.total_paid, 0) AS DECIMAL(28, 2)) AS total_paid
FROM ids i LEFT JOIN dim d USING (user_id) LEFT JOIN ev USING (user_id) LEFT JOIN ch USING (user_id)
LEFT JOIN od USING (user_id) LEFT JOIN pd USING (user_id)
"""

LAST_TOUCH_ATTRIBUTION = "WITH" + LATEST_PAYMENTS + """
SELECT p.order_id, p.user_id, p.order_time AS paid_time, p.net_amount, p.currency,
       e.event_time AS touch_time, e.channel, e.session_id
FROM latest p LEFT JOIN user_events e ON e.user_id = p.user_id AND e.event_time <= p.order_time
WHERE p.payment_status = 'paid'
QUALIFY row_number() OVER (PARTITION BY p.order_id, p.user_id
                           ORDER BY e.event_time DESC NULLS LAST, e.channel, e.session_id) = 1
"""


MESSAGE_SCHEMA_HISTORY = """
WITH objects AS (
    SELECT topic, msg_time, value FROM event_messages
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), fields AS (
    SELECT topic, msg_time, f.key AS field, f.type AS type, f.value ->> '$' AS text
    FROM objects, json_each(objects.value) AS f
)
SELECT topic, field,
    CASE WHEN type IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
        WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
        WHEN type <> 'VARCHAR' THEN 'number'
        WHEN text = '' THEN 'empty'
        WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
        ELSE 'string' END AS kind,
    min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages
FROM fields GROUP BY ALL
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    out = {
        "flatten_user_changes": FLATTEN_USER_CHANGES,
        "build_user_dimension": BUILD_USER_DIMENSION,
        "stream_user_dimension": BUILD_USER_DIMENSION,
        "build_user_dimension_with_deletes": BUILD_USER_DIMENSION_WITH_DELETES,
        "user_dimension_history": USER_DIMENSION_HISTORY,
        "extract_user_id_range": EXTRACT_USER_ID_RANGE,
        "snapshot_users_since": SNAPSHOT_USERS_SINCE,
        "backfill_user_range": BACKFILL_USER_RANGE,
        "replay_user_snapshot": REPLAY_USER_SNAPSHOT,
        "reconcile_users": RECONCILE_USERS,
        "load_user_upload": LOAD_USER_UPLOAD,
        "ingest_event_messages": INGEST_EVENT_MESSAGES,
        "enrich_events": ENRICH_EVENTS,
        "user_activity_report": USER_ACTIVITY_REPORT,
        "stream_user_activity": USER_ACTIVITY_REPORT,
        "city_daily_activity": CITY_DAILY_ACTIVITY,
        "enrichment_gap_report": ENRICHMENT_GAP_REPORT,
        "late_event_report": LATE_EVENT_REPORT,
        "enrich_events_as_of_arrival": ENRICH_EVENTS_AS_OF_ARRIVAL,
        "backfill_events_from_replay": BACKFILL_EVENTS_FROM_REPLAY,
        "topic_load": TOPIC_LOAD,
        "publish_user_events": PUBLISH_USER_EVENTS,
        "stream_topic_load": TOPIC_LOAD,
        "stream_late_event_report": LATE_EVENT_REPORT,
        "stream_capture_delay": CAPTURE_DELAY,
        "schema_drift": SCHEMA_DRIFT,
        "message_schema_history": MESSAGE_SCHEMA_HISTORY,
        "daily_channel_activity": DAILY_CHANNEL_ACTIVITY,
        "session_summary": SESSION_SUMMARY,
        "signup_cohort_activity": SIGNUP_COHORT_ACTIVITY,
        "inactive_users": INACTIVE_USERS,
        "device_channel_mix": DEVICE_CHANNEL_MIX,
        "duplicate_event_report": DUPLICATE_EVENT_REPORT,
        "purchase_conversion_by_channel": PURCHASE_CONVERSION_BY_CHANNEL,
        "current_orders": CURRENT_ORDERS,
        "current_payments": CURRENT_PAYMENTS,
        "denormalize_purchases": DENORMALIZE_PURCHASES,
        "add_purchase_derived_columns": DENORMALIZE_PURCHASES,
        "channel_revenue": CHANNEL_REVENUE,
        "stream_order_matches": ORDER_MATCHES,
        "stream_purchase_rollups": CHANNEL_REVENUE,
        "currency_normalized_revenue": CURRENCY_NORMALIZED_REVENUE,
        "customer_profiles": CUSTOMER_PROFILES,
        "last_touch_attribution": LAST_TOUCH_ATTRIBUTION,
        "user_product_spend": USER_PRODUCT_SPEND,
        "company_revenue_monthly": COMPANY_REVENUE_MONTHLY,
        "payment_status_breakdown": PAYMENT_STATUS_BREAKDOWN,
        "top_spenders": TOP_SPENDERS,
        "first_purchase_per_user": FIRST_PURCHASE_PER_USER,
        "mask_purchases": MASK_PURCHASES,
        "scan_purchases": SCAN_PURCHASES,
        "purchase_fanout_report": PURCHASE_FANOUT_REPORT,
        "orders_missing_payment": ORDERS_MISSING_PAYMENT,
        "payments_without_order": PAYMENTS_WITHOUT_ORDER,
        "purchases_without_order": PURCHASES_WITHOUT_ORDER,
        "cross_product_orders": CROSS_PRODUCT_ORDERS,
        "write_part2_tables_monthly": WRITE_PART2_TABLES_MONTHLY,
        "audit_access": AUDIT_ACCESS,
        "quota_usage": QUOTA_USAGE,
        "query_load": QUERY_LOAD,
        "capture_delay": CAPTURE_DELAY,
        "change_feed_summary": CHANGE_FEED_SUMMARY,
        "purchase_funnel": PURCHASE_FUNNEL,
        "order_status_transitions": ORDER_STATUS_TRANSITIONS,
        "city_spelling_variants": CITY_SPELLING_VARIANTS,
        "payment_settlement_summary": PAYMENT_SETTLEMENT_SUMMARY,
    }
    for product in ("third", "body", "medical", "fire"):
        out[f"denormalize_{product}"] = denormalize_product_sql(product)
    return out
