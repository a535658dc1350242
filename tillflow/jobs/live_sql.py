"""DuckDB reference queries for the final results of the streaming jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import REQUIRED_FIELDS

_MISSING_FIELD_EXPRS = ", ".join(
    f"IF({field} IS NULL, '{field}', NULL)" for field in REQUIRED_FIELDS
)

MESSAGE_QUARANTINE = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'malformed' ELSE 'missing_required' END AS reason,
       IF(object IS NULL, NULL, concat_ws(',', {_MISSING_FIELD_EXPRS})) AS missing_fields
FROM {sql.MESSAGES} WHERE missing_fields IS DISTINCT FROM ''
"""

STREAM_SLIDING_ORDER_RATE = f"""
SELECT time_bucket(INTERVAL 10 MINUTES, msg_time) - to_minutes(back) AS window_start,
       count(*) AS message_count, {sql.ORDER_COUNT} AS order_count,
       count(*) - count(order_id) AS unusable_count
FROM (SELECT msg_time, order_id, unnest([0, 10, 20]) AS back FROM {sql.MESSAGES}) GROUP BY 1
"""

STREAM_ORDER_ASSEMBLY = f"""
WITH spaced AS (
    SELECT order_id, pizza_id, msg_time,
           msg_time - lag(msg_time) OVER (PARTITION BY order_id ORDER BY msg_time) AS gap
    FROM {sql.MESSAGES} WHERE order_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
              OVER (PARTITION BY order_id ORDER BY msg_time) AS ticket
    FROM spaced
)
SELECT order_id, min(msg_time) AS opened_at, max(msg_time) AS last_message_at,
       count(*) AS message_count, count(DISTINCT pizza_id) AS line_count
FROM numbered GROUP BY order_id, ticket
"""

STREAM_HOURLY_REVENUE = f"""
SELECT window_start, count(*) FILTER (NOT late) AS line_count,
       coalesce(sum(total_price) FILTER (NOT late), 0)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(total_price) FILTER (late), 0)::DECIMAL(20,2) AS late_revenue
FROM (
    SELECT total_price, date_trunc('hour', {sql.ORDER_TIMESTAMP}) AS window_start,
           ingest_time > window_start + INTERVAL 3 HOURS AS late
    FROM order_lines)
WHERE window_start IS NOT NULL GROUP BY 1
"""

STREAM_DAILY_KPI_UPSERT = f"""
SELECT order_date, channel, {sql.ORDER_COUNT} AS order_count, {sql.UNITS} AS units,
       {sql.REVENUE} AS revenue, max(ingest_time) AS last_ingest
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_BEST_SELLERS = f"""
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY units DESC, pizza_name_id))::INT
           AS place,
       pizza_name_id, units
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week_start, pizza_name_id, {sql.UNITS} AS units
    FROM order_lines WHERE order_date IS NOT NULL AND pizza_name_id IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 5
"""

CATALOG_UPSERT = """
SELECT pizza_name_id, unit_price, pizza_name, pizza_category,
       min(order_date) OVER (PARTITION BY pizza_name_id) AS first_sold, order_date AS last_sold
FROM order_lines WHERE pizza_name_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0
QUALIFY row_number() OVER (
    PARTITION BY pizza_name_id
    ORDER BY order_date DESC, ingest_time DESC, unit_price DESC, pizza_name DESC,
             pizza_category DESC) = 1
"""

STREAM_STAR_JOIN = f"SELECT * FROM {sql.facts('order_lines')}"

STREAM_LATE_DIMENSION_JOIN = """
SELECT date_id, time_id, pizza_sk, weekday_name, timeslot, pizza_name_id, quantity, total_price
FROM stored_fact
JOIN (SELECT DISTINCT date_id, weekday_name FROM stored_dim_date) USING (date_id)
JOIN (SELECT DISTINCT time_id, timeslot FROM stored_dim_time) USING (time_id)
JOIN (SELECT DISTINCT pizza_sk, pizza_name_id FROM stored_dim_pizza) USING (pizza_sk)
"""
