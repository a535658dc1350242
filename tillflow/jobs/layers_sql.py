"""DuckDB reference queries for the bronze, silver and gold layer jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import ORDER_ITEMS

_DEDUPLICATED_LINES = sql.deduplicate_lines("bronze_lines")

CSV_PUBLISH_MESSAGES = f"SELECT * FROM {sql.EXPORT_RECORDS}"

BRONZE_INGEST = f"SELECT {sql.FIELDS} FROM {sql.MESSAGES}"

SILVER_CLEANED = f"SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM {sql.cast_lines(_DEDUPLICATED_LINES)}"

SILVER_ORDER_ITEMS = f"SELECT {', '.join(ORDER_ITEMS)} FROM ({SILVER_CLEANED})"

SILVER_TIMESTAMP = f"SELECT pizza_id, order_date, order_time FROM ({SILVER_CLEANED})"

SILVER_CATALOG = f"""
SELECT pizza_name_id, {sql.BASE_CODE} AS pizza_base_id, pizza_size,
       {sql.number("unit_price")} AS unit_price, pizza_ingredients, pizza_name
FROM (
    SELECT * FROM {_DEDUPLICATED_LINES} WHERE pizza_name_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pizza_name_id ORDER BY ingest_time, {sql.FIELDS}) = 1)
"""

SILVER_LAYER_RUN = f"""
SELECT unnest(['silver_pizza_cleaned', 'silver_order_items', 'silver_timestamp']) AS table_name,
       count(*) AS row_count, count({sql.parsed_date()}) AS dated_rows, 0::BIGINT AS rerun_rows
FROM {_DEDUPLICATED_LINES}
UNION ALL
SELECT 'silver_pizza_catalog', count(DISTINCT pizza_name_id), NULL, 0 FROM {_DEDUPLICATED_LINES}
"""

SILVER_RESUME_RUNS = f"""
WITH delivered AS (
    SELECT date_trunc('month', ingest_time)::DATE AS run_month, count(*) AS rows_read,
           count(*) - count(order_id) AS rows_dropped
    FROM bronze_lines GROUP BY ALL
), added AS (
    SELECT date_trunc('month', ingest_time)::DATE AS run_month, count(*) AS n
    FROM {_DEDUPLICATED_LINES} GROUP BY ALL
)
SELECT delivered.*, coalesce(n, 0) AS rows_added,
       rows_read - rows_dropped - rows_added AS rows_suppressed,
       (sum(rows_added) OVER (ORDER BY run_month))::BIGINT AS rows_total
FROM delivered LEFT JOIN added USING (run_month)
"""

GOLD_DIM_DATE = f"SELECT * FROM {sql.date_dimension('order_lines')}"

GOLD_DIM_TIME = f"""
SELECT time_id, DATE '1970-01-01' + t AS order_time, hour(t)::INT AS hour,
       minute(t)::INT AS minute, {sql.meal_slot("hour(t)")} AS timeslot
FROM (
    SELECT {sql.TIME_KEY} AS time_id, min({sql.TIME}) AS t
    FROM order_lines WHERE {sql.VALID_TIME} GROUP BY 1)
"""

GOLD_DIM_PIZZA = f"""
SELECT pizza_name_id, {sql.BASE_CODE} AS pizza_base_id, pizza_size, unit_price, pizza_ingredients,
       pizza_name, pizza_sk
FROM order_lines JOIN {sql.product_keys("order_lines")} USING (pizza_name_id)
QUALIFY row_number() OVER (
    PARTITION BY pizza_name_id
    ORDER BY ingest_time, pizza_size, unit_price, pizza_ingredients, pizza_name) = 1
"""

GOLD_FACT_ORDER_ITEM = f"SELECT * FROM {sql.facts('order_lines')}"

FACT_EXACT_SECOND = f"""
WITH earliest AS (
    SELECT * FROM order_lines
    QUALIFY {sql.TIME} = min({sql.TIME}) OVER (PARTITION BY {sql.TIME_KEY}))
SELECT * FROM {sql.facts("earliest")}
"""

FACT_MONTH_BACKFILL = f"""
SELECT {sql.MONTH} AS order_month,
       count(*) FILTER (ingest_time < TIMESTAMP '2024-07-01') AS rows_before,
       count(*) AS rows_after, {sql.REVENUE} AS revenue_after, rows_after > rows_before AS rewritten
FROM order_lines
WHERE order_date IS NOT NULL AND pizza_name_id IS NOT NULL AND {sql.VALID_TIME}
GROUP BY 1
"""

WEEKDAY_DAYPART_REPORT = f"""
SELECT dayname(order_date) AS weekday_name, {sql.meal_slot(f"hour({sql.TIME})")} AS timeslot,
       count(*) AS line_count, {sql.ORDER_COUNT} AS order_count, {sql.REVENUE} AS revenue
FROM {sql.cast_lines(sql.deduplicate_lines(sql.EXPORT_RECORDS, arrival="order_id"))}
WHERE order_date IS NOT NULL AND pizza_name_id IS NOT NULL AND {sql.VALID_TIME}
GROUP BY 1, 2
"""
