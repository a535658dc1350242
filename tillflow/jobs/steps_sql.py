"""DuckDB reference queries for the single-transformation jobs."""

from tillflow.jobs import layers_sql
from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import ORDER_ITEMS

_HOUR = f"hour({sql.TIME})::INT"
_DATE_KEY = "strftime(order_date, '%Y%m%d')::INT"
_KEYED_LINES = (
    f"order_lines LEFT JOIN {sql.product_keys('order_lines')} USING (pizza_name_id)"
)


def _build_cast_query(*fields: str) -> str:
    casts = (f"{sql.number(field)} AS typed_{field}" for field in fields)
    return f"SELECT {', '.join([*fields, *casts])} FROM bronze_lines"


JSON_ENCODE = (
    f"SELECT to_json(struct_pack({sql.FIELDS}))::VARCHAR AS message FROM bronze_lines"
)

PAYLOAD_DECODE = "SELECT try(decode(payload)) AS message FROM topic_messages"

JSON_PARSE = f"""
SELECT msg_partition, msg_offset, object IS NOT NULL AS is_object, {sql.FIELDS} FROM {sql.MESSAGES}
"""

STRUCT_FLATTEN = f"SELECT {sql.FIELDS} FROM {sql.MESSAGES} WHERE object IS NOT NULL"

INGEST_STAMP = f"SELECT {sql.FIELDS}, msg_time AS ingest_time FROM {sql.MESSAGES}"

REQUIRED_FILTER = "SELECT * FROM bronze_lines WHERE order_id IS NOT NULL"

DEDUP_COMPOSITE_KEY = f"SELECT * FROM {sql.deduplicate_lines('bronze_lines')}"

CAST_INTEGERS = _build_cast_query("pizza_id", "order_id", "quantity")

CAST_MONEY = _build_cast_query("unit_price", "total_price")

DATE_SEPARATOR_NORMALIZE = """
SELECT order_date, replace(replace(order_date, '.', '-'), '/', '-') AS dashed FROM bronze_lines
"""

DATE_PARSE_DAY_FIRST = (
    f"SELECT order_date, {sql.parsed_date()} AS parsed FROM bronze_lines"
)

DATE_FORMAT_ISO = (
    f"SELECT order_date, parsed::VARCHAR AS iso FROM ({DATE_PARSE_DAY_FIRST})"
)

DATE_TIMESTAMP_CONVERT = f"""
SELECT parsed::VARCHAR AS iso, parsed::TIMESTAMP AS midnight, parsed AS day
FROM ({DATE_PARSE_DAY_FIRST})
"""

COLUMN_PROJECTION = f"SELECT {', '.join(ORDER_ITEMS)} FROM order_lines"

VARIANT_SUFFIX_STRIP = (
    f"SELECT pizza_name_id, {sql.BASE_CODE} AS pizza_base_id FROM order_lines"
)

SURROGATE_KEY = f"SELECT pizza_name_id, pizza_sk FROM {_KEYED_LINES}"

DEDUP_ENTITY = f"SELECT * EXCLUDE (pizza_sk) FROM ({layers_sql.GOLD_DIM_PIZZA})"

DISTINCT_DATES = (
    "SELECT DISTINCT order_date FROM order_lines WHERE order_date IS NOT NULL"
)

DATE_KEY = f"SELECT order_date, {_DATE_KEY} AS date_id FROM order_lines"

CALENDAR_PARTS = """
SELECT order_date, day(order_date)::INT AS day, month(order_date)::INT AS month,
       year(order_date)::INT AS year, quarter(order_date)::INT AS quarter
FROM order_lines
"""

ISO_WEEK = """
SELECT order_date, week(order_date)::INT AS week_of_year,
       strftime(order_date, '%G-W%V') AS week_label
FROM order_lines
"""

ISO_WEEKDAY = (
    "SELECT order_date, isodow(order_date)::INT AS weekday_num FROM order_lines"
)

WEEKDAY_NAME = "SELECT order_date, dayname(order_date) AS weekday_name FROM order_lines"

TIME_PARSE = (
    f"SELECT order_time, DATE '1970-01-01' + {sql.TIME} AS parsed FROM order_lines"
)

TIME_KEY = f"SELECT order_time, {sql.TIME_KEY} AS time_id FROM order_lines"

CLOCK_PARTS = f"""
SELECT order_time, {_HOUR} AS hour, minute({sql.TIME})::INT AS minute FROM order_lines
"""

DAYPART_BUCKET = f"""
SELECT hour, {sql.meal_slot("coalesce(hour, 0)")} AS timeslot FROM ({CLOCK_PARTS})
"""

RANGE_PREDICATE = f"""
SELECT hour, hour BETWEEN 5 AND 10 AS breakfast, hour BETWEEN 11 AND 15 AS lunch,
       hour BETWEEN 16 AND 21 AS dinner
FROM ({CLOCK_PARTS})
"""

DEDUP_MINUTE = f"SELECT time_id, order_time FROM ({layers_sql.GOLD_DIM_TIME})"

DIM_DATE = layers_sql.GOLD_DIM_DATE

DIM_TIME = layers_sql.GOLD_DIM_TIME

DIM_PRODUCT = layers_sql.GOLD_DIM_PIZZA

JOIN_DATE_KEY = f"""
SELECT order_id, pizza_id, {_DATE_KEY} AS date_id FROM order_lines WHERE order_date IS NOT NULL
"""

JOIN_TIME_KEY = f"""
SELECT order_id, pizza_id, {sql.TIME_KEY} AS time_id FROM order_lines WHERE {sql.VALID_TIME}
"""

JOIN_PRODUCT_KEY = f"""
SELECT order_id, pizza_id, pizza_sk FROM {_KEYED_LINES} WHERE pizza_name_id IS NOT NULL
"""

FACT_ORDER_ITEM = layers_sql.GOLD_FACT_ORDER_ITEM

CHECK_PRIMARY_KEY = f"""
SELECT pizza_sk AS key_value, 'repeated_key' AS problem, count(*) AS row_count,
       count(*) AS distinct_rows
FROM {sql.product_keys("order_lines")} GROUP BY 1 HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = f"""
SELECT time_id AS key_value, count(*) AS fact_rows
FROM {sql.facts("order_lines")} ANTI JOIN stored_dim_time USING (time_id) GROUP BY 1
"""

CONFORM_SCHEMA = """
SELECT * REPLACE (date_id::INT AS date_id) FROM stored_dim_date AS stored
WHERE coalesce(stored.date_id, 0) BETWEEN -2147483648 AND 2147483647
"""
