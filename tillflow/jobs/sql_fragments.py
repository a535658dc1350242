"""DuckDB SQL fragments for the pipeline's transformations, shared by the ``_sql`` modules.

They are written independently of the Spark expressions, so that comparing the two tests both.
"""

from tillflow.schemas import LINE_FIELDS, NUMBER_TYPES

FIELDS = ", ".join(LINE_FIELDS)
REVENUE = "coalesce(sum(total_price), 0)::DECIMAL(20,2)"
UNITS = "coalesce(sum(quantity), 0)::BIGINT"
ORDER_COUNT = "count(DISTINCT order_id)"
MONTH = "date_trunc('month', order_date)::DATE"
BASE_CODE = "regexp_replace(pizza_name_id, '_(s|m|l|xl|xxl)$', '')"

VALID_TIME = (
    "regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
)
TIME = f"(CASE WHEN {VALID_TIME} THEN try_cast(order_time AS TIME) END)"
TIME_KEY = f"(hour({TIME}) * 100 + minute({TIME}))::INT"
ORDER_TIMESTAMP = f"(order_date + {TIME})"


def valid_number(expr: str) -> str:
    """Return a predicate that checks whether a string expression is numeric."""
    return f"regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')"


def number(field: str) -> str:
    """Return an expression that casts a raw numeric field to its target type."""
    sql_type = NUMBER_TYPES[field]
    digits = field if sql_type.startswith("decimal") else f"split_part({field}, '.', 1)"
    return f"(CASE WHEN {valid_number(field)} THEN try_cast(trim({digits}) AS {sql_type}) END)"


def parsed_date(date_format: str = "%d-%m-%Y") -> str:
    """Return an expression that parses the raw ``order_date`` as a date."""
    return f"""(CASE
        WHEN regexp_full_match(order_date, '[0-9]{{1,2}}[-/.][0-9]{{1,2}}[-/.][0-9]{{4}}')
         AND order_date NOT LIKE '%0000'
        THEN try_strptime(translate(order_date, './', '--'), '{date_format}')::DATE END)"""


def meal_slot(hour: str) -> str:
    """Return an expression that maps an hour to its meal slot, or to null if the hour is null."""
    return f"""(CASE WHEN {hour} < 5 OR {hour} > 21 THEN 'Late' || chr(8209) || 'night'
        WHEN {hour} < 11 THEN 'Breakfast' WHEN {hour} < 16 THEN 'Lunch'
        WHEN {hour} < 22 THEN 'Dinner' END)"""


def product_keys(lines: str) -> str:
    """Return a subquery that maps each product to its ``pizza_sk``, a CRC-32 computed bitwise."""
    return f"""(
        SELECT pizza_name_id, xor(list_reduce(
            list_prepend(4294967295::BIGINT, flatten([
                [('0x' || substr(hex(encode(pizza_name_id)), 2 * i + 1, 2))::BIGINT,
                 0, 0, 0, 0, 0, 0, 0]
                FOR i IN range(strlen(pizza_name_id))])),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
        ), 4294967295)::BIGINT AS pizza_sk
        FROM (SELECT DISTINCT pizza_name_id FROM {lines} WHERE pizza_name_id IS NOT NULL))"""


def deduplicate_lines(raw_lines: str, arrival: str = "ingest_time") -> str:
    """Return a subquery that drops null order IDs and keeps the earliest row per line key."""
    return f"""(
        SELECT * FROM {raw_lines} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id, pizza_id ORDER BY {arrival}, {FIELDS}) = 1)"""


def cast_lines(raw_lines: str) -> str:
    """Return a subquery that casts the numeric fields and parses the date of raw lines."""
    numeric_casts = ", ".join(f"{number(field)} AS {field}" for field in NUMBER_TYPES)
    return f"(SELECT * REPLACE ({numeric_casts}, {parsed_date()} AS order_date) FROM {raw_lines})"


def date_dimension(lines: str) -> str:
    """Return a subquery that builds the date dimension from typed lines."""
    return f"""(
        SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::TIMESTAMP AS order_date,
               day(d)::INT AS day, month(d)::INT AS month, year(d)::INT AS year,
               quarter(d)::INT AS quarter, week(d)::INT AS week_of_year,
               isodow(d)::INT AS weekday_num, dayname(d) AS weekday_name
        FROM (SELECT DISTINCT order_date AS d FROM {lines} WHERE order_date IS NOT NULL))"""


def facts(lines: str) -> str:
    """Return a subquery that builds fact rows from typed lines."""
    return f"""(
        SELECT order_date::TIMESTAMP AS order_date, strftime(order_date, '%Y%m%d')::INT AS date_id,
               {TIME_KEY} AS time_id, pizza_sk, quantity, unit_price, total_price
        FROM {lines} JOIN {product_keys(lines)} USING (pizza_name_id)
        WHERE order_date IS NOT NULL AND {VALID_TIME})"""


LINE_OUTCOME_CASES = f"""
    WHEN {parsed_date()} IS NULL THEN 'bad_date'
    WHEN {TIME} IS NULL THEN 'bad_time'
    WHEN pizza_name_id IS NULL THEN 'no_product'
    ELSE 'in_fact'"""

_JSON_FIELD_EXPRS = ", ".join(
    f"json_extract_string(object, '$.{field}') AS {field}" for field in LINE_FIELDS
)

# Topic messages with their JSON ``object`` (null if not a valid object) and its twelve fields.
MESSAGES = f"""(
    SELECT *, {_JSON_FIELD_EXPRS}
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END
                  AS object
        FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)))"""

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_CSV_FIELD_EXPRS = ", ".join(
    f"cells[{index}] AS {field}" for index, field in enumerate(LINE_FIELDS, start=1)
)

# The twelve fields parsed from each well-formed CSV export line.
EXPORT_RECORDS = f"""(
    SELECT {_CSV_FIELD_EXPRS}
    FROM (
        SELECT [nullif(IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
                FOR cell IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN},', 1)] AS cells
        FROM export_lines
        WHERE regexp_full_match(line_text || ',', '({CSV_FIELD_PATTERN},){{12}}')
          AND line_text <> '{",".join(LINE_FIELDS)}'))"""
