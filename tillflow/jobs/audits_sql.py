"""DuckDB reference queries for the audit jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import LINE_FIELDS, NUMBER_TYPES

EXPORT_REJECTS = f"""
SELECT *, IF(regexp_full_match(line_text || ',', '({sql.CSV_FIELD_PATTERN},)+'),
             'wrong_field_count', 'broken_quotes') AS reason
FROM export_lines
WHERE line_text NOT IN ('', '{",".join(LINE_FIELDS)}')
  AND NOT regexp_full_match(line_text || ',', '({sql.CSV_FIELD_PATTERN},){{12}}')
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT msg_time, member.key AS member_name, member.type AS kind
    FROM {sql.MESSAGES} AS message, json_each(message.object) AS member
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       member_name IN {LINE_FIELDS} AS in_schema
FROM members GROUP BY 1, 2
"""

TOPIC_OFFSET_GAPS = """
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM topic_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

MESSAGE_LINEAGE = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN object IS NULL THEN 'malformed'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN row_number() OVER copies > 1 THEN 'duplicate'
            {sql.LINE_OUTCOME_CASES} END AS fate,
       IF(fate = 'duplicate', first(msg_partition) OVER copies, NULL) AS kept_partition,
       IF(fate = 'duplicate', first(msg_offset) OVER copies, NULL) AS kept_offset
FROM {sql.MESSAGES}
WINDOW copies AS (
    PARTITION BY order_id, pizza_id ORDER BY msg_time, {sql.FIELDS}, msg_partition, msg_offset)
"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count, count(v) AS distinct_count,
           min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
    FROM (SELECT {field} AS v, count(*) AS n FROM bronze_lines GROUP BY 1)
    """ for field in LINE_FIELDS)

_CONVERSIONS = [
    *((field, sql.number(field), sql.valid_number(field)) for field in NUMBER_TYPES),
    ("order_date", sql.parsed_date(), "false"),
    ("order_time", sql.TIME, "false"),
]

CAST_FAILURE_REPORT = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, {field} AS raw_value,
           IF({is_number_expr}, 'overflow', 'invalid') AS reason, count(*) AS row_count
    FROM bronze_lines WHERE {field} IS NOT NULL AND {cast_expr} IS NULL GROUP BY {field}
    """ for field, cast_expr, is_number_expr in _CONVERSIONS)

SWAPPED_DATE_SUSPECTS = f"""
SELECT order_date AS raw_date, ingest_time::DATE AS ingest_date, {sql.parsed_date()} AS day_first,
       {sql.parsed_date("%m-%d-%Y")} AS month_first, count(*) AS row_count
FROM bronze_lines
WHERE ingest_date - month_first BETWEEN 0 AND 2
  AND (day_first IS NULL OR ingest_date - day_first NOT BETWEEN 0 AND 2)
GROUP BY ALL
"""

_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"IF(count(DISTINCT [{field}]) > 1, '{field}', NULL)" for field in LINE_FIELDS
)

DUPLICATE_LINE_CONFLICTS = f"""
SELECT order_id, pizza_id, count(*) AS copies, count(DISTINCT [{sql.FIELDS}]) AS versions,
       concat_ws(',', {_CONFLICTING_FIELD_EXPRS}) AS differing_fields,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM bronze_lines WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

LAYER_RECONCILIATION = f"""
SELECT ingest_date, outcome, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS revenue
FROM (
    SELECT ingest_time::DATE AS ingest_date, {sql.number("total_price")} AS amount,
           CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN row_number() OVER copies > 1 THEN 'duplicate'
                {sql.LINE_OUTCOME_CASES} END AS outcome
    FROM bronze_lines
    WINDOW copies AS (PARTITION BY order_id, pizza_id ORDER BY ingest_time, {sql.FIELDS}))
GROUP BY 1, 2
"""

LINE_TOTAL_AUDIT = """
SELECT order_id, pizza_id, quantity, unit_price, total_price,
       IF(expected IS NULL OR total_price IS NULL, 'missing_amount', 'total_mismatch') AS problem,
       (total_price - expected)::DECIMAL(20,2) AS difference
FROM (SELECT *, quantity * unit_price::DECIMAL(20,2) AS expected FROM order_lines)
WHERE (total_price = expected) IS NOT TRUE
"""

INGEST_LAG_REPORT = f"""
SELECT date_trunc('month', ingest_time)::DATE AS ingest_month, count(*) AS line_count,
       count(*) FILTER (lag < 0) AS early_lines, count(*) FILTER (lag > 3600) AS over_hour_lines,
       count(*) FILTER (lag > 86400) AS over_day_lines,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag, max(lag) AS max_lag
FROM (
    SELECT ingest_time, date_diff('second', {sql.ORDER_TIMESTAMP}, date_trunc('second', ingest_time)) AS lag
    FROM order_lines)
WHERE lag IS NOT NULL GROUP BY 1
"""

# Matches surrogate_key_collisions but omits the 64-bit key, since DuckDB lacks its hash function.
NARROW_KEY_COLLISIONS = f"""
SELECT pizza_name_id, count(*) AS line_count, pizza_sk,
       count(*) OVER (PARTITION BY pizza_sk) > 1 AS collides
FROM order_lines JOIN {sql.product_keys("order_lines")} USING (pizza_name_id)
GROUP BY pizza_name_id, pizza_sk
"""
