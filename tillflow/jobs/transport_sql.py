"""DuckDB reference queries for the transport jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import LINE_FIELDS

MESSAGE_PUBLISH = f"""
SELECT {", ".join(f"{field}::VARCHAR AS {field}" for field in LINE_FIELDS)} FROM order_lines
"""

MESSAGE_STREAM_SCAN = "SELECT * FROM topic_messages"

LAKE_STREAM_APPEND = "SELECT * FROM bronze_lines"

STREAM_DRAIN = """
SELECT count(*) AS first_run_rows, 0::BIGINT AS second_run_rows, count(*) AS stored_rows
FROM topic_messages
"""

STREAM_DEDUP = (
    "SELECT DISTINCT order_id, pizza_id FROM bronze_lines WHERE order_id IS NOT NULL"
)

STREAM_MULTI_HOP = f"""
SELECT * FROM {sql.date_dimension(sql.cast_lines(sql.deduplicate_lines(sql.MESSAGES, arrival="msg_time")))}
"""

JDBC_APPEND = f"SELECT * FROM {sql.date_dimension('order_lines')}"
