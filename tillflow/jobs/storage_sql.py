"""DuckDB reference queries for the storage jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.jobs.inputs import STORED_STAR_TABLES

OBJECT_STORE_LAKE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{layer}' AS layer, '{layer}/{name}' AS location,
           'checkpoints/{layer}/{name}' AS progress_location, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows, count(*) AS streamed_rows,
           0::BIGINT AS rerun_rows
    FROM {name} AS whole_row
    """
    for layer, names in [
        ("bronze", ["bronze_lines"]),
        ("silver", ["order_lines"]),
        ("gold", STORED_STAR_TABLES),
    ]
    for name in names
)

LAKE_FORMAT_MIGRATION = "SELECT * FROM order_lines"

LAKE_REPROCESS = f"""
SELECT coalesce(day_first, iso) AS order_date, count(day_first) AS facts_before,
       count(*) AS facts_after,
       coalesce(sum(price) FILTER (day_first IS NOT NULL), 0)::DECIMAL(20,2) AS revenue_before,
       coalesce(sum(price), 0)::DECIMAL(20,2) AS revenue_after
FROM (
    SELECT {sql.parsed_date()} AS day_first, {sql.number("total_price")} AS price,
           CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND order_date NOT LIKE '0000%' THEN try_cast(order_date AS DATE) END AS iso
    FROM {sql.deduplicate_lines("bronze_lines")}
    WHERE pizza_name_id IS NOT NULL AND {sql.VALID_TIME}
)
WHERE coalesce(day_first, iso) IS NOT NULL GROUP BY 1
"""
