"""DuckDB SQL queries that compute the expected results of the warehouse jobs."""

from tillflow.jobs import sql_fragments as sql
from tillflow.schemas import REQUIRED_FIELDS

_KEYS = {"dim_date": "date_id", "dim_time": "time_id", "dim_pizza": "pizza_sk"}
_REQUIRED = {"bronze_lines": REQUIRED_FIELDS, "stored_dim_pizza": ["pizza_name_id"]}

CHECK_PRIMARY_KEYS = " UNION ALL ".join(f"""
    SELECT 'stored_{name}' AS table_name, {key} AS key_value,
           IF({key} IS NULL, 'null_key', 'repeated_key') AS problem,
           count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM stored_{name} AS whole_row GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """ for name, key in _KEYS.items())

CHECK_NOT_NULL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows,
           count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_rows,
           null_rows = 0 AS passed
    FROM {table}
    """ for table, columns in _REQUIRED.items() for column in columns)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS fact_rows,
           {sql.REVENUE} AS revenue
    FROM stored_fact ANTI JOIN stored_{name} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """ for name, key in _KEYS.items())

CONFORM_FACT_SCHEMA = """
SELECT order_date, date_id::INT AS date_id, time_id::INT AS time_id, pizza_sk, quantity, unit_price,
       total_price
FROM stored_fact AS f
WHERE coalesce(f.date_id, 0) BETWEEN -2147483648 AND 2147483647
  AND coalesce(f.time_id, 0) BETWEEN -2147483648 AND 2147483647
"""

_LOADABLE = """
WITH dim_date AS (
    SELECT date_id FROM (SELECT DISTINCT * FROM stored_dim_date)
    WHERE try_cast(date_id AS INT) IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), dim_time AS (
    SELECT time_id FROM (SELECT DISTINCT * FROM stored_dim_time)
    WHERE try_cast(time_id AS INT) IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), dim_pizza AS (
    SELECT pizza_sk FROM (SELECT DISTINCT * FROM stored_dim_pizza)
    WHERE pizza_sk IS NOT NULL GROUP BY 1 HAVING count(*) = 1 AND count(pizza_name_id) = 1
), fact_order_item AS (
    SELECT * FROM stored_fact
    WHERE (date_id IS NULL OR date_id IN (FROM dim_date))
      AND (time_id IS NULL OR time_id IN (FROM dim_time))
      AND (pizza_sk IS NULL OR pizza_sk IN (FROM dim_pizza))
)"""

WAREHOUSE_LOAD = f"""{_LOADABLE}
SELECT 'fact_order_item' AS table_name, (SELECT count(*) FROM stored_fact) AS source_rows,
       (SELECT count(*) FROM stored_fact) - count(*) AS rejected_rows, count(*) AS loaded_rows,
       {sql.REVENUE} AS loaded_revenue
FROM fact_order_item
""" + "".join(
    f"""
    UNION ALL
    SELECT '{name}', count(*), count(*) - count(loaded.{key}), count(DISTINCT loaded.{key}), NULL
    FROM stored_{name} AS offered LEFT JOIN {name} AS loaded ON loaded.{key} = offered.{key}
    """ for name, key in _KEYS.items()
)

WAREHOUSE_INCREMENTAL_LOAD = f"""{_LOADABLE}, sizes(table_name, early, whole) AS (
    SELECT 'dim_date', count(*) FILTER (date_id < 20220701), count(*) FROM dim_date
    UNION ALL SELECT 'dim_time', count(*), count(*) FROM dim_time
    UNION ALL SELECT 'dim_pizza', count(*), count(*) FROM dim_pizza
    UNION ALL
    SELECT 'fact_order_item', count(*) FILTER (date_id < 20220701), count(*) FROM fact_order_item
)
SELECT unnest([1, 2, 3]) AS load_no, table_name, unnest([early, whole - early, 0]) AS rows_added,
       unnest([early, whole, whole]) AS rows_total
FROM sizes
"""


def _non_colliding_keys(lines: str) -> str:
    return f"(SELECT pizza_sk FROM {sql.product_keys(lines)} GROUP BY 1 HAVING count(*) = 1)"


GOLD_LAYER_RUN = f"""
SELECT 'fact_order_item' AS table_name, count(*) AS gold_rows,
       count(*) FILTER (loaded) AS warehouse_rows,
       coalesce(sum(total_price) FILTER (loaded), 0)::DECIMAL(20,2) AS warehouse_revenue
FROM (SELECT *, pizza_sk IN {_non_colliding_keys("order_lines")} AS loaded
      FROM {sql.facts("order_lines")})
UNION ALL
SELECT 'dim_date', count(DISTINCT order_date), count(DISTINCT order_date), NULL FROM order_lines
UNION ALL
SELECT 'dim_time', count(DISTINCT {sql.TIME_KEY}), count(DISTINCT {sql.TIME_KEY}), NULL
FROM order_lines
UNION ALL
SELECT 'dim_pizza', (SELECT count(DISTINCT pizza_name_id) FROM order_lines), count(*), NULL
FROM {_non_colliding_keys("order_lines")}
"""

TOPIC_TO_WAREHOUSE = f"""
WITH winners AS {sql.cast_lines(sql.deduplicate_lines(sql.MESSAGES, arrival="msg_time"))}
SELECT * FROM {sql.facts("winners")} WHERE pizza_sk IN {_non_colliding_keys("winners")}
"""

WAREHOUSE_LATE_KEY_COLLISION = f"""
WITH lines AS (
    SELECT *, 1 AS load_no FROM order_lines
    UNION ALL SELECT *, IF(ingest_time < '2025-07-31', 2, 3) FROM launch_lines
), products AS (
    SELECT pizza_name_id, pizza_sk, min(load_no) AS first_load
    FROM lines JOIN {sql.product_keys("lines")} USING (pizza_name_id) GROUP BY 1, 2
), rivals AS (
    SELECT own.pizza_name_id, min(greatest(own.first_load, other.first_load)) AS conflict_load
    FROM products AS own JOIN products AS other
      ON own.pizza_sk = other.pizza_sk AND own.pizza_name_id <> other.pizza_name_id
    GROUP BY 1
), facts AS (
    SELECT * FROM lines WHERE order_date IS NOT NULL AND {sql.VALID_TIME}
)
SELECT pizza_name_id, pizza_sk, first_load, conflict_load,
       count(*) FILTER (load_no < conflict_load) AS withdrawn_facts,
       count(*) FILTER (load_no >= conflict_load) AS refused_facts,
       count(load_no) FILTER (conflict_load IS NULL) AS loaded_facts,
       coalesce(sum(total_price) FILTER (conflict_load IS NULL), 0)::DECIMAL(20,2) AS loaded_revenue
FROM products LEFT JOIN rivals USING (pizza_name_id) LEFT JOIN facts USING (pizza_name_id)
GROUP BY 1, 2, 3, 4
"""
