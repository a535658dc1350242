"""DuckDB reference queries for the data mart jobs."""

from tillflow.jobs import sql_fragments as sql

ORDER_HEADER_FACT = f"""
SELECT order_id, min({sql.ORDER_TIMESTAMP}) AS ordered_at,
       (SELECT channel FROM order_lines WHERE order_id = line.order_id AND channel IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS channel,
       count(*) AS line_count, count(DISTINCT pizza_name_id) AS product_count,
       {sql.UNITS} AS units, {sql.REVENUE} AS revenue, max(ingest_time) AS completed_at
FROM order_lines AS line WHERE order_id IS NOT NULL GROUP BY order_id
"""

PRODUCT_PRICE_HISTORY = """
WITH daily AS (
    SELECT pizza_name_id, order_date, unit_price FROM order_lines
    WHERE pizza_name_id IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY pizza_name_id, order_date ORDER BY count(*) DESC, unit_price) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM
            lag(unit_price) OVER (PARTITION BY pizza_name_id ORDER BY order_date)
)
SELECT pizza_name_id, (row_number() OVER life)::INT AS version_no, unit_price,
       order_date AS valid_from, lead(order_date) OVER life AS valid_to
FROM changes WINDOW life AS (PARTITION BY pizza_name_id ORDER BY order_date)
"""

ORDER_LINES_UPSERT = f"""
WITH versions AS (
    SELECT order_id, pizza_id, quantity, total_price, ingest_time, true AS known FROM order_lines
    UNION ALL
    SELECT order_id, pizza_id, quantity, total_price, ingest_time, false
    FROM {sql.cast_lines("bronze_lines")}
)
SELECT * EXCLUDE (known),
       CASE WHEN known THEN 'kept'
            WHEN bool_or(known) OVER (PARTITION BY order_id, pizza_id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM versions WHERE order_id IS NOT NULL AND pizza_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, pizza_id
    ORDER BY ingest_time DESC, quantity DESC, total_price DESC, known DESC) = 1
"""

_ORDER_PRODUCTS_CTE = """members AS (
    SELECT DISTINCT order_id, pizza_name_id AS product FROM order_lines
    WHERE order_id IS NOT NULL AND pizza_name_id IS NOT NULL
), baskets AS (SELECT count(DISTINCT order_id) AS n FROM members)"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_ORDER_PRODUCTS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM members)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence_ab,
       count(*) / b.orders AS confidence_ba,
       count(*) * (SELECT n FROM baskets) / (a.orders * b.orders) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 3
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_ORDER_PRODUCTS_CTE}, grown AS (
    SELECT order_id, [product] AS items FROM members
    UNION ALL
    SELECT order_id, list_append(items, product)
    FROM grown JOIN members USING (order_id) WHERE product > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product)
            >= (SELECT greatest(5, ceil(n / 1000)) FROM baskets)
)
SELECT array_to_string(items, '|') AS products, len(items)::INT AS set_size,
       count(*) AS order_count, count(*) / (SELECT n FROM baskets) AS support
FROM grown WHERE len(items) > 1 GROUP BY items
"""

PRODUCT_CODE_FAMILIES = f"""
WITH RECURSIVE coded AS (
    SELECT * FROM order_lines WHERE trim(pizza_name_id, ' ') <> ''
), traits AS (
    SELECT pizza_name_id, 'recipe ' || {sql.BASE_CODE} AS trait FROM coded
    UNION
    SELECT pizza_name_id, 'name ' || nullif(lower(trim(pizza_name, ' ')), '') FROM coded
), links AS (
    SELECT DISTINCT a.pizza_name_id AS here, b.pizza_name_id AS there
    FROM traits AS a JOIN traits AS b USING (trait)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT pizza_name_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (sum(revenue) OVER (PARTITION BY family_id))::DECIMAL(20,2) AS family_revenue
FROM (SELECT here AS pizza_name_id, min(there) AS family_id FROM reach GROUP BY 1)
JOIN (SELECT pizza_name_id, {sql.REVENUE} AS revenue FROM coded GROUP BY 1) USING (pizza_name_id)
"""
