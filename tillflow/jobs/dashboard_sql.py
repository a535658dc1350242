"""DuckDB reference queries for the dashboard jobs."""

from tillflow.jobs import sql_fragments as sql

_SALES_AGGREGATES = f"{sql.UNITS} AS units, {sql.REVENUE} AS revenue"
_REVENUE_SHARE = f"{sql.REVENUE}::DOUBLE / nullif((SELECT sum(total_price) FROM order_lines), 0)::DOUBLE"
_AVG_ORDER_VALUE = f"{sql.REVENUE}::DOUBLE / nullif({sql.ORDER_COUNT}, 0)"

_PERIODS = {
    "day": "strftime(order_date, '%Y-%m-%d')",
    "week": "strftime(order_date, '%G-W%V')",
    "month": "strftime(order_date, '%Y-%m')",
    "quarter": "strftime(order_date, '%Y-Q') || quarter(order_date)",
    "year": "strftime(order_date, '%Y')",
    "weekday": "dayname(order_date)",
    "daypart": sql.meal_slot(f"hour({sql.TIME})"),
}

REVENUE_BY_TIME = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {period_expr} AS period, count(*) AS line_count, {_SALES_AGGREGATES}
    FROM order_lines GROUP BY 2
    """ for grain, period_expr in _PERIODS.items())

_ATTRIBUTES = {
    "recipe": sql.BASE_CODE,
    "size": "pizza_size",
    "category": "pizza_category",
}

REVENUE_BY_PRODUCT = " UNION ALL ".join(f"""
    SELECT '{name}' AS attribute, {expr} AS attribute_value, {_SALES_AGGREGATES}, {_REVENUE_SHARE} AS revenue_share
    FROM order_lines GROUP BY 2
    """ for name, expr in _ATTRIBUTES.items())

REVENUE_BY_CHANNEL = f"""
SELECT channel, {sql.ORDER_COUNT} AS order_count, {_SALES_AGGREGATES}, {_REVENUE_SHARE} AS revenue_share
FROM order_lines GROUP BY 1
"""

ORDER_METRICS = f"""
SELECT {sql.ORDER_COUNT} AS order_count, count(*) AS line_count, {_SALES_AGGREGATES},
       {_AVG_ORDER_VALUE} AS avg_order_value, units / nullif(order_count, 0) AS avg_order_units
FROM order_lines WHERE order_id IS NOT NULL
"""

SLICED_METRICS = f"""
SELECT {sql.MONTH} AS order_month, {sql.ORDER_COUNT} AS order_count, {_SALES_AGGREGATES},
       {_AVG_ORDER_VALUE} AS avg_order_value
FROM order_lines
WHERE order_date BETWEEN DATE '2024-03-15' AND DATE '2024-09-15'
  AND pizza_category IN ('Veggie', 'Seafood') AND channel IN ('web', 'app')
GROUP BY 1
"""

SLICER_CUBE = f"""
SELECT grouping(order_month, pizza_category, channel)::INT AS rolled_up, order_month,
       pizza_category, channel, {sql.ORDER_COUNT} AS order_count, {_SALES_AGGREGATES}
FROM (SELECT *, {sql.MONTH} AS order_month FROM order_lines)
GROUP BY CUBE (order_month, pizza_category, channel) HAVING count(*) > 0
"""

STAR_REVENUE_REPORT = f"""
SELECT year, quarter, timeslot, pizza_size, count(*) AS line_count, {_SALES_AGGREGATES}
FROM stored_fact
JOIN (SELECT date_id, min(year) AS year, min(quarter) AS quarter FROM stored_dim_date GROUP BY 1)
    USING (date_id)
JOIN (SELECT time_id, min(timeslot) AS timeslot FROM stored_dim_time GROUP BY 1) USING (time_id)
JOIN (SELECT pizza_sk, min(pizza_size) AS pizza_size FROM stored_dim_pizza GROUP BY 1)
    USING (pizza_sk)
GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY {sql.UNITS} DESC, pizza_name_id))::INT AS place, pizza_name_id,
       {_SALES_AGGREGATES}, {sql.ORDER_COUNT} AS order_count
FROM order_lines WHERE pizza_name_id IS NOT NULL GROUP BY pizza_name_id QUALIFY place <= 10
"""

TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY {sql.UNITS} DESC, pizza_category))::INT AS place,
       pizza_category, {_SALES_AGGREGATES},
       (SELECT pizza_name_id FROM order_lines
        WHERE pizza_category = line.pizza_category AND pizza_name_id IS NOT NULL
        GROUP BY 1 ORDER BY {sql.UNITS} DESC, 1 LIMIT 1) AS top_product
FROM order_lines AS line WHERE pizza_category IS NOT NULL GROUP BY pizza_category QUALIFY place <= 3
"""

MONTHLY_CATEGORY_LEADERS = f"""
WITH placed AS (
    SELECT order_month, pizza_category,
           (row_number() OVER (PARTITION BY order_month, pizza_category
                               ORDER BY revenue DESC, pizza_name_id))::INT AS place,
           pizza_name_id, revenue
    FROM (
        SELECT {sql.MONTH} AS order_month, pizza_category, pizza_name_id, {sql.REVENUE} AS revenue
        FROM order_lines
        WHERE order_date IS NOT NULL AND pizza_category IS NOT NULL AND pizza_name_id IS NOT NULL
        GROUP BY 1, 2, 3)
)
SELECT this.*, earlier.place AS prev_place
FROM placed AS this LEFT JOIN placed AS earlier
  ON earlier.order_month + INTERVAL 1 MONTH = this.order_month
 AND earlier.pizza_category = this.pizza_category AND earlier.pizza_name_id = this.pizza_name_id
WHERE this.place <= 3
"""

PRODUCT_REVENUE_PARETO = f"""
SELECT pizza_name_id, row_number() OVER ranking AS place, revenue,
       (sum(revenue) OVER ranking)::DECIMAL(20,2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT pizza_name_id, {sql.REVENUE} AS revenue FROM order_lines GROUP BY 1)
WHERE pizza_name_id IS NOT NULL AND revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, pizza_name_id)
"""

DAILY_KPIS = f"""
SELECT order_date, {sql.ORDER_COUNT} AS order_count, {_SALES_AGGREGATES}, {_AVG_ORDER_VALUE} AS avg_order_value,
       (SELECT pizza_name_id FROM order_lines
        WHERE order_date = line.order_date AND pizza_name_id IS NOT NULL
        GROUP BY 1 ORDER BY {sql.UNITS} DESC, 1 LIMIT 1) AS top_product,
       (SELECT hour({sql.TIME})::INT FROM order_lines
        WHERE order_date = line.order_date AND order_id IS NOT NULL AND {sql.VALID_TIME}
        GROUP BY 1 ORDER BY {sql.ORDER_COUNT} DESC, 1 LIMIT 1) AS peak_hour
FROM order_lines AS line WHERE order_date IS NOT NULL GROUP BY order_date
"""

_GAP_FILLED_DAILY_REVENUE = f"""(
    SELECT order_date, {sql.REVENUE} AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
        FROM order_lines)
    LEFT JOIN order_lines USING (order_date) GROUP BY 1)"""

ROLLING_REVENUE = f"""
SELECT order_date, revenue,
       (sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DECIMAL(20,2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING))::DECIMAL(20,2) AS revenue_28d,
       (sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DECIMAL(20,2)
           AS revenue_ytd
FROM {_GAP_FILLED_DAILY_REVENUE}
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH days AS {_GAP_FILLED_DAILY_REVENUE}, judged AS (
    SELECT today.order_date, today.revenue, list_sort(list(earlier.revenue))[4] AS baseline
    FROM days AS today JOIN days AS earlier
      ON today.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49)
    GROUP BY 1, 2 HAVING count(*) = 7
)
SELECT *, IF(revenue > baseline, 'high', 'low') AS direction
FROM judged WHERE baseline > 0 AND revenue NOT BETWEEN 0.5 * baseline AND 1.5 * baseline
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT pizza_category, {sql.MONTH} AS order_month, {sql.REVENUE} AS revenue
    FROM order_lines WHERE order_date IS NOT NULL AND pizza_category IS NOT NULL GROUP BY 1, 2
)
SELECT this.*, m.revenue AS prev_month_revenue, y.revenue AS prev_year_revenue,
       IF(m.revenue > 0, (this.revenue - m.revenue)::DOUBLE / m.revenue, NULL) AS month_growth,
       IF(y.revenue > 0, (this.revenue - y.revenue)::DOUBLE / y.revenue, NULL) AS year_growth
FROM months AS this
LEFT JOIN months AS m ON m.pizza_category = this.pizza_category
                     AND m.order_month + INTERVAL 1 MONTH = this.order_month
LEFT JOIN months AS y ON y.pizza_category = this.pizza_category
                     AND y.order_month + INTERVAL 1 YEAR = this.order_month
"""

PEAK_HOURS = f"""
SELECT hour({sql.TIME})::INT AS order_hour, {sql.ORDER_COUNT} AS order_count, {sql.REVENUE} AS revenue,
       (rank() OVER (ORDER BY order_count DESC))::INT AS hour_rank
FROM order_lines WHERE {sql.VALID_TIME} GROUP BY 1
"""

WEEKDAY_HOUR_LOAD = f"""
WITH cells AS (
    SELECT isodow(order_date)::INT AS weekday_num, hour({sql.TIME})::INT AS order_hour, order_date,
           {sql.UNITS} AS sold
    FROM order_lines WHERE order_date IS NOT NULL AND {sql.VALID_TIME} GROUP BY 1, 2, 3
)
SELECT weekday_num, order_hour, sum(sold)::BIGINT AS units, trading_days,
       units / trading_days AS avg_units, max(sold) AS max_units
FROM cells
JOIN (SELECT weekday_num, count(DISTINCT order_date) AS trading_days FROM cells GROUP BY 1)
    USING (weekday_num)
GROUP BY weekday_num, order_hour, trading_days
"""

DAILY_RUSH_WINDOW = f"""
SELECT * FROM (
    SELECT order_date, {sql.ORDER_TIMESTAMP} AS window_start, (sum(quantity) OVER ahead)::BIGINT AS units,
           count(*) OVER ahead AS line_count
    FROM order_lines WHERE quantity > 0 AND {sql.ORDER_TIMESTAMP} IS NOT NULL
    WINDOW ahead AS (PARTITION BY order_date ORDER BY {sql.ORDER_TIMESTAMP}
                     RANGE BETWEEN CURRENT ROW AND INTERVAL 899 SECONDS FOLLOWING))
QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY units DESC, window_start) = 1
"""

INGREDIENT_USAGE = f"""
SELECT {sql.MONTH} AS order_month, ingredient, count(*) AS line_count, {sql.UNITS} AS units
FROM (
    SELECT order_date, quantity, unnest(list_distinct(
        [lower(trim(entry, ' ')) FOR entry IN string_split(pizza_ingredients, ',')])) AS ingredient
    FROM order_lines)
WHERE order_date IS NOT NULL AND ingredient <> '' GROUP BY 1, 2
"""
