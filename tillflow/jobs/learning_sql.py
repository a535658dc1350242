"""DuckDB reference query for price elasticity, the only ML job with a closed-form result."""

PRICE_ELASTICITY = """
WITH weekly AS (
    SELECT pizza_name_id, ln(sum(quantity)) AS demand, ln(min(unit_price)) AS price
    FROM order_lines
    WHERE pizza_name_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY pizza_name_id, date_trunc('week', order_date)
), fitted AS (
    SELECT pizza_name_id, count(*) AS week_count, regr_slope(demand, price) AS slope,
           regr_intercept(demand, price) AS constant
    FROM weekly GROUP BY 1 HAVING count(*) >= 8 AND count(DISTINCT price) > 1
)
SELECT pizza_name_id, week_count, IF(abs(slope) < 1e-7, 0, slope) AS elasticity,
       IF(abs(constant) < 1e-7, 0, constant) AS intercept
FROM fitted
"""
