WITH flows AS (
    SELECT sku_id, (SELECT max(demand_date) FROM fact_demand_daily) - day AS age, sold, bought
    FROM (
        SELECT sku_id, demand_date, units_demanded, 0 FROM fact_demand_daily
        UNION ALL
        SELECT sku_id, po_date::DATE, 0, units_ordered FROM fact_purchase_orders
    ) moves(sku_id, day, sold, bought)
    WHERE sku_id IS NOT NULL
), weeks AS (
    SELECT sku_id, age // 7 AS week, sum(sold) AS sold, sum(bought) AS bought
    FROM (
        SELECT * FROM flows WHERE age BETWEEN 0 AND 363
        UNION ALL
        SELECT sku_id, unnest(range(0, 364, 7)), 0, 0
        FROM (SELECT DISTINCT sku_id FROM flows WHERE age BETWEEN 0 AND 363)
    )
    GROUP BY ALL
)
SELECT
    sku_id, sum(sold)::BIGINT AS units_demanded, sum(bought)::BIGINT AS units_ordered,
    if(units_demanded > 0, stddev_pop(sold) / avg(sold), NULL) AS demand_swing,
    if(units_ordered > 0, stddev_pop(bought) / avg(bought), NULL) AS order_swing,
    if(demand_swing > 0, order_swing / demand_swing, NULL) AS bullwhip_ratio
FROM weeks
GROUP BY sku_id
