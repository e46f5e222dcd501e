WITH cycles AS (
    SELECT sku_id, warehouse_id, target_service_level, sum(y) AS units
    FROM (SELECT *, max(ds) OVER () - ds AS age FROM {dense_demand_series})
    JOIN {optimizer_inputs} USING (sku_id, warehouse_id)
    WHERE age < 365 AND lead_time_days > 0
    GROUP BY sku_id, warehouse_id, target_service_level, lead_time_days, age // lead_time_days
    HAVING count(*) = lead_time_days
)
SELECT
    sku_id, warehouse_id, target_service_level, reorder_point_optimized, reorder_point_textbook,
    count(*) AS cycles,
    avg((units <= reorder_point_optimized)::INT) AS service_level_optimized,
    avg((units <= reorder_point_textbook)::INT) AS service_level_textbook
FROM cycles JOIN {optimize_reorder_points} USING (sku_id, warehouse_id)
GROUP BY ALL
