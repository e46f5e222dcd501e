SELECT DISTINCT ON (sku_id, warehouse_id) *
FROM (
    SELECT
        sku_id, warehouse_id, inventory_position, safety_stock_baseline,
        forecast_date AS shortfall_date,
        inventory_position
            - sum(ifnull(yhat, 0)) OVER (PARTITION BY sku_id, warehouse_id ORDER BY forecast_date)
            AS projected_position
    FROM {reorder_recommendations} JOIN planner_forecasts USING (sku_id, warehouse_id)
    WHERE forecast_date > DATE '2025-12-31'
)
WHERE projected_position < safety_stock_baseline
ORDER BY shortfall_date
