SELECT * RENAME (
    yhat AS forecast_units, yhat_lower AS forecast_units_lower, yhat_upper AS forecast_units_upper
)
FROM planner_forecasts
WHERE sku_id IS DISTINCT FROM '__placeholder__'
