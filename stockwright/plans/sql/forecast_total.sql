SELECT sku_id, warehouse_id, ifnull(sum(forecast_units), 0) AS forecast_units_30d
FROM {stage_forecast}
WHERE forecast_date > (SELECT max(forecast_date) - 30 FROM planner_forecasts)
GROUP BY ALL
