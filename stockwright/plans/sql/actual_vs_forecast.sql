SELECT
    sku_id, warehouse_id, 'forecast' AS kind, forecast_date AS ds, model_run_id,
    forecast_units AS y, forecast_units_lower AS yhat_lower, forecast_units_upper AS yhat_upper
FROM {stage_forecast}
UNION ALL
SELECT sku_id, warehouse_id, 'actual', demand_date, NULL, units_demanded, NULL, NULL
FROM {recent_history} SEMI JOIN {stage_forecast} USING (sku_id, warehouse_id)
