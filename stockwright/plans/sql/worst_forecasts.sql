SELECT
    row_number() OVER (ORDER BY wape DESC NULLS LAST, sku_id, warehouse_id)::INT AS list_position,
    * EXCLUDE (latest_model_run_id)
FROM {forecast_accuracy}
QUALIFY list_position <= 10
