WITH runs AS (
    SELECT
        model_run_id, row_number() OVER (ORDER BY max(forecast_date) DESC, model_run_id DESC) AS age
    FROM {stage_forecast}
    GROUP BY model_run_id
), measured AS (
    SELECT
        age, model_run_id, sku_id, warehouse_id, avg(ape) AS mape, avg(bias) AS bias,
        if(sum(actual_units) = 0, NULL, sum(abs_error) / sum(actual_units)) AS wape
    FROM {forecast_errors} JOIN runs USING (model_run_id)
    GROUP BY ALL
)
SELECT
    sku_id, warehouse_id, b.model_run_id AS baseline_run_id, c.model_run_id AS candidate_run_id,
    b.mape AS baseline_mape, c.mape AS candidate_mape, c.mape - b.mape AS mape_change,
    b.wape AS baseline_wape, c.wape AS candidate_wape, c.wape - b.wape AS wape_change,
    b.bias AS baseline_bias, c.bias AS candidate_bias, c.bias - b.bias AS bias_change
FROM measured b JOIN measured c USING (sku_id, warehouse_id)
WHERE b.age = 2 AND c.age = 1
